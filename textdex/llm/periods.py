"""Stretches of a text that repeat themselves, word for word.

A *run* is a stretch of words with a smallest period ``q`` (words ``q`` apart
are equal) that no neighbouring word continues. Every run holds a Lyndon word
of length ``q``, its root, and in one of the two orders of the alphabet that
root is the longest Lyndon word from its first position. So both Lyndon arrays
give a candidate for every run, and the longest common extensions of a
candidate to both sides give the run's borders.

The Lyndon arrays come from the grouping phase of Baier's suffix sorter alone
(:func:`lyndon_lengths`); no suffix array is built. Only stretches in which
some six words occur twice are looked at: no other words lie in a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.llm import words

RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word from each position.

    Positions are kept in groups that share a prefix, ordered by it, at first
    by their letter. The greatest group is taken again and again: its positions
    are complete, and what precedes a row of them takes their prefixes over,
    which moves it to a new group right after its own, greater the longer the
    row. ``before`` and ``after`` link the positions that are still in a group.
    """
    letters = sorted(set(ranks))
    number = {letter: g for g, letter in enumerate(letters)}
    group = [-1, *(number[r] for r in ranks), -1]  # the ends belong to none
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group[1:-1], 1):
        members[g].append(i)
    length = [1] * len(letters)
    lower = list(range(-1, len(letters) - 1))  # the next smaller group
    upper = list(range(1, len(letters) + 1))
    before, after = list(range(-1, len(group) - 1)), list(range(1, len(group) + 1))
    found = [0] * len(group)
    top = len(letters) - 1
    while top >= 0:
        size = length[top]
        rows: dict[int, list[int]] = {}
        for i in members[top]:
            if group[i] != top:
                continue  # moved on since
            found[i] = size
            left = before[i]
            if group[left] == top:
                continue  # inside a row, which its first position stands for
            right = after[i]
            count = 1
            while group[right] == top:
                right = after[right]
                count += 1
            before[right] = left
            after[left] = right
            if left:
                if count in rows:
                    rows[count].append(left)
                else:
                    rows[count] = [left]
        for count in sorted(rows, reverse=True) if len(rows) > 1 else rows:
            new: dict[int, int] = {}
            for i in rows[count]:
                old = group[i]
                if old in new:
                    group[i] = new[old]
                    members[new[old]].append(i)
                    continue
                group[i] = new[old] = into = len(members)
                members.append([i])
                length.append(length[old] + count * size)
                above = upper[old]
                lower.append(old)
                upper.append(above)
                lower[above] = upper[old] = into
        top = lower[top]
    return found[1:-1]


class Extensions:
    """Longest common extensions of any two positions: names for all
    stretches of 1, 2, 4, ... letters, equal for equal stretches."""

    def __init__(self, letters: np.ndarray, longest: int):
        names = np.unique(letters, return_inverse=True)[1].astype(np.int64)
        self.levels = [names]
        while 2 ** len(self.levels) <= longest:
            half = 2 ** (len(self.levels) - 1)
            pairs = names[:-half] * (len(letters) + 1) + names[half:]
            names = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
            self.levels.append(names)

    def __call__(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many letters agree from ``a`` and ``b`` on (``a < b``), or
        before them when not ``forward``."""
        a, b = a.copy(), b.copy()
        total = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            names, width = self.levels[k], 2**k
            at, to = (a, b) if forward else (a - width, b - width)
            inside = (at >= 0) & (to < len(names))
            same = inside & (names[np.where(inside, at, 0)] == names[np.where(inside, to, 0)])
            step = np.where(same, width, 0)
            total += step
            a, b = (a + step, b + step) if forward else (a - step, b - step)
        return total


def runs_of(letters: np.ndarray, bounds: np.ndarray, least: int) -> np.ndarray:
    """All runs of at least ``least`` letters in each of several stretches,
    as rows ``(start, length, period)`` in order of start and period.
    ``bounds`` has the first position of each stretch, and the end."""
    sizes = np.diff(bounds)
    apart = np.insert(letters.astype(np.int64) + 1, bounds[1:], -np.arange(len(sizes)) - 1)  # no two stretches end alike
    first = bounds[:-1] + np.arange(len(sizes))
    extend = Extensions(apart, int(sizes.max(initial=1)))
    starts, periods = [], []
    for begin, size in zip(first.tolist(), sizes.tolist()):
        ranks = apart[begin : begin + size].tolist()
        for order in (ranks, [-r for r in ranks]):
            starts.append(np.arange(begin, begin + size))
            periods.append(np.array(lyndon_lengths(order), dtype=np.int64))
    if not starts:
        return np.zeros((0, 3), dtype=np.int64)
    i, period = np.concatenate(starts), np.concatenate(periods)
    start = i - extend(i, i + period, forward=False)
    length = i + period + extend(i, i + period, forward=True) - start
    full = length >= np.maximum(least, 2 * period)
    stretch = np.searchsorted(first, i[full], side="right") - 1
    return np.unique(np.stack([start[full] - stretch, period[full], length[full]], 1), axis=0)[:, [0, 2, 1]]


def repeating_stretches(part: words.Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words in which every word belongs to ``width`` words that
    the stretch holds twice or more: their first words, and the ends."""
    counts = np.diff(part.word_bounds)
    hashes, place = words.runs(part, width)
    owner = np.searchsorted(part.word_bounds, place, side="right") - 1
    full = counts[owner] >= width
    hashes, place, owner = hashes[full], place[full], owner[full]
    while True:
        keys = words.mix(hashes + owner.astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(hashes), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        hashes, place, old = hashes[again], place[again], owner[again]
        # windows that overlap or touch within a text belong together
        new = np.ones(len(place), dtype=bool)
        new[1:] = (place[1:] > place[:-1] + width) | (old[1:] != old[:-1])
        owner = np.cumsum(new)
        if again.all():
            last = np.append(new[1:], True)[: len(new)]
            return place[new], place[last] + width


def runs_of_part(part: words.Slice, least: int) -> np.ndarray:
    """The runs of all texts of a slice; starts count the slice's words."""
    # A run of `least` words with period q <= least / 2 repeats its first least - q words.
    begins, ends = repeating_stretches(part, least - least // 2)
    sizes = ends - begins
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    where = np.repeat(begins - bounds[:-1], sizes) + np.arange(bounds[-1])
    letters = np.unique(part.hashes[where], return_inverse=True)[1]
    found = runs_of(letters, bounds, least)
    found[:, 0] = where[found[:, 0]] if len(found) else found[:, 0]
    return found


def collapsed_texts(part: words.Slice, found: np.ndarray) -> pa.Array:
    """The texts without the words that only repeat what a run began with,
    one space between words."""
    n = len(part.starts)
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:n]) == 0)
    rows = np.searchsorted(part.word_bounds, kept, side="right") - 1
    mark = np.zeros(len(part.data) + 1, dtype=np.int8)
    mark[part.starts[kept]] = 1
    mark[part.ends[kept]] -= 1
    inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    gaps = part.ends[kept[:-1]][rows[1:] == rows[:-1]]  # another word follows, so this is a separator
    data = part.data.copy()
    data[gaps] = 0x20
    inside[gaps] = True
    offsets = np.concatenate([[0], np.cumsum(inside)])[part.bounds].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).cast(pa.string())


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The runs of at least ``least`` words (and two periods) of every whole
    text, and the text without their repetitions: ``(doc_id, runs,
    collapsed)``.

    Words are separated by white space (space, tab to carriage return) and
    count from 0. ``runs`` is an array of ``(start, length, period)`` in order
    of start and period. ``collapsed`` drops every word that lies in a run,
    but not in its first period, and joins the rest by one space. Null, empty
    and blank texts have no runs and an empty ``collapsed``. Repeated rows are
    answered each; columns other than ``doc_id`` and ``text`` are ignored.
    """
    if least < 2:
        raise ValueError("a run has two words at least")
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(1)):
                found = runs_of_part(part, least)
                owner = np.searchsorted(part.word_bounds, found[:, 0], side="right") - 1
                offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                fields = [pa.array(c) for c in (found[:, 0] - part.word_bounds[owner], found[:, 1], found[:, 2])]
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(struct)))
                ids = batch.column(0).slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays([ids, runs, collapsed_texts(part, found)], ["doc_id", "runs", "collapsed"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {RUN_TYPE}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One flat row for each text of :func:`find_runs`: the number of runs, the
    longest run (of equal ones the first, then that with the smallest period;
    nulls without any) and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start AS s, -r.period AS p)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    top = found.select("*", longest.alias("top"))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.s")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.p")).alias("period"),
        F.expr("1000 * top.length div -top.p").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
