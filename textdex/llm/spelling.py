"""Spelling variants: words one letter apart, and the common form of each.

The words' acceptor is composed with a transducer that makes one edit, and with
the acceptor again; every pair that the composition accepts is one edit apart.
The work is split by initial states. An edit falls into one half of a word, so
both words of a pair share the other half: all words with that half form a
group, which has an initial state of its own in a minimised acceptor of the
halves left open (:class:`Acceptor`). Groups that grow too large are split by
sharing three quarters, then more, of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.llm import words
from textdex.llm.tables import stored

#: Words in a group before it is split.
GROUP_WORDS = 2000

_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def letter_runs(column: pa.Array) -> pa.Array:
    """Texts with a space in place of every byte outside A-Z, a-z and
    U+00C0 to U+00FF (whose first byte is C3)."""
    data, offsets = words.string_buffer(column)
    first = data == 0xC3
    inside = _LETTER[data] | first
    inside[1:] |= first[:-1]
    data = np.where(inside, data, np.uint8(0x20))
    return pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(data)])


def gather(part: words.Slice, chosen: np.ndarray) -> pa.Array:
    """The chosen words of a slice as strings."""
    starts, sizes = part.starts[chosen], part.ends[chosen] - part.starts[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.string(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(part.data[at])])


def count_words(docs: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """The words of all whole texts, with their number of occurrences:
    ``(word, n)``.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF; only A-Z become
    lower case. Words under ``letters`` letters or ``times`` occurrences are
    left out. Null texts have no words; repeated rows count each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(letter_runs(batch.column(0)), lower=True):
                characters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                long = np.flatnonzero(characters[part.ends] - characters[part.starts] >= letters)
                _, first, n = np.unique(part.hashes[long], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([gather(part, long[first]), pa.array(n.astype(np.int64))], ["word", "n"])

    counts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times)


class Acceptor:
    """A minimised acyclic acceptor with many initial states. The strings of
    one initial state have one length. ``arcs`` leads from each state by a
    letter to the next state and tells how many accepted strings come before
    those of that arc, so a path adds up to its string's place in order."""

    def __init__(self):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.size: list[int] = []
        self.known: dict[tuple, int] = {}
        self.final = self.state({})

    def state(self, letters: dict[str, int]) -> int:
        """The one state with these arcs."""
        key = tuple(letters.items())
        found = self.known.get(key)
        if found is None:
            found = self.known[key] = len(self.arcs)
            arcs, total = {}, 0
            for letter, to in key:
                arcs[letter] = (to, total)
                total += self.size[to]
            self.arcs.append(arcs)
            self.size.append(total if arcs else 1)
        return found

    def add(self, strings: list[str]) -> int:
        """An initial state for different strings of one length, in order."""
        depth = len(strings[0])
        path: list[dict[str, int]] = [{} for _ in range(depth + 1)]
        for word, following in zip(strings, [*strings[1:], None]):
            shared = 0
            while following and word[shared] == following[shared]:
                shared += 1
            for at in range(depth, shared if following else 0, -1):
                path[at - 1][word[at - 1]] = self.state(path[at])
                path[at] = {}
        return self.state(path[0])

    def alike(self, p: int, q: int, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Strings that two states both accept, by their places from ``i`` and ``j`` on."""
        open_ = [(p, q, i, j)]
        while open_:
            p, q, i, j = open_.pop()
            if p == q:
                yield from zip(range(i, i + self.size[p]), range(j, j + self.size[p]))
                continue
            others = self.arcs[q]
            for letter, (to, x) in self.arcs[p].items():
                if letter in others:
                    other, y = others[letter]
                    open_.append((to, other, i + x, j + y))

    def replaced(self, top: int) -> Iterator[tuple[int, int]]:
        """Pairs of strings of an initial state that differ in one letter."""
        open_ = [(top, 0)]
        while open_:
            state, i = open_.pop()
            before: list[tuple[int, int]] = []
            for to, x in self.arcs[state].values():
                for other, y in before:
                    yield from self.alike(to, other, i + x, i + y)
                before.append((to, x))
                if self.size[to] > 1:
                    open_.append((to, i + x))

    def inserted(self, short: int, long: int) -> Iterator[tuple[int, int]]:
        """Pairs of a string of ``short`` and one of ``long`` that has one
        letter more. Of equal letters in a row the last counts as inserted."""
        open_ = [(short, long, 0, 0)]
        while open_:
            a, b, i, j = open_.pop()
            shorter = self.arcs[a]
            for letter, (to, y) in self.arcs[b].items():
                if not shorter:
                    yield i, j + y
                for next_, (p, x) in shorter.items():
                    if next_ == letter:
                        open_.append((p, to, i + x, j + y))
                    elif next_ in self.arcs[to]:
                        q, z = self.arcs[to][next_]
                        yield from self.alike(p, q, i + x, j + y + z)


def shared_parts(vocabulary: DataFrame, most: int) -> DataFrame:
    """Put every word into the groups that may hold its neighbours: ``(size,
    a, b, head, tail, open, n)``.

    A group holds words of ``size`` letters and of one more that are alike but
    for the letters ``a`` to ``b`` (one more in the longer words): they share
    ``head`` and ``tail``, and ``open`` lies between. Groups of more than
    ``most`` words are split in two; groups open in a single letter are small,
    as the alphabet is.
    """
    cut = ("substring(word, 1, a) AS head", "right(word, size - b) AS tail", "substring(word, a + 1, length(word) - a - size + b) AS open")
    rows = vocabulary.selectExpr("word", "n", "explode(array(length(word), length(word) - 1)) AS size")
    rows = rows.selectExpr("*", "inline(array(struct(0 AS a, size div 2 AS b), struct(size div 2 AS a, size AS b)))")
    rows = rows.selectExpr("word", "n", "size", "CAST(a AS INT) AS a", "CAST(b AS INT) AS b").where("a < b")
    keys = ["size", "a", "b", "head", "tail"]
    while True:
        parts = rows.selectExpr("*", *cut)
        crowded = parts.groupBy(keys).count().where((F.col("count") > most) & (F.col("b") - F.col("a") > 1)).drop("count")
        crowded = stored(crowded, "crowded-groups")
        if crowded.isEmpty():
            return parts
        halves = "inline(array(struct(a AS c, (a + b) div 2 AS d), struct((a + b) div 2 AS c, b AS d)))"
        split = parts.join(crowded, keys, "left_semi").selectExpr("word", "n", "size", halves)
        split = split.selectExpr("word", "n", "size", "CAST(c AS INT) AS a", "CAST(d AS INT) AS b")
        rows = stored(parts.join(crowded, keys, "left_anti").select(rows.columns).unionByName(split), "word-groups")


def near_words(vocabulary: DataFrame, most: int = GROUP_WORDS) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter sets
    apart, both ways round: ``(word, near, near_n)``. ``vocabulary`` has each
    ``word`` once, with ``n``."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            acceptor = Acceptor()
            found: tuple[list, list, list] = ([], [], [])
            for width, head, tail, parts, counts in zip(*(c.to_pylist() for c in batch.columns)):
                times = dict(zip(parts, counts))
                parts.sort()
                short = [p for p in parts if len(p) == width]
                long = [p for p in parts if len(p) > width]
                if not short:
                    continue
                start = acceptor.add(short)
                pairs = [(short[i], short[j]) for i, j in acceptor.replaced(start)]
                if long:
                    more = ((short[i], long[j]) for i, j in acceptor.inserted(start, acceptor.add(long)))
                    # A letter inserted at the end of the open part counts in the next part, if there is one.
                    pairs += [(x, y) for x, y in more if not (tail and y.startswith(x))]
                for x, y in pairs:
                    one, other = head + x + tail, head + y + tail
                    found[0].extend((one, other))
                    found[1].extend((other, one))
                    found[2].extend((times[y], times[x]))
            columns = [pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])

    groups = shared_parts(vocabulary, most).groupBy("size", "a", "b", "head", "tail").agg(F.collect_list(F.struct("open", "n")).alias("m"))
    groups = groups.where("size(m) > 1").selectExpr("b - a AS width", "head", "tail", "m.open AS open", "m.n AS n")
    return groups.mapInArrow(compose, "word string, near string, near_n long")


def spelling_variants(vocabulary: DataFrame, factor: int = 5) -> DataFrame:
    """The common form of each word: ``(word, form, root, n, n_near, form_n)``.

    ``vocabulary`` has each ``word`` once, with its number of occurrences
    ``n``, as :func:`count_words` returns it; rows with a null are ignored.
    ``n_near`` counts the words one letter apart. ``form`` is the most frequent
    of them (of equal ones the first in order), if it occurs at least
    ``factor`` times as often as the word, else null. ``root`` follows the forms to the
    last; it is the word itself if it has none.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its variant")
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")).where("word <> '' AND n > 0"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("m"), "near")).alias("best")
    )
    common = F.col("n") * -factor >= F.col("best.m")
    forms = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(common, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("best.m")).alias("form_n"),
        ),
        "forms",
    )
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:  # each step doubles the way that a root has been followed
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "roots")
        roots = steps.select("word", "root")
        if steps.where("onward IS NOT NULL").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
