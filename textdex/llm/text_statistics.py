"""Counts that describe the writing of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from textdex.llm import words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def count_part(part: words.Slice) -> dict[str, np.ndarray]:
    """The statistics of each text of a slice."""
    counts = np.diff(part.word_bounds)
    starts_character = (part.data & 0xC0) != 0x80
    characters = np.concatenate([[0], np.cumsum(starts_character)])
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[part.data])])
    in_words = characters[part.ends] - characters[part.starts]
    return {
        "n_words": counts,
        "word_chars": _per_text(in_words, part.word_bounds),
        "n_symbols": symbols[part.bounds[1:]] - symbols[part.bounds[:-1]],
        "n_dup_lines": _repeated_lines(part),
        "n_repeat_words": _repeated_words(part, counts),
    }


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(part: words.Slice) -> np.ndarray:
    """Lines that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(part.data == 0x0A)
    starts = np.concatenate([part.bounds[:-1], breaks + 1])
    starts.sort(kind="stable")  # a break at a text's end starts an empty line, before the next text's first
    rows = np.searchsorted(part.bounds, starts, side="right") - 1
    ends = np.concatenate([starts[1:], [len(part.data)]])
    ends = np.where(np.isin(ends - 1, breaks), ends - 1, ends)
    ends = np.maximum(ends, starts)
    worded = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    starts, ends, rows = starts[worded], ends[worded], rows[worded]
    if not len(starts):
        return np.zeros(len(part), dtype=np.int64)
    again = _seen_before(part.hasher(starts, ends), rows)
    return np.bincount(rows[again], minlength=len(part))


def _repeated_words(part: words.Slice, counts: np.ndarray) -> np.ndarray:
    """Words inside runs of three that the text holds twice or more."""
    hashes, first = words.runs(part, 3)
    rows = np.searchsorted(part.word_bounds, first, side="right") - 1
    full = counts[rows] >= 3
    hashes, first, rows = hashes[full], first[full], rows[full]
    order = np.lexsort((hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    twice = np.zeros(len(hashes), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(part.starts) + 3, dtype=np.int64)
    np.add.at(change, first[twice], 1)
    np.add.at(change, first[twice] + 3, -1)
    return _per_text(np.cumsum(change)[: len(part.starts)] > 0, part.word_bounds)


def _seen_before(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    order = np.lexsort((np.arange(len(hashes)), hashes, rows))
    same = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    again = np.zeros(len(hashes), dtype=bool)
    again[order[1:][same]] = True
    return again


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` of the column ``text`` to ``docs``, whose
    columns pass through. A null text has none of anything."""
    own = docs.drop(*STATISTICS)
    schema = T.StructType(own.schema.fields + [T.StructField(s, T.LongType()) for s in STATISTICS])
    at = own.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(at)):
                found = count_part(part)
                columns = batch.slice(part.first, len(part)).columns
                columns += [pa.array(found[s].astype(np.int64)) for s in STATISTICS]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return own.mapInArrow(count, schema)
