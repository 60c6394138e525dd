"""Token counts of the sections of a text.

A text is tokenized once, as a whole, so the counts add up to what a model
reads. Tokens and sections are both intervals of the text's bytes; a sorted
search joins them. A token that crosses a border goes to the section that
holds most of its bytes, to the earlier one if two hold as many.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.llm.packing import byte_coding, token_ids
from textdex.llm.tables import read_table


def character_bytes(data: np.ndarray) -> np.ndarray:
    """The byte that each character of a UTF-8 text starts at, and the end."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def assign_tokens(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The section of each token, -1 for tokens outside all. Tokens follow
    each other from byte 0; sections ascend and do not overlap."""
    token_starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    filled = np.flatnonzero(ends > starts)
    if len(filled) < len(starts):  # empty sections take no token
        return np.append(filled, -1)[assign_tokens(token_ends, starts[filled], ends[filled])]
    first = np.searchsorted(ends, token_starts, side="right")
    last = np.searchsorted(starts, token_ends, side="left") - 1
    found = np.where(first <= last, first, -1)
    for token in np.flatnonzero(first < last):  # the tokens across a border
        among = np.arange(first[token], last[token] + 1)
        shared = np.minimum(ends[among], token_ends[token]) - np.maximum(starts[among], token_starts[token])
        found[token] = among[np.argmax(shared)]
    return found


def count_section_tokens(docs: DataFrame, ranks_file: str, sections: str | None = None) -> DataFrame:
    """Count the tokens of each section: ``(doc_id, section, start, end,
    n_tokens)``.

    ``sections`` names a column ``array<struct<start: bigint, end: bigint>>``
    of character positions, in ascending order and without overlaps; empty
    sections are allowed. By default the sections are the text's lines, each
    with its line feed. ``section`` counts from 0. Tokens outside all sections
    make a last row with null ``section``, ``start`` and ``end``. A null or
    empty text, or a null list, has no sections of its own; given ones count 0
    tokens there. Repeated rows are counted each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = F.lit(None).cast("array<struct<start: bigint, end: bigint>>") if sections is None else F.coalesce(sections, F.array())
    by_lines = sections is None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding = byte_coding(ranks_file)
        widths = np.array([len(coding.decode_single_token_bytes(i)) for i in range(coding.n_vocab)], dtype=np.int64)
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                place = character_bytes(data)
                if by_lines:
                    breaks = np.flatnonzero(data == 0x0A) + 1
                    edges = np.unique(np.concatenate([[0], breaks, [len(data)]]))
                    starts, ends = edges[:-1], edges[1:]
                    spans = np.searchsorted(place, np.stack([starts, ends], 1))
                else:
                    spans = np.array([(s["start"], s["end"]) for s in spans], dtype=np.int64).reshape(-1, 2)
                    starts, ends = place[np.clip(spans, 0, len(place) - 1)].T
                ids = np.array(token_ids(coding, text), dtype=np.int64)
                owner = assign_tokens(np.cumsum(widths[ids]), starts, ends)
                counts = np.bincount(owner + 1, minlength=len(spans) + 1).tolist()
                rows = list(range(len(spans)))
                columns[0] += [doc_id] * len(rows)
                columns[1] += rows
                columns[2] += spans[:, 0].tolist()
                columns[3] += spans[:, 1].tolist()
                columns[4] += counts[1:]
                if counts[0]:
                    for column, value in zip(columns, (doc_id, None, None, None, counts[0])):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "section", "start", "end", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), given.alias("sections"))
    return rows.mapInArrow(count, "doc_id long, section long, start long, end long, n_tokens long")


def count_document_lines(spark, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of the ``documents``. ``tokenizers`` is the folder
    of public vocabularies, by default that in TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_section_tokens(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.tiktoken")
