"""Postings of thousands of texts at a time, from their bytes.

The token rule of :mod:`textdex.functions.tokens` tells by two neighbouring
characters whether a token begins, and all that it asks for are single bytes.
So the tokens of a whole Arrow column are found without an object for each, and
dictionary encoding groups them by term.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with the tasks, so workers need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes of text that are inverted at a time; a longer text makes a slice of its own.
SLICE_BYTES = 4_000_000

_ALNUM = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def token_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes where a token begins. ``texts`` has the first byte of each text."""
    starts = (data & 0xC0) != 0x80
    word = _ALNUM[data]
    starts[1:] &= ~(word[1:] & word[:-1]) & ~((data[1:] == 10) & (data[:-1] == 13))
    starts[texts[texts < len(data)]] = True
    return np.flatnonzero(starts)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string column without nulls in slices of :data:`SLICE_BYTES`: the row
    of the first text, the bytes of the texts, and where each begins and ends."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, int(ends[first]) + SLICE_BYTES, "right")) - 1)
        if ends[last] > ends[first]:
            yield first, np.frombuffer(data, np.uint8)[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _by_term(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The different terms of texts in byte order, and :func:`invert` with their numbers."""
    starts = token_starts(data, bounds[:-1])
    tokens = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)
    ).dictionary_encode()
    by_term = pc.array_sort_indices(tokens.dictionary)
    rank = np.empty(len(by_term), np.int64)
    rank[by_term.to_numpy()] = np.arange(len(by_term))
    firsts = np.searchsorted(starts, bounds)
    lengths = np.diff(firsts)
    key = rank[tokens.indices.to_numpy()] * len(lengths) + np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(key, kind="stable")
    key = key[order]
    heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    places = (np.arange(len(starts)) - np.repeat(firsts[:-1], lengths)).astype(np.int32)[order]
    positions = pa.ListArray.from_arrays(np.append(heads, len(key)).astype(np.int32), places)
    term, text = np.divmod(key[heads], len(lengths))
    return tokens.dictionary.take(by_term), term, text, positions, lengths[text]


def invert(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]:
    """The terms of texts in byte order, and for each term the texts that hold
    it: term, text, ascending positions (from 0) and the text's token count."""
    terms, term, *rest = _by_term(data, bounds)
    return terms.take(pa.array(term)), *rest


def postings_of(fields: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of documents (doc_id and the text ``fields``) into postings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["field", "term", "doc_id", "tf", "positions", "dl"]
        for batch in batches:
            for field in fields:
                for first, data, bounds in slices(batch.column(field).cast(pa.string())):
                    terms, text, positions, lengths = invert(data, bounds)
                    ids = batch.column("doc_id").take(pa.array(first + text))
                    tf = positions.value_lengths().cast(pa.int64())
                    columns = [pa.repeat(field, len(terms)), terms, ids, tf, positions, pa.array(lengths.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names)

    return run


def term_counts_of(fields: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of the text ``fields`` into terms, each with the number ``df`` of
    texts that hold it in a slice of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for field in fields:
                for _, data, bounds in slices(batch.column(field).cast(pa.string())):
                    starts = token_starts(data, bounds[:-1])
                    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
                    tokens = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
                    text = np.repeat(np.arange(len(bounds) - 1), np.diff(np.searchsorted(starts, bounds)))
                    key = np.sort(tokens.indices.to_numpy() * np.int64(len(bounds)) + text)
                    df = np.bincount(key[np.diff(key, prepend=-1) > 0] // len(bounds), minlength=len(tokens.dictionary))
                    columns = [pa.repeat(field, len(df)), tokens.dictionary, pa.array(df.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["field", "term", "df"])

    return run


def text_terms_of(fields: Sequence[str], wanted: Sequence[str] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of documents (doc_id and the text ``fields``) into the terms
    of each text: field, term, doc_id, its token count ``dl`` and ``tf``, or, when
    only some terms are ``wanted``, their ascending ``positions``. Each text also has a
    row with the term "", which no text holds, so that texts without a term are there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["field", "term", "doc_id", "dl", "tf" if wanted is None else "positions"]
        for batch in batches:
            for field in fields:
                dl = np.zeros(len(batch), np.int64)
                for first, data, bounds in slices(batch.column(field).cast(pa.string())):
                    starts = token_starts(data, bounds[:-1])
                    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
                    tokens = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data))
                    firsts = np.searchsorted(starts, bounds)
                    lengths = np.diff(firsts)
                    dl[first : first + len(lengths)] = lengths
                    text = np.repeat(np.arange(len(lengths)), lengths)
                    if wanted is None:
                        tokens = tokens.dictionary_encode()
                        terms, key = tokens.dictionary, np.sort(tokens.indices.to_numpy() * np.int64(len(lengths)) + text)
                    else:
                        terms = pa.array(wanted, pa.string())
                        term = pc.fill_null(pc.index_in(tokens, terms), -1).to_numpy()
                        at = np.flatnonzero(term >= 0)
                        key = term[at] * np.int64(len(lengths)) + text[at]
                        order = np.argsort(key, kind="stable")
                        key, at = key[order], at[order]
                    heads = np.flatnonzero(np.diff(key, prepend=-1))
                    ends = np.append(heads, len(key)).astype(np.int32)
                    term, text = np.divmod(key[heads], len(lengths))
                    if wanted is None:
                        held = pa.array(np.diff(ends).astype(np.int64))
                    else:
                        held = pa.ListArray.from_arrays(ends, (at - firsts[key % len(lengths)]).astype(np.int32))
                    ids = batch.column("doc_id").take(pa.array(first + text))
                    columns = [pa.repeat(field, len(term)), terms.take(pa.array(term)), ids, pa.array(lengths[text]), held]
                    yield pa.RecordBatch.from_arrays(columns, names)
                none = pa.repeat(0, len(batch)) if wanted is None else pa.array([[]] * len(batch), pa.list_(pa.int32()))
                columns = [pa.repeat(field, len(batch)), pa.repeat("", len(batch)), batch.column("doc_id"), pa.array(dl), none]
                yield pa.RecordBatch.from_arrays(columns, names)

    return run


def posting_lists_of(fields: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns batches of documents (index_id, doc_id and the text ``fields``), sorted by
    index_id, into lists: a row has the postings of one term in a slice of the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["index_id", "field", "term", "n_tokens", "doc_ids", "dls", "positions"]
        for batch in batches:
            index = batch.column("index_id").dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(index[1:] != index[:-1]) + 1).tolist(), len(index)]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b):
                for field in fields:
                    for first, data, bounds in slices(part.column(field).cast(pa.string())):
                        terms, term, text, positions, lengths = _by_term(data, bounds)
                        heads = np.searchsorted(term, np.arange(len(terms) + 1)).astype(np.int32)
                        ids = part.column("doc_id").take(pa.array(first + text))
                        n_tokens = np.add.reduceat(positions.value_lengths().to_numpy().astype(np.int64), heads[:-1])
                        lists = [pa.ListArray.from_arrays(heads, x) for x in (ids, pa.array(lengths.astype(np.int64)), positions)]
                        ends = [pa.repeat(x, len(terms)) for x in (part.column("index_id")[0], field)]
                        yield pa.RecordBatch.from_arrays([*ends, terms, pa.array(n_tokens), *lists], names)

    return run
