"""Postings built from whole columns of texts at once."""

from collections import defaultdict

import numpy as np
import pyarrow as pa

from textdex.functions import inverted
from textdex.functions.tokens import py_tokens
from textdex.operators import indexing

TEXTS = ["ab", "c1\r\nc1", "", "\r", "\n\r\n\n", "问答 é \U0001f600a_b", "x", "y x 　É9", "\r\n", "", None]


def positions(text):
    found = defaultdict(list)
    for at, term in enumerate(py_tokens(text or "")):
        found[term].append(at)
    return found


def test_postings_hold_the_tokens_of_each_text(spark):
    docs = spark.createDataFrame([(i % 9, t, f"{t}-") for i, t in enumerate(TEXTS)], "doc_id bigint, title string, body string")
    docs = docs.selectExpr("doc_id", "title", "if(title is null, null, body) AS body").coalesce(1)
    got = [(r.field, r.term, r.doc_id, r.tf, list(r.positions), r.dl) for r in indexing.postings(docs).collect()]
    want = [
        (field, term, r.doc_id, len(at), at, len(py_tokens(r[field] or "")))
        for r in docs.collect()
        for field in ("title", "body")
        for term, at in positions(r[field]).items()
    ]
    assert sorted(got) == sorted(want)


def test_a_batch_is_inverted_in_slices_that_are_sorted_by_term(monkeypatch):
    texts = [t or "" for t in TEXTS] * 3
    column = pa.array(["left out", *texts])[1:]
    for size in (1, 7, 10_000):
        monkeypatch.setattr(inverted, "SLICE_BYTES", size)
        got = defaultdict(dict)
        for first, data, bounds in inverted.slices(column):
            assert len(data) <= size or np.count_nonzero(np.diff(bounds)) == 1
            terms, text, places, _ = inverted.invert(data, bounds)
            assert terms.to_pylist() == sorted(terms.to_pylist(), key=str.encode)
            for term, row, at in zip(terms.to_pylist(), first + text, places.to_pylist()):
                got[row][term] = at
        assert [got[i] for i in range(len(texts))] == [positions(t) for t in texts]
