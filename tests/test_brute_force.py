"""Operators without reference SQL checked against plain-Python brute force
over the whole odd table."""

import datetime
import math

import pytest

from textdex import jobs
from textdex.functions.tokens import py_tokens
from textdex.operators import matching as M
from textdex.sources.tables import read_table

K1, B = 1.2, 0.75


@pytest.fixture(scope="module")
def corpus(spark, tables):
    d = tables["odd"]
    docs = [r.asDict() for r in read_table(spark, d, "kb_docs").collect()]
    toks = {(r["doc_id"], f): py_tokens(r[f]) for r in docs for f in ("title", "body")}
    return d, docs, toks


def stats(docs, toks, field):
    n = len(docs)
    avgdl = sum(len(toks[(r["doc_id"], field)]) for r in docs) / n
    df = {}
    for r in docs:
        for t in set(toks[(r["doc_id"], field)]):
            df[t] = df.get(t, 0) + 1
    return n, avgdl, df


def bm25(idf, tf, dl, avgdl):
    return idf * (K1 + 1) * tf / (tf + K1 * (1 - B + B * dl / avgdl))


def idf_of(n, d):
    return math.log(1 + (n - d + 0.5) / (d + 0.5))


def proximity_starts(seq, q, slop):
    """Starts p0 of token 0 with some distinct assignment within the slop."""
    where = {}
    for i, t in enumerate(seq):
        where.setdefault(t, []).append(i)
    starts = 0
    for p0 in where.get(q[0], []):
        def ok(i, d_prev, cost, used):
            if i == len(q):
                return True
            for p in where.get(q[i], []):
                c = cost + abs((p - i) - d_prev)
                if p not in used and c <= slop and ok(i + 1, p - i, c, used | {p}):
                    return True
            return False

        if ok(1, p0, 0, {p0}):
            starts += 1
    return starts


def expected_phrase_like(docs, toks, field, count_fn, idf_tokens):
    n, avgdl, df = stats(docs, toks, field)
    if any(t not in df for t in idf_tokens):
        return {}
    idf = sum(idf_of(n, df[t]) for t in idf_tokens)
    out = {}
    for r in docs:
        seq = toks[(r["doc_id"], field)]
        tf = count_fn(seq)
        if tf:
            out[r["doc_id"]] = round(bm25(idf, tf, len(seq), avgdl), 6)
    return out


def got_scores(df):
    return {r["doc_id"]: round(r["score"], 6) for r in df.collect()}


@pytest.mark.parametrize("literal,slop", [("with the", 0), ("with the", 2), ("个们个", 1), ("常见问题", 3)])
def test_proximity(spark, corpus, literal, slop):
    d, docs, toks = corpus
    q = py_tokens(literal)
    want = expected_phrase_like(docs, toks, "body", lambda s: proximity_starts(s, q, slop), q)
    assert got_scores(jobs.match_proximity(spark, d, "body", literal, slop)) == want


@pytest.mark.parametrize("literal", ["with th", "常见问", "the Lo"])
def test_phrase_prefix(spark, corpus, literal):
    d, docs, toks = corpus
    q = py_tokens(literal)
    head, last = q[:-1], q[-1]

    def count(seq):
        k = len(q)
        return sum(
            1
            for p in range(len(seq) - k + 1)
            if seq[p : p + k - 1] == head and seq[p + k - 1].encode().startswith(last.encode())
        )

    want = expected_phrase_like(docs, toks, "body", count, head)
    assert got_scores(jobs.match_phrase_prefix(spark, d, "body", literal)) == want


def test_term_set_and_range(spark, corpus):
    d, docs, toks = corpus
    terms = {"问", "答", "Wifi"}
    want = sorted(r["doc_id"] for r in docs if terms & set(toks[(r["doc_id"], "title")]))
    assert sorted(r[0] for r in jobs.match_term_set(spark, d, "title", tuple(terms)).collect()) == want
    lo, hi = b"A", b"C"
    want = sorted(
        r["doc_id"] for r in docs if any(lo <= t.encode() < hi for t in toks[(r["doc_id"], "title")])
    )
    assert sorted(r[0] for r in jobs.match_term_range(spark, d, "title", "A", "C").collect()) == want


def test_time_matches(spark, corpus):
    d, docs, _ = corpus
    utc = datetime.timezone.utc

    def second(r):
        ts = r["create_at"]
        ts = ts.replace(tzinfo=utc) if ts.tzinfo is None else ts.astimezone(utc)
        return ts.replace(microsecond=0)

    target = datetime.datetime(2024, 1, 8, 3, 15, 42, tzinfo=utc)
    want = sorted(r["doc_id"] for r in docs if second(r) == target)
    got = sorted(r[0] for r in jobs.match_time(spark, d, "2024-01-08T11:15:42.999+08:00").collect())
    assert got == want and want
    t1, t2 = datetime.datetime(2024, 1, 1, tzinfo=utc), datetime.datetime(2024, 1, 8, tzinfo=utc)
    want = sorted(r["doc_id"] for r in docs if t1 <= second(r) < t2)
    assert sorted(r[0] for r in jobs.match_time_range(spark, d).collect()) == want


def test_prefix_suggestions(spark, corpus):
    d, docs, toks = corpus
    _, _, df = stats(docs, toks, "title")
    cands = sorted(((-c, t.encode(), t) for t, c in df.items() if t.startswith("常")))[:10]
    want = [(i + 1, t, -c) for i, (c, _, t) in enumerate(cands)]
    got = [(r["rank"], r["term"], r["df"]) for r in jobs.term_prefix_suggest(spark, d, "常", 10).collect()]
    assert got == want


def test_delete_preview_matches_brute_force(spark, corpus):
    d, docs, toks = corpus
    from textdex.functions.tokens import py_literals
    from textdex.operators.matching import check_instant

    reqs = read_table(spark, d, "delete_requests").collect()
    utc = datetime.timezone.utc
    want = set()
    for q in reqs:
        if q["title"] is None or q["ts"] is None:
            continue
        try:
            check_instant(q["ts"])
        except ValueError:
            continue
        ts = datetime.datetime.fromisoformat(q["ts"].upper().replace("Z", "+00:00")).astimezone(utc).replace(microsecond=0)
        lits = [py_tokens(x) for x in py_literals(q["title"])]
        for r in docs:
            c = r["create_at"]
            c = (c.replace(tzinfo=utc) if c.tzinfo is None else c.astimezone(utc)).replace(microsecond=0)
            if c != ts:
                continue
            seq = toks[(r["doc_id"], "title")]
            if any(any(seq[p : p + len(lit)] == lit for p in range(len(seq) - len(lit) + 1)) for lit in lits):
                want.add((q["request_id"], r["doc_id"]))
    got = {(r["request_id"], r["doc_id"]) for r in jobs.delete_preview(spark, d).collect()}
    assert got == want
