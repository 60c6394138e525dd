"""Batch serving of request tables: validation, equality with one-at-a-time
search, counts and the JSON envelopes."""

import json

import pytest
from pyspark.sql import functions as F

from textdex import jobs
from textdex.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(tables):
    return tables["odd"]


def _reqs(spark, d):
    return read_table(spark, d, "keyword_requests"), read_table(spark, d, "title_requests")


def test_export_envelopes(spark, odd):
    out = jobs.export_results_json(spark, odd)
    n_requests = sum(read_table(spark, odd, t).count() for t in ("keyword_requests", "title_requests"))
    rows = out.collect()
    assert len(rows) == n_requests
    hits = jobs.search_batch(spark, odd)
    n_hits = {r[0]: r[1] for r in hits.groupBy("query_id").count().collect()}
    firsts = {r["query_id"]: r["title"] for r in hits.filter(F.col("rank") == 1).collect()}
    for r in rows:
        env = json.loads(r["result"])
        if r["status"] == "SUCCESS":
            assert len(env["SUCCESS"]) == r["n_hits"] == n_hits.get(r["query_id"], 0)
            if r["n_hits"]:
                assert env["SUCCESS"][0]["title"] == firsts[r["query_id"]]
        else:
            assert r["status"] == "Failed" and "Failed" in env and r["n_hits"] == 0


def test_approx_match_count_within_bounds(spark, odd):
    counts = {r[0]: r[1] for r in jobs.count_matches_batch(spark, odd).collect()}
    for r in jobs.approx_match_count(spark, odd).collect():
        n = counts[r["query_id"]]
        assert abs(r["est_matches"] - n) <= max(0.05 * n, 5)
        if n == 0:
            assert r["est_matches"] == 0


def test_vocabulary_reports(spark, odd):
    ts = jobs.term_stats(spark, odd)
    exact = {r[0]: r[1] for r in ts.groupBy("field").count().collect()}
    for r in jobs.approx_vocabulary_size(spark, odd).collect():
        assert abs(r["est_terms"] - exact[r["field"]]) <= 0.05 * exact[r["field"]]
    cs = {r["field"]: r["n_docs"] for r in jobs.corpus_stats(spark, odd).collect()}
    frequent = {(r[0], r[1]) for r in jobs.approx_frequent_terms(spark, odd, 0.05).collect()}
    for r in ts.collect():
        if r["df"] >= 0.05 * cs[r["field"]]:
            assert (r["field"], r["term"]) in frequent
        if r["df"] < 0.045 * cs[r["field"]]:
            assert (r["field"], r["term"]) not in frequent
    sug = jobs.term_prefix_suggest(spark, odd, "常", 5).collect()
    assert [s["rank"] for s in sug] == list(range(1, len(sug) + 1))
    assert all(s["term"].startswith("常") for s in sug)


def test_request_keys_tokens(spark, odd):
    toks = jobs.tokenize_request_keys(spark, odd)
    assert toks.filter(F.col("token").isNull()).count() == 0
    kw = read_table(spark, odd, "keyword_requests")
    bad = kw.filter(F.col("args").isNull() | F.exists("args", lambda a: a.isNull())).select("query_id")
    assert toks.join(bad, "query_id", "left_semi").count() == 0
