"""Keyword search against the reference SQL and its laws."""

import pytest

from conftest import duck, rows, sql_rows
from textdex import jobs
from textdex.plans.search import keyword_search_sql

KEYS = [["常见问题", "with"], ["解答 the", "个们个"], ["常见问题解答"], ["  ", "with"], ["Wifi", "wifi"]]


@pytest.mark.parametrize("keys", KEYS)
@pytest.mark.parametrize("combiner", ["AND", "OR"])
def test_matches_equal_sql(spark, tables, keys, combiner):
    d = tables["odd"]
    fn = jobs.combine_and if combiner == "AND" else jobs.combine_or
    got = rows(fn(spark, d, keys))
    want = sql_rows(duck(d), keyword_search_sql(keys, combiner, None))
    assert got == want


def test_flagship_equals_sql(spark, tables):
    d = tables["small"]
    got = rows(jobs.search_title_body(spark, d))
    want = sql_rows(duck(d), keyword_search_sql(list(jobs.DEFAULT_KEYS), jobs.DEFAULT_COMBINER, jobs.DEFAULT_LIMIT))
    assert got == want


def test_and_is_subset_of_or_and_hits_are_prefixes(spark, tables):
    d = tables["odd"]
    keys = ["常见问题", "with"]
    a = dict((r[0], r[1]) for r in rows(jobs.combine_and(spark, d, keys)))
    o = dict((r[0], r[1]) for r in rows(jobs.combine_or(spark, d, keys)))
    assert set(a) <= set(o)
    assert all(abs(a[k] - o[k]) < 1e-6 for k in a)
    short = [r["doc_id"] for r in jobs.search_title_body(spark, d, keys, "OR", 5).collect()]
    longer = [r["doc_id"] for r in jobs.search_title_body(spark, d, keys, "OR", 20).collect()]
    assert longer[:5] == short
