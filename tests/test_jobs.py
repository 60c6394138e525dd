"""Jobs that write a collection or narrow a search, by the laws they keep."""

import tempfile

from pyspark.sql import functions as F

from conftest import rows
from test_collection import same_index
from textdex import jobs
from textdex.plans import collection as CO
from textdex.plans import deletes as D


def out():
    return tempfile.mkdtemp(prefix="job-")


def test_bulk_load_stores_every_accepted_line_once(spark, tables):
    root = out()
    want = rows(jobs.read_jsonl(spark, tables["odd"]).select("title", "body"))
    for _ in range(2):  # a rerun replaces, never doubles
        loaded = jobs.bulk_load_collection(spark, tables["odd"], root)
        assert rows(loaded.select("title", "body")) == want
    assert loaded.select("doc_id").distinct().count() == len(want)
    same_index(CO.Collection.open(spark, root), loaded)


def test_a_returned_stamp_deletes_its_document(spark, tables):
    root = out()
    added = jobs.append_returning_time(spark, tables["small"], root)
    assert added.where("length(create_at) <> 24").count() == 0
    coll = CO.Collection.open(spark, root)
    named = coll.documents().where("trim(title) <> ''").select("doc_id", "title").join(added, "doc_id").orderBy("doc_id").limit(3)
    requests = named.select(F.col("line_id").alias("request_id"), "title", F.col("create_at").alias("ts"))
    pairs = {tuple(r) for r in D.delete_pairs(coll.index(), requests).collect()}
    assert {(r.line_id, r.doc_id) for r in named.collect()} <= pairs


def test_narrowed_searches_keep_the_ranking(spark, tables):
    folder = tables["odd"]
    keys, docs = ["with", "常见问题"], jobs.documents(spark, folder).count()
    whole = jobs.search_title_body(spark, folder, keys, "OR", docs).collect()
    span = ("2023-12-01T00:00:00Z", "2024-01-01T00:00:00Z")
    inside = {r.doc_id for r in jobs.match_time_range(spark, folder, *span).collect()}
    found = jobs.search_in_time_range(spark, folder, keys, "OR", 10, *span).collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in whole if r.doc_id in inside][:10] != []
    unwanted = {r.doc_id for r in jobs.match_fields(spark, folder, "解答").collect()}
    found = jobs.search_with_exclusion(spark, folder, keys, "OR", ["解答"], 10).collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in whole if r.doc_id not in unwanted][:10] != []
