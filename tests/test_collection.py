"""Saved collections: create, append, delete, reindex and streams, each
compared with a rebuild from the documents they should hold."""

import os
import tempfile

import pytest

from conftest import rows
from fixtures import small_docs
from textdex.index import Index
from textdex.operators import indexing as I
from textdex.plans import collection as CO
from textdex.plans import deletes as D
from textdex.sources import jsonl
from textdex.sources.tables import read_table


def fresh():
    return tempfile.mkdtemp(prefix="coll-")


def same_index(coll, docs):
    """The collection's tables equal a rebuild over ``docs``."""
    ix = coll.index()
    re = Index.from_documents(docs)
    assert rows(ix.postings) == rows(re.postings)
    assert rows(ix.term_stats) == rows(re.term_stats)
    assert rows(ix.corpus_stats) == rows(I.corpus_stats(docs))


def test_open_fails_without_collection(spark):
    with pytest.raises(CO.CollectionError):
        CO.Collection.open(spark, os.path.join(fresh(), "nothing"))


def test_import_append_and_rebuild(spark, tables):
    coll = CO.Collection.create(spark, fresh())
    docs = small_docs(spark)
    CO.import_documents(coll, docs)
    same_index(coll, docs)
    lines = read_table(spark, tables["small"], "doc_lines")
    added = CO.append(coll, jsonl.read_jsonl(lines).select("title", "body"), "b1")
    assert added.count() == jsonl.read_jsonl(lines).count()
    all_docs = CO.Collection.open(spark, coll.root).documents()
    n = all_docs.count()
    assert all_docs.select("doc_id").distinct().count() == n == 9 + added.count()
    same_index(coll, all_docs)
    # Rerunning the same batch replaces it instead of doubling it.
    CO.append(coll, jsonl.read_jsonl(lines).select("title", "body"), "b1")
    assert coll.documents().count() == n


def test_delete_all_keeps_collection_usable(spark):
    coll = CO.Collection.create(spark, fresh())
    CO.import_documents(coll, small_docs(spark))
    stats = {r["field"]: (r["n_docs"], r["n_tokens"], r["avgdl"]) for r in coll.delete_all().collect()}
    assert stats == {"title": (0, 0, None), "body": (0, 0, None)}
    assert CO.Collection.open(spark, coll.root).documents().count() == 0
    CO.append(coll, small_docs(spark).select("title", "body"))
    assert coll.documents().count() == 9


def test_delete_by_title_and_second(spark):
    coll = CO.Collection.create(spark, fresh())
    CO.import_documents(coll, small_docs(spark))
    # Made-up deletion requests: two that match, two invalid ones.
    reqs = spark.createDataFrame(
        [(1, None, "儿童", "2023-12-22T12:58:00Z"), (2, None, "儿童头痛", "2023-12-22T12:58:07.5Z"), (3, None, None, "x"),
         (4, None, "湿气", "yesterday")],
        "request_id bigint, asked_at timestamp, title string, ts string",
    )
    pairs = sorted((r[0], r[1]) for r in D.delete_pairs(coll.index(), reqs).collect())
    assert pairs == [(1, 1), (1, 2), (2, 9)]
    valid = {r["request_id"]: r["valid"] for r in D.validate_delete_requests(reqs).collect()}
    assert valid == {1: True, 2: True, 3: False, 4: False}
    out = CO.remove_documents(coll, D.delete_pairs(coll.index(), reqs), fresh())
    left = out.documents()
    assert sorted(r[0] for r in left.select("doc_id").collect()) == [3, 4, 5, 6, 7, 8]
    same_index(out, left)
    # The same deletions in place, twice, give the same collection.
    doomed = D.delete_pairs(coll.index(), reqs)
    coll.delete_batch(doomed, "d1")
    coll.delete_batch(D.delete_pairs(coll.index(), reqs), "d2")
    assert rows(coll.documents()) == rows(left)
    same_index(coll, coll.documents())


def test_reindex_restores_index(spark):
    coll = CO.Collection.create(spark, fresh())
    CO.import_documents(coll, small_docs(spark))
    stats = CO.reindex(coll)
    assert rows(stats) == rows(I.corpus_stats(small_docs(spark)))
    same_index(coll, coll.documents())


def test_saved_tables_are_compressed_with_zstd(spark, tmp_path):
    coll = CO.Collection.create(spark, str(tmp_path / "small"))
    CO.append(coll, spark.createDataFrame([("a title", "a body")], "title string, body string"))
    for table in ("documents", "postings", "term_stats"):
        files = [f.name for f in (tmp_path / "small" / table).glob("*=*/**/*.parquet")]
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_saved_postings_have_a_row_for_each_term_not_for_each_document(spark):
    root = fresh()
    coll = CO.Collection.create(spark, root)
    texts = [("a b a", "问题"), ("b", ""), ("问 a", "问题 b")] * 20
    stored = CO.append(coll, spark.createDataFrame(texts, "title string, body string").coalesce(1))
    lists = spark.read.parquet(f"{root}/postings")
    assert lists.count() < 20 < coll.postings().count()
    assert rows(coll.postings()) == rows(I.postings(stored))
    assert rows(lists.groupBy("field").sum("n_tokens")) == [("body", 120), ("title", 180)]
