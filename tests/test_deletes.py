"""Deletions of many documents of one second, without a row for each request and document."""

from collections import Counter

from textdex.index import Index
from textdex.plans import deletes


def test_a_crowded_second_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(deletes, "BLOCK_CHARS", 50)
    monkeypatch.setattr(deletes, "BLOCK_PHRASES", 3)
    # Made-up titles, most of them loaded within one second.
    titles = ["问答", "常见问题", "问 答", "a1 b", "a1b", "", None, "  ", "b"] * 6
    docs = spark.createDataFrame(
        [(i, t, "", f"2024-01-0{1 + (i % 13 == 0)} 00:00:00.{i:03}") for i, t in enumerate(titles)], "doc_id long, title string, body string, at string"
    ).selectExpr("doc_id", "title", "body", "CAST(at AS timestamp) AS create_at")
    keys = ["问", "题 没有", "a1", "b", "常见", "见问题", " ", None, "答 问"]
    asked = [(i, k, f"2024-01-0{1 + i % 2}T00:00:00Z", i) for i, k in enumerate(keys * 2)] + [(99, "问", "not a time", 99)]
    requests = spark.createDataFrame(asked, "request_id long, title string, ts string, at long")
    requests = requests.selectExpr("request_id", "title", "ts", "timestamp_micros(at) AS asked_at")
    index = Index.from_documents(docs)
    last = Counter()
    for r in deletes.delete_pairs(index, requests).collect():
        last[r.doc_id] = max(last[r.doc_id], r.request_id)
    got = deletes.deleted_documents(index, requests).collect()
    assert len(last) > 20 and sorted((r.doc_id, r.asked) for r in got) == sorted(last.items())
    assert {r.doc_id for r in deletes.deleted_documents(index, requests.drop("asked_at")).collect()} == set(last)
