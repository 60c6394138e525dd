"""JSON-lines files in and out, and the collection at an earlier instant."""

import datetime
import json

import pytest

from textdex import jobs
from textdex.plans import collection as CO
from textdex.sources import jsonl
from textdex.sources.tables import read_documents, read_table

UTC = datetime.timezone.utc


@pytest.fixture
def folder(tmp_path):
    # Made-up files: skipped lines, a carriage return, no final line feed, a name with odd characters.
    (tmp_path / "in" / "sub").mkdir(parents=True)
    texts = [json.dumps({"title": f"t{i}", "body": "云" * (i % 7)}, ensure_ascii=False) for i in range(300)]
    (tmp_path / "in" / "a+b c.jsonl").write_text("\n".join(texts), "utf-8", newline="")
    (tmp_path / "in" / "sub" / "z.jsonl").write_text('no\n\n{"title":"x","body":"\\r"}\r\n{"title":"x","body":"\\r"}\n', "utf-8", newline="")
    return str(tmp_path / "in"), texts


def test_lines_keep_their_numbers_however_files_are_split(spark, folder):
    path, texts = folder
    spread = {}
    for size in ("128m", "1k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            spread[size] = sorted(map(tuple, jsonl.read_line_files(spark, path).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spread["128m"] == spread["1k"]
    want = [("a+b c.jsonl", i, t) for i, t in enumerate(texts, 1)]
    odd = '{"title":"x","body":"\\r"}'
    want += [("sub/z.jsonl", 1, "no"), ("sub/z.jsonl", 2, ""), ("sub/z.jsonl", 3, odd + "\r"), ("sub/z.jsonl", 4, odd)]
    assert [r[1:] for r in spread["1k"]] == want
    assert [r[0] for r in spread["1k"]] == list(range(1, len(want) + 1))


def test_import_names_file_and_line(spark, folder, tmp_path):
    path, texts = folder
    for _ in range(2):  # a rerun replaces the collection
        got = jobs.import_jsonl_files(spark, path, out=str(tmp_path / "collection")).collect()
        assert len(got) == len(texts) + 2 == len({r["doc_id"] for r in got})
    assert {(r["line_no"], r["title"], r["body"]) for r in got if r["file_name"] == "sub/z.jsonl"} == {(3, "x", "\r"), (4, "x", "\r")}


def test_export_is_read_back_unchanged(spark, tables, tmp_path):
    out = str(tmp_path / "export")
    back = jobs.export_jsonl_files(spark, tables["odd"], out=out)
    docs = read_documents(spark, tables["odd"])
    want = sorted((r["title"], r["body"]) for r in docs.collect())
    assert sorted((r["title"], r["body"]) for r in back.collect()) == want
    assert sorted((r["title"], r["body"]) for r in jsonl.read_jsonl(jsonl.read_line_files(spark, out)).collect()) == want


def test_restore_applies_events_in_their_order(spark, tmp_path):
    # Made-up logs around one deletion, which is asked between two additions of the same second.
    at = lambda s, ms=0: datetime.datetime(2024, 1, 1, 0, 0, s, ms * 1000, UTC)
    added = spark.createDataFrame(
        [(1, "old", "", at(5, 100)), (2, "old", "", at(5, 900)), (3, "kept", "", at(6)), (4, "late", "", at(30))],
        "doc_id bigint, title string, body string, create_at timestamp",
    )
    pushes = spark.createDataFrame(
        [(7, at(8, 5), '[{"title":"pushed","body":"b"}]')] * 2 + [(8, at(9), "[1]"), (9, at(31), '[{"title":"late","body":""}]')],
        "request_id bigint, received_at timestamp, payload string",
    )
    deletes = spark.createDataFrame(
        [(1, at(5, 500), "old", "2024-01-01T00:00:05Z"), (2, at(40), "kept", "2024-01-01T00:00:06Z"), (3, at(7), "kept", "soon")],
        "request_id bigint, asked_at timestamp, title string, ts string",
    )

    def restored(name, instant):
        coll = CO.restore(spark, str(tmp_path / name), instant, added, pushes, deletes)
        rows = coll.documents().collect()
        assert len({r["doc_id"] for r in rows}) == len(rows) == coll.corpus_stats().first()["n_docs"]
        return sorted((r["title"], r["doc_id"] if r["title"] != "pushed" else None) for r in rows)

    assert restored("middle", "2024-01-01T00:00:20Z") == [("kept", 3), ("old", 2), ("pushed", None)]
    assert restored("before", "2023-01-01T00:00:00Z") == []


def test_exposure_counts_every_hit(spark, tables):
    shown = jobs.document_exposure(spark, tables["odd"]).collect()
    hits = jobs.search_batch(spark, tables["odd"]).select("doc_id", "rank").collect()
    assert len(shown) == read_table(spark, tables["odd"], "kb_docs").count()
    assert sum(r["n_requests"] for r in shown) == len(hits)
    best = {}
    for h in hits:
        best[h["doc_id"]] = min(h["rank"], best.get(h["doc_id"], h["rank"]))
    assert {r["doc_id"]: r["best_rank"] for r in shown if r["n_requests"]} == best
