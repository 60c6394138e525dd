"""Strict JSON decoding: made-up edge lines with known outcomes, and the
JVM path checked against the Python rule on whole odd tables."""

import pytest

from textdex.functions.jsondoc import classify_line, classify_payload
from textdex.sources import jsonl, push
from textdex.sources.tables import read_table

# Made-up import lines covering every rejection reason.
LINES = [
    ('{"title":"a","body":"b"}', None, "a", "b"),
    ('{"title":"a"}', None, "a", ""),
    ('{"title":"a","x":1}', None, "a", ""),
    ("{}", None, "", ""),
    ('{"Title":"a"}', None, "", ""),
    (' {"title":"a"}\t', None, "a", ""),
    ('{"x":1,"x":2,"title":"q"}', None, "q", ""),
    ('{"title":"\\u0041\\ud83d\\ude00"}', None, "A\U0001F600", ""),
    ('{"title":null}', "bad_type", None, None),
    ('{"title":5}', "bad_type", None, None),
    ('{"body":[1,2]}', "bad_type", None, None),
    ('{"title":"a","title":"b"}', "duplicate_field", None, None),
    ('{"title":', "not_object", None, None),
    ("{'title':'a'}", "not_object", None, None),
    ("null", "not_object", None, None),
    ("", "not_object", None, None),
    ("   ", "not_object", None, None),
    ('["a","b"]', "not_object", None, None),
    ('{"title":"a"} x', "not_object", None, None),
    ('{"title":"a"}]', "not_object", None, None),
    ('{"title":"a"}}', "not_object", None, None),
    ('{"title":"a"},{"b":1}', "not_object", None, None),
    ('﻿{"title":"a"}', "not_object", None, None),
]


def test_edge_lines(spark):
    df = spark.createDataFrame(
        [(i, "f.jsonl", i + 1, line) for i, (line, *_rest) in enumerate(LINES)],
        "line_id bigint, file_name string, line_no bigint, line string",
    )
    got = {r["line_id"]: (r["reason"], r["title"], r["body"]) for r in jsonl.decoded_lines(df).collect()}
    for i, (line, reason, title, body) in enumerate(LINES):
        assert got[i] == (reason, title, body), line
        assert classify_line(line)[0] == reason


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lines_agree_with_python_rule(spark, tables, which):
    lines = read_table(spark, tables[which], "doc_lines")
    got = {r["line_id"]: (r["reason"], r["title"], r["body"]) for r in jsonl.decoded_lines(lines).collect()}
    for r in lines.collect():
        reason, title, body = classify_line(r["line"])
        want = (reason, title, body) if reason is None else (reason, None, None)
        assert got[r["line_id"]] == want, r["line"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_payloads_agree_with_python_rule(spark, tables, which):
    batches = read_table(spark, tables[which], "push_batches")
    got = {r["request_id"]: r["reason"] for r in push.decoded_requests(batches).collect()}
    docs = {}
    for r in push.read_json_batches(batches).collect():
        docs.setdefault(r["request_id"], []).append((r["element_index"], r["title"], r["body"]))
    for r in batches.dropDuplicates(["request_id"]).collect():
        reason, want_docs = classify_payload(r["payload"])
        assert got[r["request_id"]] == reason
        if reason is None:
            assert sorted(docs.get(r["request_id"], [])) == [(i, t, b) for i, (t, b) in enumerate(want_docs)]


def test_reject_report_and_accepted_lines_partition_the_input(spark, tables):
    lines = read_table(spark, tables["odd"], "doc_lines")
    ok = {r[0] for r in jsonl.read_jsonl(lines).select("line_id").collect()}
    bad = {r[0] for r in jsonl.json_reject_report(lines).select("line_id").collect()}
    assert not ok & bad
    assert ok | bad == {r[0] for r in lines.select("line_id").collect()}
