"""Writes that fail, are repeated or are delivered again leave a collection
as a rebuild from the documents it should hold. All texts are made up."""

import datetime
import glob

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows, sql_rows
from test_collection import fresh, same_index
from textdex import jobs
from textdex.functions.jsondoc import decode_lines, decode_payloads
from textdex.functions.timefmt import instant_second
from textdex.operators import matching as M
from textdex.operators import ranking
from textdex.plans import collection as CO
from textdex.plans import deletes as D
from textdex.plans import search as S
from textdex.sources.documents import TITLED_TEXTS_SQL


def titled(spark, *titles):
    return spark.createDataFrame([(t, f"body of {t}") for t in titles], "title string, body string")


def test_a_replayed_deletion_changes_nothing(spark):
    coll = CO.Collection.create(spark, fresh())
    CO.append(coll, titled(spark, "one", "two", "three"), "a")
    doomed = coll.documents().where("title = 'two'")
    first = rows(coll.delete_batch(doomed, "delete-0"))
    assert rows(coll.delete_batch(doomed, "delete-0")) == first != []
    same_index(coll, coll.documents())
    assert coll.documents().count() == 2


def test_a_rerun_replaces_the_batch_as_a_whole(spark):
    coll = CO.Collection.create(spark, fresh())
    CO.append(coll, titled(spark, "kept"), "a")
    CO.append(coll, titled(spark, "one", "two"), "b")
    CO.append(coll, spark.createDataFrame([("", "only a body")], "title string, body string"), "b")
    assert sorted(r.title for r in coll.documents().collect()) == ["", "kept"]
    same_index(coll, coll.documents())
    CO.append(coll, titled(spark, "none").limit(0), "b")
    assert [r.title for r in coll.documents().collect()] == ["kept"]
    same_index(coll, coll.documents())


def test_a_failed_append_leaves_no_trace(spark, monkeypatch):
    coll = CO.Collection.create(spark, fresh())
    CO.append(coll, titled(spark, "one"), "a")
    with monkeypatch.context() as broken:
        broken.setattr(CO.Collection, "write_corpus_stats", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            CO.append(coll, titled(spark, "lost and long title"), "b")
    CO.append(coll, titled(spark, "two"), "c")
    coll.delete_batch(coll.documents().where("title = 'two'"), "delete-0")
    assert [r.title for r in coll.documents().collect()] == ["one"]
    same_index(coll, coll.documents())


def test_deleted_requests_do_not_come_back(spark):
    coll = CO.Collection.create(spark, fresh())
    pushes = spark.createDataFrame(
        [(1, datetime.datetime(2024, 1, 1), '[{"title":"a"}]'), (2, datetime.datetime(2024, 1, 1), '[{"title":"b"}]')],
        "request_id long, received_at timestamp, payload string",
    )
    CO.append_pushed(coll, pushes)
    highest = coll.max_doc_id()
    left = CO.remove_documents(coll, coll.documents().where("title = 'b'"), fresh())
    assert CO.append_pushed(left, pushes).count() == 0
    assert [r.title for r in left.documents().collect()] == ["a"] and left.max_doc_id() == highest
    same_index(left, left.documents())


PUSH = "request_id long, received_at timestamp, payload string"


def test_batch_names_are_taken_whole(spark):
    coll = CO.Collection.create(spark, fresh())
    names = ["import@monday", "import@tuesday", "import", "a/b=c d%20"]
    for name in names:
        CO.append(coll, titled(spark, name, "x"), name)
    assert coll.documents().count() == 2 * len(names)
    CO.append(coll, titled(spark, "again"), "import@monday")
    assert coll.documents().count() == 2 * len(names) - 1
    same_index(coll, coll.documents())


def test_any_order_of_append_delete_and_rerun_equals_a_rebuild(spark):
    coll = CO.Collection.create(spark, fresh())
    CO.append(coll, titled(spark, "one", "two", "three"), "a")
    CO.append(coll, titled(spark, "other"), "b")
    coll.delete_batch(coll.documents().where("title = 'two'"), "d1")
    same_index(coll, coll.documents())
    CO.append(coll, titled(spark, "one", "two", "three"), "a")
    assert sorted(r.title for r in coll.documents().collect()) == ["one", "other", "three", "two"]
    same_index(coll, coll.documents())
    coll.delete_batch(coll.documents().where("title IN ('one', 'other')"), "d2")
    CO.reindex(coll)
    same_index(coll, coll.documents())
    CO.append(coll, titled(spark, "new"), "a")
    coll.delete_batch(coll.documents().where("title = 'none'"), "d3")
    assert [r.title for r in coll.documents().collect()] == ["new"]
    same_index(coll, coll.documents())
    left = CO.remove_documents(coll, coll.documents().limit(0), fresh())
    CO.append(left, titled(spark, "newer"), "a")
    assert [r.title for r in left.documents().collect()] == ["newer"]
    same_index(left, left.documents())
    stored = spark.read.parquet(coll.path("term_stats")).agg(F.min("df")).first()[0]
    assert stored > 0


def test_given_ids_come_back_when_their_import_is_repeated(spark):
    coll = CO.Collection.create(spark, fresh())
    docs = titled(spark, "one", "two").selectExpr("hash(title) AS doc_id", "*", "TIMESTAMP'2024-01-01' AS create_at")
    CO.import_documents(coll, docs)
    coll.delete_batch(coll.documents().where("title = 'two'"), "d")
    CO.import_documents(coll, docs)
    assert coll.documents().count() == 2
    same_index(coll, coll.documents())


def test_a_replayed_push_stays_deleted(spark):
    coll = CO.Collection.create(spark, fresh())
    pushes = spark.createDataFrame([(i, datetime.datetime(2024, 1, 1), f'[{{"title":"{t}"}}]') for i, t in enumerate("ab")], PUSH)
    CO.append_pushed(coll, pushes, "epoch-0")
    coll.delete_batch(coll.documents().where("title = 'b'"), "d")
    for name in ("epoch-0", "epoch-1"):  # the same micro-batch, then a later one
        CO.append_pushed(coll, pushes, name)
        assert [r.title for r in coll.documents().collect()] == ["a"]
        same_index(coll, coll.documents())


def test_a_search_opens_only_the_partitions_of_its_hits(spark, monkeypatch):
    """All other stored documents are made unreadable first."""
    monkeypatch.setattr(ranking, "ID_RANGE", 10)
    coll = CO.Collection.create(spark, fresh())
    docs = spark.range(200).selectExpr("id AS doc_id", "if(id IN (42, 137), 'rare', 'common') AS title", "'text' AS body", "TIMESTAMP'2024-01-01' AS create_at")
    CO.import_documents(coll, docs)
    for file in glob.glob(f"{coll.root}/documents/*/*/*.parquet"):
        if not {"part=4", "part=13"} & set(file.split("/")):
            with open(file, "wb") as broken:
                broken.write(b"unreadable")
    assert [r.doc_id for r in S.search_title(coll.index(), "rare", 10).collect()] == [42, 137]


def test_searches_cache_nothing_and_stay_lazy(spark, tables):
    ix = jobs.index(spark, tables["small"])
    jvm = spark.sparkContext._jsc.getPersistentRDDs
    before = len(jvm())
    few, many = (S.search_title_body(ix, ["with"], "OR", n) for n in (10, 20_000))
    assert len(jvm()) == before
    assert rows(few) == [r for r in rows(many) if r[0] <= 10]
    assert len(jvm()) == before


def test_document_frequencies_take_one_shuffle(spark, tables):
    plan = jobs.term_stats(spark, tables["small"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scoring_all_postings_tokenizes_the_corpus_once(spark, tables):
    scores = jobs.bm25_score(spark, tables["small"])
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("regexp_extract_all") == plan.count("FileScan") * 2 == 2  # one scan, title and body


@pytest.mark.parametrize(
    "text, second",
    [
        ("2024-01-08T03:15:42Z", "2024-01-08 03:15:42"),
        ("2024-01-08T03:15:42.999z", "2024-01-08 03:15:42"),
        ("2024-01-08T22:15:42+19:00", "2024-01-08 03:15:42"),
        ("2024-01-07T03:16:42-23:59", "2024-01-08 03:15:42"),
        ("2024-01-08T03:15:42Z\n", None),
        ("2024-01-08T03:15:42+24:00", None),
        ("2024-02-30T03:15:42Z", None),
        ("", None),
        (None, None),
    ],
)
def test_columns_and_parameters_read_instants_alike(spark, text, second):
    df = spark.createDataFrame([(text,)], "t string").select(instant_second(F.col("t")).cast("string").alias("s"))
    assert df.first().s == second
    if second is None:
        with pytest.raises(ValueError):
            M.check_instant(text)
    else:
        M.check_instant(text)


def test_half_characters_are_rejected(spark):
    cases = {
        r'{"title":"\ud83d"}': "not_object",
        r'{"title":"\ude00\ud83d"}': "not_object",
        r'{"title":"\ud83d","x":1,"x":2}': "not_object",
        r'{"title":"\ud83d\ude00"}': None,
        r'{"title":"\\ud83d"}': None,
        r'{"title":"\ud83d\ude00","x":1,"x":2}': None,
    }
    lines = spark.createDataFrame([(k,) for k in cases], "line string")
    assert {r.line: r.reason for r in decode_lines(lines).collect()} == cases
    payloads = lines.select(F.concat(F.lit("["), "line", F.lit("]")).alias("payload"))
    found = {r.payload[1:-1]: r.reason for r in decode_payloads(payloads).collect()}
    assert found == {k: v and "not_array" for k, v in cases.items()}


def test_deletions_search_titles_like_title_searches(spark):
    at = datetime.datetime(2024, 1, 8, 3, 15, 42)
    docs = [(1, "常见问题解答", at), (2, "an answer", at), (3, "answers", at), (4, "answer", at + datetime.timedelta(seconds=1)), (5, "", at)]
    index = jobs.Index.from_documents(
        spark.createDataFrame([(i, t, "", c) for i, t, c in docs], "doc_id long, title string, body string, create_at timestamp")
    )
    keys = ["answer", "问题 nothing", "题问", "", " ", "an answer", None, "answer"]
    requests = spark.createDataFrame([(i, k, "2024-01-08T03:15:42Z") for i, k in enumerate(keys)], "request_id long, title string, ts string")
    assert rows(D.delete_pairs(index, requests)) == [(0, 2), (1, 1), (5, 2), (7, 2)]


def test_titled_texts_and_stamps(spark, tables):
    for folder in tables.values():
        assert rows(jobs.normalize_documents(spark, folder)) == sql_rows(duck(folder, ["documents"]), TITLED_TEXTS_SQL)
        stamps = jobs.stamp_create_at(spark, folder)
        assert stamps.where("length(stamp) <> 24").count() == 0
        assert stamps.where(instant_second(F.col("stamp")) != F.date_trunc("second", "create_at")).count() == 0
        assert stamps.groupBy("request_id", "element_index").count().where("count > 1").count() == 0


def test_lifecycle_finds_and_deletes_what_it_added(spark, tables):
    """Documents without a word in their title cannot be named, so they stay."""
    checked = jobs.lifecycle_check(spark, tables["small"]).first()
    titles = [r.title for r in jobs._accepted_docs(spark, tables["small"]).collect()]
    blank = sum(not t.strip(" \t\r\n") for t in titles)
    assert tuple(checked) == (len(titles), len(titles) - blank, blank)
