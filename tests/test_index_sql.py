"""Index tables against the reference SQL, on the smallest scale and on the
copy with odd rows (nulls are absent by promise; repeated rows and keys,
empty fields and unusual characters are present)."""

import pytest

from conftest import duck, rows, sql_rows
from textdex import jobs
from textdex.functions.timefmt import FORMAT_CREATE_AT_SQL
from textdex.operators import indexing as I

CASES = [
    ("tokenize_corpus", I.TOKENIZE_CORPUS_SQL),
    ("postings", I.POSTINGS_SQL),
    ("field_lengths", I.FIELD_LENGTHS_SQL),
    ("term_stats", I.TERM_STATS_SQL),
    ("corpus_stats", I.CORPUS_STATS_SQL),
    ("bm25_score", I.BM25_SCORE_SQL),
]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_index_table_matches_sql(spark, tables, which, name, sql):
    d = tables[which]
    got = rows(getattr(jobs, name)(spark, d))
    want = sql_rows(duck(d), sql)
    assert got == want


def test_format_create_at_matches_sql(spark, tables):
    d = tables["odd"]
    assert rows(jobs.format_create_at_job(spark, d)) == sql_rows(duck(d), FORMAT_CREATE_AT_SQL)


def test_tokens_concatenate_to_the_field(spark, tables):
    from pyspark.sql import functions as F

    d = tables["odd"]
    toks = jobs.tokenize_corpus(spark, d)
    joined = toks.groupBy("doc_id", "field").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "term"))), lambda x: x["term"]), "").alias("t")
    )
    docs = jobs.documents(spark, d)
    fields = docs.select("doc_id", F.lit("title").alias("field"), F.col("title").alias("text")).unionByName(
        docs.select("doc_id", F.lit("body").alias("field"), F.col("body").alias("text"))
    ).filter(F.col("text") != "")
    bad = fields.join(joined, ["doc_id", "field"], "left").filter(F.coalesce(F.col("t"), F.lit("")) != F.col("text"))
    assert bad.count() == 0


def test_postings_laws(spark, tables):
    from pyspark.sql import functions as F

    post = jobs.postings(spark, tables["odd"])
    assert post.filter(F.col("tf") != F.size("positions")).count() == 0
    sums = post.groupBy("doc_id", "field", "dl").agg(F.sum("tf").alias("s"))
    assert sums.filter(F.col("s") != F.col("dl")).count() == 0
