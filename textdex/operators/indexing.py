"""Index tables derived from documents: tokens, postings, field lengths,
term statistics, corpus statistics and BM25 weights.

All of them are ordinary DataFrames. Every token of a document lives in the
input row of that document, so postings are built where the rows are read, from
whole columns at once, and nothing crosses the network.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.functions.inverted import posting_lists_of, postings_of, term_counts_of, text_terms_of
from textdex.functions.tokens import tokens
from textdex.schemas import FIELDS

# BM25 constants (Robertson and Zaragoza's usual defaults).
K1 = 1.2
B = 0.75


def field_texts(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """One row per document and field: doc_id, field, text."""
    parts = [F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields]
    return documents.select("doc_id", F.explode(F.array(*parts)).alias("f")).select(
        "doc_id", F.col("f.field").alias("field"), F.col("f.text").alias("text")
    )


def tokenized_fields(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """doc_id, field, dl and the token array of each document field."""
    return (
        field_texts(documents, fields)
        .select("doc_id", "field", tokens(F.coalesce(F.col("text"), F.lit(""))).alias("tokens"))
        .select("doc_id", "field", F.size("tokens").cast("bigint").alias("dl"), "tokens")
    )


def tokenize_corpus(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """One row per token: doc_id, field, pos (from 0), term."""
    return tokenized_fields(documents, fields).select(
        "doc_id", "field", F.posexplode("tokens").alias("pos", "term")
    )


def field_lengths(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Token count of each document field (0 for an empty one)."""
    parts = [
        F.struct(F.lit(f).alias("field"), F.size(tokens(F.coalesce(F.col(f), F.lit("")))).cast("bigint").alias("dl"))
        for f in fields
    ]
    return documents.select("doc_id", F.explode(F.array(*parts)).alias("f")).select(
        "doc_id", F.col("f.field").alias("field"), F.col("f.dl").alias("dl")
    )


def postings(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Positional inverted index: field, term, doc_id, tf, positions, dl."""
    fields = list(fields)
    texts = documents.select("doc_id", *[F.coalesce(f, F.lit("")).alias(f) for f in fields])
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    schema = f"field string, term string, doc_id {doc_id}, tf bigint, positions array<int>, dl bigint"
    return texts.mapInArrow(postings_of(fields), schema)


def posting_lists(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """The postings of documents (index_id, doc_id and texts), which are sorted by
    index_id, with a row for each term of some thousand documents: index_id, field,
    term, its ``n_tokens`` there, and the lists doc_ids, dls and positions."""
    fields = list(fields)
    texts = documents.select("index_id", "doc_id", *[F.coalesce(f, F.lit("")).alias(f) for f in fields])
    schema = "index_id string, field string, term string, n_tokens bigint, doc_ids array<bigint>, dls array<bigint>, positions array<array<int>>"
    return texts.mapInArrow(posting_lists_of(fields), schema)


def listed_postings(lists: DataFrame) -> DataFrame:
    """The single postings of :func:`posting_lists`: index_id, field, term, doc_id, tf, positions, dl."""
    each = F.inline(F.arrays_zip("doc_ids", "dls", "positions")).alias("doc_id", "dl", "positions")
    tf = F.size("positions").cast("bigint").alias("tf")
    return lists.select("index_id", "field", "term", each).select("index_id", "field", "term", "doc_id", tf, "positions", "dl")


def term_stats(postings_df: DataFrame) -> DataFrame:
    """Document frequency of each term per field (partial aggregation makes
    hot terms cheap: each map task sends one count per term)."""
    return postings_df.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def term_counts(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Documents with each term, counted in slices of them: field, term, df. The
    df of a term's rows add up."""
    fields = list(fields)
    texts = documents.select(*[F.coalesce(f, F.lit("")).alias(f) for f in fields])
    return texts.mapInArrow(term_counts_of(fields), "field string, term string, df bigint")


def document_frequencies(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """:func:`term_stats` straight from the documents: one shuffle of partial
    counts is all it takes."""
    return term_counts(documents, fields).groupBy("field", "term").agg(F.sum("df").alias("df"))


def corpus_stats_from_lengths(lengths: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """n_docs, n_tokens and avgdl for every field, present even when the
    collection is empty. One global aggregate, so exactly one row reaches the
    final stage regardless of the data size."""
    fields = list(fields)
    aggs = []
    for f in fields:
        aggs.append(F.count_if(F.col("field") == f).alias(f"{f}__n"))
        aggs.append(F.sum(F.when(F.col("field") == f, F.col("dl"))).alias(f"{f}__t"))
    one = lengths.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f).alias("field"),
            F.col(f"{f}__n").cast("bigint").alias("n_docs"),
            F.coalesce(F.col(f"{f}__t"), F.lit(0)).cast("bigint").alias("n_tokens"),
        )
        for f in fields
    ]
    return (
        one.select(F.explode(F.array(*rows)).alias("s"))
        .select("s.field", "s.n_docs", "s.n_tokens")
        .withColumn("avgdl", F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs").cast("double")))
    )


def corpus_stats(documents: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Live document count and token totals per field."""
    return corpus_stats_from_lengths(field_lengths(documents, fields), fields)


def idf(n_docs: Column, df: Column) -> Column:
    """BM25 inverse document frequency, ln(1 + (N - df + 0.5) / (df + 0.5))."""
    n = n_docs.cast("double")
    d = df.cast("double")
    return F.log(F.lit(1.0) + (n - d + F.lit(0.5)) / (d + F.lit(0.5)))


def bm25(idf_col: Column, tf: Column, dl: Column, avgdl: Column) -> Column:
    """BM25 weight from an idf (or a phrase's idf sum), tf, dl and avgdl."""
    t = tf.cast("double")
    norm = F.lit(1.0 - B) + F.lit(B) * dl.cast("double") / avgdl
    return idf_col * F.lit(K1 + 1.0) * t / (t + F.lit(K1) * norm)


def bm25_score(postings_df: DataFrame, term_stats_df: DataFrame, corpus_stats_df: DataFrame) -> DataFrame:
    """BM25 weight of every posting: field, term, doc_id, score.

    The statistics side of the (field, term) join is the vocabulary; the join
    is left to the planner so that adaptive execution can broadcast it when
    it is small and split hot terms when it is not. corpus_stats has one row
    per field and is always broadcast.
    """
    return (
        postings_df.select("field", "term", "doc_id", "tf", "dl")
        .join(term_stats_df, ["field", "term"])
        .join(F.broadcast(corpus_stats_df.select("field", "n_docs", "avgdl")), "field")
        .select(
            "field",
            "term",
            "doc_id",
            bm25(idf(F.col("n_docs"), F.col("df")), F.col("tf"), F.col("dl"), F.col("avgdl")).alias("score"),
        )
    )


def text_terms(documents: DataFrame, wanted: Iterable[str] | None = None) -> DataFrame:
    """The terms of each text, see :func:`~textdex.functions.inverted.text_terms_of`.

    Terms are never null, so joins on them add no filter: what is derived from one
    shuffle of these rows stays alike, and Spark runs that shuffle once."""
    texts = documents.select("doc_id", *[F.coalesce(f, F.lit("")).alias(f) for f in FIELDS])
    doc_id = texts.schema["doc_id"].dataType.simpleString()
    held = "tf bigint" if wanted is None else "positions array<int>"
    schema = f"field string NOT NULL, term string NOT NULL, doc_id {doc_id}, dl bigint, {held}"
    return texts.mapInArrow(text_terms_of(FIELDS, wanted if wanted is None else sorted(set(wanted))), schema)


def score_documents(documents: DataFrame) -> DataFrame:
    """:func:`bm25_score` straight from the documents. They are tokenized and
    shuffled once: a row without a term tells each field's length, so postings,
    frequencies and lengths all come from the same counts."""
    terms = F.explode(F.concat(F.array(F.lit(None).cast("string")), "tokens")).alias("term")
    rows = tokenized_fields(documents).select("doc_id", "field", "dl", terms)
    # Rows are told apart by their counts, not their terms, so that Spark runs the shuffle once.
    counts = rows.groupBy("field", "term", "doc_id", "dl").agg(F.count("term").alias("tf"))
    found, lengths = counts.where("tf > 0"), counts.where("tf = 0")
    return bm25_score(found, term_stats(found), corpus_stats_from_lengths(lengths))


# Reference SQL (DuckDB) for the index tables over a ``kb_docs`` view, used
# by the tests to check the DataFrame versions.
TOKENS_CTE = r"""
fields AS (
    SELECT doc_id, 'title' AS field, title AS text FROM kb_docs
    UNION ALL
    SELECT doc_id, 'body' AS field, body AS text FROM kb_docs
),
arrays AS (
    SELECT doc_id, field, regexp_extract_all(text, '(?s)[A-Za-z0-9]+|\r\n|.') AS toks FROM fields
),
tokens AS (
    SELECT doc_id, field, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS term FROM arrays
)"""

TOKENIZE_CORPUS_SQL = f"WITH {TOKENS_CTE} SELECT doc_id, field, pos, term FROM tokens"

POSTINGS_SQL = f"""WITH {TOKENS_CTE}
SELECT t.field, t.term, t.doc_id, count(*) AS tf, list(t.pos ORDER BY t.pos) AS positions, len(a.toks) AS dl
FROM tokens t JOIN arrays a ON a.doc_id = t.doc_id AND a.field = t.field
GROUP BY t.field, t.term, t.doc_id, len(a.toks)"""

FIELD_LENGTHS_SQL = f"WITH {TOKENS_CTE} SELECT doc_id, field, CAST(len(toks) AS BIGINT) AS dl FROM arrays"

TERM_STATS_SQL = f"""WITH {TOKENS_CTE}
SELECT field, term, count(DISTINCT doc_id) AS df FROM tokens GROUP BY field, term"""

CORPUS_STATS_SQL = f"""WITH {TOKENS_CTE}
SELECT f.field, count(a.doc_id) AS n_docs, CAST(coalesce(sum(len(a.toks)), 0) AS BIGINT) AS n_tokens,
       CASE WHEN count(a.doc_id) = 0 THEN NULL ELSE sum(len(a.toks)) * 1.0e0 / count(a.doc_id) END AS avgdl
FROM (VALUES ('title'), ('body')) f(field) LEFT JOIN arrays a ON a.field = f.field
GROUP BY f.field"""

BM25_SCORE_SQL = f"""WITH {TOKENS_CTE},
p AS (SELECT field, term, doc_id, count(*) AS tf FROM tokens GROUP BY ALL),
dl AS (SELECT doc_id, field, len(toks) AS dl FROM arrays),
cs AS (SELECT field, count(*) AS n, sum(dl) * 1.0e0 / count(*) AS avgdl FROM dl GROUP BY field),
ts AS (SELECT field, term, count(*) AS df FROM p GROUP BY ALL)
SELECT p.field, p.term, p.doc_id,
       ln(1.0e0 + (cs.n - ts.df + 0.5e0) / (ts.df + 0.5e0)) * 2.2e0 * p.tf
         / (p.tf + 1.2e0 * (0.25e0 + 0.75e0 * dl.dl / cs.avgdl)) AS score
FROM p JOIN ts USING (field, term) JOIN cs USING (field) JOIN dl USING (doc_id, field)"""
