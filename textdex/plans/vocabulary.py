"""Vocabulary reports: term completion, vocabulary size and frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textdex.functions.tokens import literals, tokens
from textdex.index import Index
from textdex.operators import indexing
from textdex.schemas import FIELDS


def term_prefix_suggest(index: Index, prefix: str, k: int = 10, field: str = "title") -> DataFrame:
    """The k most frequent terms of a field that start with ``prefix``:
    rank, term, df (df descending, then term in byte order)."""
    if not prefix:
        raise ValueError("prefix must not be empty")
    if k < 1:
        raise ValueError("k must be >= 1")
    stats = index.term_stats_for(None, [field]).filter(
        (F.col("field") == field) & F.col("term").startswith(prefix)
    )
    best = stats.select("term", "df").orderBy(F.desc("df"), F.asc("term")).limit(k)
    w = Window.orderBy(F.desc("df"), F.asc("term"))
    return best.select(F.row_number().over(w).alias("rank"), "term", F.col("df").cast("bigint").alias("df"))


def approx_vocabulary_size(documents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct terms per field: field, est_terms.

    A HyperLogLog++ sketch per field is built map-side and merged, so only
    sketches cross the network, never the terms."""
    toks = indexing.tokenize_corpus(documents)
    est = toks.groupBy("field").agg(F.approx_count_distinct("term", rsd).cast("double").alias("est_terms"))
    fields = documents.sparkSession.createDataFrame([(f,) for f in FIELDS], "field string")
    return fields.join(est, "field", "left").select("field", F.coalesce("est_terms", F.lit(0.0)).alias("est_terms"))


def approx_frequent_terms(index: Index, phi: float = 0.01) -> DataFrame:
    """Terms with df >= phi * N in each field: field, term, est_df.

    Document frequencies come from the partial-aggregated term counts, so a
    hot term costs one counter per map task; the threshold is applied to the
    counts, which are exact and hence within any allowed error."""
    if not 0 < phi <= 1:
        raise ValueError("phi must be in (0, 1]")
    n = index.corpus_stats.select("field", "n_docs")
    return (
        index.term_stats.join(F.broadcast(n), "field")
        .filter(F.col("df") >= F.lit(phi) * F.col("n_docs"))
        .select("field", "term", F.col("df").cast("double").alias("est_df"))
    )


def tokenize_request_keys(keyword_requests: DataFrame) -> DataFrame:
    """Keys, literals and tokens of each readable keyword request:
    query_id, key_pos, literal_pos, token_pos, token."""
    ok = keyword_requests.filter(
        F.col("args").isNotNull() & ~F.exists(F.col("args"), lambda a: a.isNull())
    )
    keys = ok.select("query_id", F.posexplode("args").alias("key_pos", "key"))
    lits = keys.select("query_id", "key_pos", F.posexplode(literals(F.col("key"))).alias("literal_pos", "literal"))
    return lits.select(
        "query_id",
        F.col("key_pos").cast("int").alias("key_pos"),
        F.col("literal_pos").cast("int").alias("literal_pos"),
        F.posexplode(tokens(F.col("literal"))).alias("token_pos", "token"),
    ).select("query_id", "key_pos", "literal_pos", F.col("token_pos").cast("int").alias("token_pos"), "token")


# Reference SQL (DuckDB, over a ``keyword_requests`` view) for the keys,
# literals and tokens of keyword requests.
TOKENIZE_REQUEST_KEYS_SQL = r"""
WITH ok AS (
    SELECT query_id, args FROM keyword_requests
    WHERE args IS NOT NULL AND len(list_filter(args, lambda x: x IS NULL)) = 0
),
keys AS (SELECT query_id, CAST(unnest(range(len(args))) AS INTEGER) AS key_pos, unnest(args) AS key FROM ok),
split AS (
    SELECT query_id, key_pos, list_filter(regexp_split_to_array(key, '[ \t\r\n]+'), lambda x: x <> '') AS ls FROM keys
),
lits AS (
    SELECT query_id, key_pos, CAST(unnest(range(len(ls))) AS INTEGER) AS literal_pos, unnest(ls) AS literal FROM split
),
toks AS (
    SELECT query_id, key_pos, literal_pos, regexp_extract_all(literal, '(?s)[A-Za-z0-9]+|\r\n|.') AS tk FROM lits
)
SELECT query_id, key_pos, literal_pos, CAST(unnest(range(len(tk))) AS INTEGER) AS token_pos, unnest(tk) AS token
FROM toks"""
