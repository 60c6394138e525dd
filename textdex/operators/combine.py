"""Plain-key matching and Boolean combination, for one request or a whole
table of requests.

A request is a list of keys. A key splits on runs of ASCII white space into
literals that are OR-ed; keys are combined with AND or OR. Every literal is
tried in each searched field, as a term (one token) or a phrase (several),
and scores add over fields, literals and keys. Keys count by position, so a
repeated key adds twice, and a key without literals matches nothing.

A request's literals are scored in one plan, built from its parameters on the
driver, with its tokens as a filter on the scan. One aggregate per document adds
the scores and counts the keys hit; an AND request keeps documents hit by all of
its keys. Whole tables of requests are searched by :mod:`textdex.operators.blocks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.functions.tokens import literals, py_literals, py_tokens
from textdex.index import Index
from textdex.operators.matching import literal_tokens, score_literals
from textdex.schemas import FIELDS

COMBINERS = ("AND", "OR")


def request_literals(requests: DataFrame, fields: Column | Sequence[str] = FIELDS) -> DataFrame:
    """One row per (request, key, literal, searched field), carrying the
    request's key count and combiner so the AND test needs no later join.

    ``requests`` needs query_id, args and combiner; ``fields`` is either a
    list of field names or an array column naming each request's fields."""
    fcol = fields if isinstance(fields, Column) else F.array(*[F.lit(f) for f in fields])
    keys = requests.select(
        "query_id",
        F.size("args").alias("n_keys"),
        (F.col("combiner") == F.lit("AND")).alias("is_and"),
        fcol.alias("_fields"),
        F.posexplode(F.col("args")).alias("key_pos", "key"),
    )
    lits = keys.select(
        "query_id",
        "n_keys",
        "is_and",
        "_fields",
        "key_pos",
        F.posexplode(literals(F.col("key"))).alias("literal_pos", "literal"),
    )
    return lits.select(
        "query_id", "n_keys", "is_and", "key_pos", "literal_pos", "literal", F.explode("_fields").alias("field")
    )


def explain_rows(req_lits: DataFrame, scored: DataFrame) -> DataFrame:
    """query_id, n_keys, is_and, key_pos, literal_pos, field, doc_id, tf,
    score: one row per request literal that matches a document field, given
    the scores of each distinct (literal, field)."""
    return req_lits.join(scored, ["literal", "field"]).select(
        "query_id", "n_keys", "is_and", "key_pos", "literal_pos", "field", "doc_id", "tf", "score"
    )


def combine(explain: DataFrame) -> DataFrame:
    """Per request and document: the summed score, keeping AND requests'
    documents only when every key hit. Output: query_id, doc_id, score."""
    agg = explain.groupBy("query_id", "doc_id", "n_keys", "is_and").agg(
        F.sum("score").alias("score"), F.size(F.collect_set("key_pos")).alias("_hit")
    )
    return agg.filter(~F.col("is_and") | (F.col("_hit") == F.col("n_keys"))).select("query_id", "doc_id", "score")


# -- single requests --------------------------------------------------------


def single_request(index: Index, keys: Sequence[str], combiner: str = "OR") -> DataFrame:
    """A one-row requests table for a list of keys."""
    if combiner not in COMBINERS:
        raise ValueError(f"combiner must be AND or OR, not {combiner!r}")
    spark = index.sparkSession
    return spark.createDataFrame([(0, list(keys), combiner)], "query_id bigint, args array<string>, combiner string")


def keys_hint(keys: Sequence[str]) -> list[str]:
    """All tokens of a list of keys, for a literal scan filter."""
    return sorted({t for k in keys for lit in py_literals(k) for t in py_tokens(lit)})


def single_literals(
    index: Index, keys: Sequence[str], combiner: str, fields: Sequence[str] = FIELDS
) -> tuple[DataFrame, DataFrame]:
    """The request literals and literal tokens of one request, built from
    its parameters on the driver (a handful of rows, no shuffle)."""
    if combiner not in COMBINERS:
        raise ValueError(f"combiner must be AND or OR, not {combiner!r}")
    spark = index.sparkSession
    n_keys, is_and = len(keys), combiner == "AND"
    lit_rows, tok_rows, seen = [], [], set()
    for k, key in enumerate(keys):
        for j, lit in enumerate(py_literals(key or "")):
            toks = py_tokens(lit)
            for f in fields:
                lit_rows.append((0, n_keys, is_and, k, j, lit, f))
                if (lit, f) not in seen:
                    seen.add((lit, f))
                    tok_rows.extend((lit, f, len(toks), i, t) for i, t in enumerate(toks))
    req_lits = spark.createDataFrame(
        lit_rows,
        "query_id bigint, n_keys int, is_and boolean, key_pos int, literal_pos int, literal string, field string",
    )
    lit_toks = spark.createDataFrame(
        tok_rows, "literal string, field string, n_tokens int, token_pos int, term string"
    )
    return req_lits, lit_toks


def single_explain(index: Index, keys: Sequence[str], combiner: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Explain rows of one request (see :func:`explain_rows`)."""
    req_lits, lit_toks = single_literals(index, keys, combiner, fields)
    return explain_rows(req_lits, score_literals(index, lit_toks, ["literal"], keys_hint(keys)))


def _matches(index: Index, keys: Sequence[str], combiner: str, fields=FIELDS) -> DataFrame:
    return combine(single_explain(index, keys, combiner, fields)).select("doc_id", "score")


def combine_or(index: Index, keys: Sequence[str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Documents that any key matches; scores of matching keys add."""
    return _matches(index, keys, "OR", fields)


def combine_and(index: Index, keys: Sequence[str], fields: Sequence[str] = FIELDS) -> DataFrame:
    """Documents that every key matches (in either field); scores add."""
    return _matches(index, keys, "AND", fields)


def keyword_search_matches(index: Index, keys: Sequence[str], combiner: str) -> DataFrame:
    """combine_and or combine_or by name."""
    return _matches(index, keys, combiner)


def explain_scores(index: Index, keys: Sequence[str], combiner: str = "OR") -> DataFrame:
    """The score of each matched document broken down by key, literal and
    field: doc_id, key_pos, literal_pos, field, tf, score."""
    rows = single_explain(index, keys, combiner)
    kept = combine(rows).select("query_id", "doc_id")
    return rows.join(kept, ["query_id", "doc_id"], "left_semi").select(
        "doc_id",
        F.col("key_pos").cast("int").alias("key_pos"),
        F.col("literal_pos").cast("int").alias("literal_pos"),
        "field",
        F.col("tf").cast("bigint").alias("tf"),
        "score",
    )


def exclude_matches(
    index: Index, keys: Sequence[str], combiner: str, negative: Sequence[str]
) -> DataFrame:
    """Positive matches minus documents that any negative key matches in
    either field; scores unchanged."""
    if not keys:
        raise ValueError("a purely negative query is not allowed")
    positive = _matches(index, keys, combiner)
    if not negative:
        return positive
    neg = _matches(index, negative, "OR").select("doc_id")
    return positive.join(neg, "doc_id", "left_anti")


def combine_required_optional(
    index: Index, required: Sequence[str], optional: Sequence[str]
) -> DataFrame:
    """Required keys select (all must match); optional keys only add score."""
    if not required:
        return _matches(index, optional, "OR")
    req = _matches(index, required, "AND")
    if not optional:
        return req
    opt = _matches(index, optional, "OR").withColumnRenamed("score", "_opt")
    return req.join(opt, "doc_id", "left").select(
        "doc_id", (F.col("score") + F.coalesce(F.col("_opt"), F.lit(0.0))).alias("score")
    )


def boost_matches(index: Index, clauses: Sequence[tuple[str, str, float]]) -> DataFrame:
    """OR of (field, literal, weight) clauses; each contributes weight times
    its score in that one field."""
    for _, _, w in clauses:
        if not w > 0:
            raise ValueError("weights must be > 0")
    spark = index.sparkSession
    rows = [(i, f, lit, float(w)) for i, (f, lit, w) in enumerate(clauses) if py_tokens(lit)]
    if not rows:
        return spark.createDataFrame([], "doc_id bigint, score double")
    cl = spark.createDataFrame(rows, "clause int, field string, literal string, weight double")
    toks = literal_tokens(cl, ["clause", "field", "weight"])
    hint = sorted({t for _, _, lit, _ in rows for t in py_tokens(lit)})
    scored = score_literals(index, toks.drop("weight"), ["clause"], hint)
    return (
        scored.join(F.broadcast(cl.select("clause", "weight")), "clause")
        .groupBy("doc_id")
        .agg(F.sum(F.col("score") * F.col("weight")).alias("score"))
    )
