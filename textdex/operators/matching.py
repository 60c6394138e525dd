"""Match predicates over an :class:`~textdex.index.Index`.

Each returns ``matches``: one row per document, ``doc_id`` and ``score``.

The engine under the literals of one request is :func:`score_literals`
(:mod:`textdex.operators.phrases` serves whole tables of them). It takes the
literals' tokens (any id columns plus ``field``, ``token_pos``, ``term`` and
``n_tokens``) and scores every literal in every document field in one plan:

* the index is narrowed to the literal terms first, by a filter on the scan;
* a one-token literal is a term match and needs no further shuffle;
* a longer literal is a phrase: its tokens' position arrays are gathered per
  (literal, field, document), shifted by their offset in the literal and
  intersected with ``array_intersect``, so the phrase frequency is computed
  from hash sets inside one row, never by exploding positions;
* idf comes from the narrowed term statistics and the per-field corpus
  statistics (two rows, always broadcast).
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.functions.timefmt import INSTANT, instant_second
from textdex.functions.tokens import py_tokens, tokens
from textdex.index import Index
from textdex.operators.indexing import bm25, idf
from textdex.schemas import FIELDS, MATCHES

def literal_tokens(lits: DataFrame, key_cols: Sequence[str], literal_col: str = "literal") -> DataFrame:
    """Tokenize literals: key_cols + token_pos, term, n_tokens."""
    return (
        lits.select(*key_cols, tokens(F.col(literal_col)).alias("_toks"))
        .select(*key_cols, F.size("_toks").alias("n_tokens"), F.posexplode("_toks").alias("token_pos", "term"))
    )


def _shifted(entry: Column) -> Column:
    return F.transform(entry["positions"], lambda p: p - entry["token_pos"])


def phrase_starts(occ: Column) -> Column:
    """Start positions of a phrase, from an array of (token_pos, positions)
    structs holding one entry per token of the phrase."""
    return F.aggregate(occ, _shifted(F.element_at(occ, 1)), lambda acc, x: F.array_intersect(acc, _shifted(x)))


def _corpus(index: Index) -> DataFrame:
    # One row per field: a proven bound, so always broadcast.
    return F.broadcast(index.corpus_stats.select("field", "n_docs", "avgdl"))


def literal_idf(index: Index, lit_tokens: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Sum of the idf of a literal's tokens per field: key_cols + field, idf.
    Literals with a token absent from the field get no row. ``index``
    should already be narrowed to the literal terms."""
    return (
        lit_tokens.join(index.term_stats, ["field", "term"])
        .join(_corpus(index), "field")
        .groupBy(*key_cols, "field", "n_tokens")
        .agg(F.sum(idf(F.col("n_docs"), F.col("df"))).alias("idf"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") == F.col("n_tokens"))
        .select(*key_cols, "field", "idf")
    )


def literal_frequencies(index: Index, lit_tokens: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """tf of each literal in each document field: key_cols + field, doc_id,
    dl, tf. ``index`` should already be narrowed to the literal terms."""
    held = lit_tokens.join(index.postings, ["field", "term"])
    single = held.filter(F.col("n_tokens") == 1).select(*key_cols, "field", "doc_id", "dl", "tf")
    multi = (
        held.filter(F.col("n_tokens") > 1)
        .groupBy(*key_cols, "field", "doc_id", "dl", "n_tokens")
        .agg(F.collect_list(F.struct("token_pos", "positions")).alias("occ"))
        .filter(F.size("occ") == F.col("n_tokens"))
        .select(*key_cols, "field", "doc_id", "dl", F.size(phrase_starts(F.col("occ"))).cast("bigint").alias("tf"))
        .filter(F.col("tf") > 0)
    )
    return single.unionByName(multi)


def score_literals(index: Index, lit_tokens: DataFrame, key_cols: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """BM25 score of every literal in every field where it matches:
    key_cols + field, doc_id, tf, score. ``terms`` are the literals' tokens."""
    index = index.narrowed(terms)
    freqs = literal_frequencies(index, lit_tokens, key_cols)
    idfs = literal_idf(index, lit_tokens, key_cols)
    return (
        freqs.join(idfs, [*key_cols, "field"])
        .join(_corpus(index), "field")
        .select(
            *key_cols,
            "field",
            "doc_id",
            "tf",
            bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl")).alias("score"),
        )
    )


def _literal_frame(index: Index, literal: str, fields: Iterable[str]) -> DataFrame:
    spark = index.sparkSession
    rows = [(0, f, literal) for f in fields]
    lits = spark.createDataFrame(rows, "lit_id int, field string, literal string")
    return literal_tokens(lits, ["lit_id", "field"])


def _empty(index: Index) -> DataFrame:
    return index.sparkSession.createDataFrame([], MATCHES)


def match_literal(index: Index, literal: str, fields: Iterable[str] = FIELDS) -> DataFrame:
    """A literal in the given fields (term or phrase), scores added over fields."""
    fields = list(fields)
    toks = py_tokens(literal)
    if not toks:
        return _empty(index)
    lit_toks = _literal_frame(index, literal, fields)
    scored = score_literals(index, lit_toks, ["lit_id"], toks)
    return scored.groupBy("doc_id").agg(F.sum("score").alias("score"))


def match_term(index: Index, field: str, token: str) -> DataFrame:
    """Documents whose field holds exactly this one token, BM25 scored."""
    if len(py_tokens(token)) != 1:
        return _empty(index)
    return match_literal(index, token, [field])


def match_phrase(index: Index, field: str, literal: str) -> DataFrame:
    """Documents whose field holds the literal's tokens at consecutive
    positions; tf counts (possibly overlapping) occurrences."""
    return match_literal(index, literal, [field])


def match_fields(index: Index, literal: str, field: str | None = None) -> DataFrame:
    """A literal in each default field (title and body), or in the one named
    field, with the field scores added."""
    return match_literal(index, literal, [field] if field else FIELDS)


def match_phrase_prefix(index: Index, field: str, literal: str) -> DataFrame:
    """Phrase whose last token may be any term starting with the typed text.
    Every expansion counts; idf sums over the complete tokens only."""
    toks = py_tokens(literal)
    if len(toks) < 2:
        raise ValueError("a prefix phrase needs at least two tokens")
    spark = index.sparkSession
    head, last = toks[:-1], toks[-1]
    k = len(toks)
    lit_toks = spark.createDataFrame(
        [(0, field, i, t, k - 1) for i, t in enumerate(head)],
        "lit_id int, field string, token_pos int, term string, n_tokens int",
    )
    nx = index.narrowed(head)
    exact = nx.postings.filter(F.col("field") == field)
    heads = (
        lit_toks.join(exact, ["field", "term"])
        .groupBy("lit_id", "field", "doc_id", "dl")
        .agg(F.collect_list(F.struct("token_pos", "positions")).alias("occ"))
        .filter(F.size("occ") == k - 1)
        .select("lit_id", "field", "doc_id", "dl", F.transform(phrase_starts(F.col("occ")), lambda p: p + (k - 1)).alias("ends"))
        .filter(F.size("ends") > 0)
    )
    # Expansions are looked at only where the complete tokens stand, each by itself: a position holds one term.
    expansions = index.postings_for(None, [field]).filter((F.col("field") == field) & F.col("term").startswith(last))
    freqs = (
        expansions.select("doc_id", "positions")
        .join(heads, "doc_id")
        .select("lit_id", "field", "doc_id", "dl", F.size(F.array_intersect("ends", "positions")).alias("n"))
        .filter(F.col("n") > 0)
        .groupBy("lit_id", "field", "doc_id", "dl")
        .agg(F.sum("n").alias("tf"))
    )
    idfs = literal_idf(nx, lit_toks, ["lit_id"])
    return (
        freqs.join(idfs, ["lit_id", "field"])
        .join(_corpus(nx), "field")
        .select("doc_id", bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl")).alias("score"))
    )


def first_at_least(positions: Column, value: Column) -> Column:
    """Place (from 1) of the first of sorted positions that is not below
    ``value``, found by halving."""

    def halve(s: Column, _: Column) -> Column:
        middle = F.floor((s["lo"] + s["hi"]) / 2).cast("int")
        below = F.coalesce(F.try_element_at(positions, middle) < value, F.lit(False))
        return F.struct(F.when(below, middle + 1).otherwise(s["lo"]).alias("lo"), F.when(below, s["hi"]).otherwise(middle).alias("hi"))

    steps = F.sequence(F.lit(1), F.length(F.bin(F.size(positions))))
    start = F.struct(F.lit(1).alias("lo"), (F.size(positions) + 1).alias("hi"))
    return F.aggregate(steps, start, halve, lambda s: s["lo"])


def proximity_starts(cands: Column, slop: int) -> Column:
    """Start positions p_0 that begin a match within ``slop`` moves.

    ``cands`` is an array, one entry per query token in order, of that
    token's sorted positions in the field. For each start the candidate
    assignments are enumerated token by token, keeping the running cost
    sum |d_(i+1) - d_i| (d_i = p_i - i) and the positions already used, so
    positions stay distinct; a candidate is only kept while the cost is
    within the budget, which bounds every p_i to p_0 + i +- slop. Positions
    are sorted, so those in reach are looked up, and a frequent token costs
    no more than a rare one.
    """
    n = F.size(cands)

    def in_reach(positions: Column, s: Column, i: Column) -> Column:
        least = s["d"] + i - (F.lit(slop) - s["cost"])
        return F.slice(positions, first_at_least(positions, least), F.lit(2 * slop + 1))

    def extend(states: Column, i: Column) -> Column:
        return F.flatten(
            F.transform(
                states,
                lambda s: F.transform(
                    F.filter(
                        in_reach(F.element_at(cands, i + 1), s, i),
                        lambda p: (~F.array_contains(s["used"], p))
                        & ((s["cost"] + F.abs((p - i) - s["d"])) <= F.lit(slop)),
                    ),
                    lambda p: F.struct(
                        (p - i).alias("d"),
                        (s["cost"] + F.abs((p - i) - s["d"])).alias("cost"),
                        F.concat(s["used"], F.array(p)).alias("used"),
                    ),
                ),
            )
        )

    def survives(p0: Column) -> Column:
        start = F.array(F.struct(p0.alias("d"), F.lit(0).alias("cost"), F.array(p0).alias("used")))
        final = F.aggregate(
            F.sequence(F.lit(1), n - 1),
            start,
            lambda states, i: extend(states, i),
        )
        return F.size(final) > 0

    return F.filter(F.element_at(cands, 1), survives)


def match_proximity(index: Index, field: str, literal: str, slop: int) -> DataFrame:
    """Phrase match with a budget of position moves (slop)."""
    if slop < 0:
        raise ValueError("slop must be >= 0")
    toks = py_tokens(literal)
    k = len(toks)
    if k < 2:
        raise ValueError("a proximity match needs at least two tokens")
    spark = index.sparkSession
    lit_toks = spark.createDataFrame(
        [(0, field, i, t, k) for i, t in enumerate(toks)],
        "lit_id int, field string, token_pos int, term string, n_tokens int",
    )
    index = index.narrowed(toks)
    post = index.postings.filter(F.col("field") == field)
    grouped = (
        lit_toks.join(post, ["field", "term"])
        .groupBy("lit_id", "field", "doc_id", "dl")
        .agg(F.collect_list(F.struct("token_pos", "positions")).alias("occ"))
        .filter(F.size("occ") == k)
        .select(
            "lit_id",
            "field",
            "doc_id",
            "dl",
            F.transform(F.array_sort(F.col("occ")), lambda e: e["positions"]).alias("cands"),
        )
    )
    freqs = grouped.select(
        "lit_id", "field", "doc_id", "dl", F.size(proximity_starts(F.col("cands"), slop)).alias("tf")
    ).filter(F.col("tf") > 0)
    idfs = literal_idf(index, lit_toks, ["lit_id"])
    return (
        freqs.join(idfs, ["lit_id", "field"])
        .join(_corpus(index), "field")
        .select("doc_id", bm25(F.col("idf"), F.col("tf"), F.col("dl"), F.col("avgdl")).alias("score"))
    )


def _constant(df: DataFrame) -> DataFrame:
    return df.select("doc_id").distinct().select("doc_id", F.lit(1.0).alias("score"))


def match_term_set(index: Index, field: str, terms: Iterable[str]) -> DataFrame:
    """Documents whose field holds any of the tokens; constant score 1.0."""
    terms = sorted(set(terms))
    if not terms:
        return _empty(index)
    post = index.postings_for(terms, [field]).filter(F.col("field") == field)
    return _constant(post)


def match_term_range(
    index: Index,
    field: str,
    lo: str | None = None,
    hi: str | None = None,
    lo_inclusive: bool = True,
    hi_inclusive: bool = False,
) -> DataFrame:
    """Documents whose field holds a term within a UTF-8 byte-order range;
    constant score. A bound of None is open."""
    # Strings compare by their UTF-8 bytes under the default binary collation,
    # and literal bounds reach the Parquet scan of saved postings.
    post = index.postings_for(None, [field]).filter(F.col("field") == field)
    if lo is not None:
        post = post.filter(F.col("term") >= lo) if lo_inclusive else post.filter(F.col("term") > lo)
    if hi is not None:
        post = post.filter(F.col("term") <= hi) if hi_inclusive else post.filter(F.col("term") < hi)
    return _constant(post)


def check_instant(ts: str) -> None:
    """Raise ValueError unless ts is an RFC 3339 instant naming a real time."""
    m = re.fullmatch(INSTANT, ts or "")
    if not m:
        raise ValueError(f"not an RFC 3339 instant: {ts!r}")
    try:
        datetime.datetime.strptime(m[1][:19].upper(), "%Y-%m-%dT%H:%M:%S")
    except ValueError as err:
        raise ValueError(f"not a valid instant: {ts!r}") from err


def _second(ts: str) -> Column:
    # Folded to a literal by the optimizer, so the comparison reaches the scan.
    check_instant(ts)
    return instant_second(F.lit(ts))


def match_time(index: Index, ts: str) -> DataFrame:
    """Documents created within the same UTC second as an RFC 3339 instant."""
    return match_time_range(index, ts, ts, True, True)


def match_time_range(
    index: Index,
    t1: str | None = None,
    t2: str | None = None,
    t1_inclusive: bool = True,
    t2_inclusive: bool = False,
) -> DataFrame:
    """Documents whose creation time, in whole UTC seconds, lies in a range."""
    return index.documents.filter(time_range_condition(t1, t2, t1_inclusive, t2_inclusive)).select(
        "doc_id", F.lit(1.0).alias("score")
    )


def time_range_condition(
    t1: str | None, t2: str | None, t1_inclusive: bool = True, t2_inclusive: bool = False
) -> Column:
    """Condition on create_at for a range of whole UTC seconds, written as a
    range on the raw column so that Parquet statistics can skip row groups."""
    cond = F.lit(True)
    one = F.expr("INTERVAL 1 SECOND")
    c = F.col("create_at")
    if t1 is not None:
        s1 = _second(t1)
        cond = cond & (c >= s1 if t1_inclusive else c >= s1 + one)
    if t2 is not None:
        s2 = _second(t2)
        cond = cond & (c < s2 + one if t2_inclusive else c < s2)
    return cond


def match_all(index: Index) -> DataFrame:
    """Every document, constant score 1.0."""
    return index.documents.select("doc_id", F.lit(1.0).alias("score"))


__all__ = [
    "literal_tokens",
    "score_literals",
    "literal_frequencies",
    "literal_idf",
    "phrase_starts",
    "match_literal",
    "match_term",
    "match_phrase",
    "match_fields",
    "match_phrase_prefix",
    "match_proximity",
    "match_term_set",
    "match_term_range",
    "match_time",
    "match_time_range",
    "time_range_condition",
    "match_all",
    "check_instant",
]
