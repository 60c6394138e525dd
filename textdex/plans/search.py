"""Ranked keyword searches, one request at a time.

Plan shape: narrowed postings scan -> phrase and term frequencies -> BM25
with broadcast statistics -> one aggregate per document -> TakeOrderedAndProject
-> broadcast join of the k hits to the documents (late materialization).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.index import Index
from textdex.operators.combine import (
    combine,
    combine_or,
    exclude_matches,
    keyword_search_matches,
    single_explain,
    single_request,
)
from textdex.operators.matching import time_range_condition
from textdex.operators.ranking import check_limit, fetch_documents, top_k
from textdex.schemas import HITS


def _no_hits(index: Index) -> DataFrame:
    return index.sparkSession.createDataFrame([], HITS)


def ranked(index: Index, matches: DataFrame, limit: int) -> DataFrame:
    """top_k then fetch_documents: stored texts are read for the hits only."""
    return fetch_documents(index.documents, top_k(matches, limit), max_hits=limit)


def search_title_body(index: Index, keys: Sequence[str], combiner: str, limit: int) -> DataFrame:
    """Best ``limit`` documents for keys over title and body, combined by
    AND or OR: rank, doc_id, score, title, body, create_at."""
    limit = check_limit(limit)
    single_request(index, [], combiner)  # validates the combiner
    if not keys:
        return _no_hits(index)
    return ranked(index, keyword_search_matches(index, keys, combiner), limit)


def search_title(index: Index, title: str, limit: int) -> DataFrame:
    """Best ``limit`` documents for one key searched in titles only."""
    limit = check_limit(limit)
    if title is None or not title.strip(" \t\r\n"):
        return _no_hits(index)
    return ranked(index, combine_or(index, [title], ["title"]), limit)


def search_in_time_range(
    index: Index,
    keys: Sequence[str],
    combiner: str,
    limit: int,
    t1: str | None,
    t2: str | None,
) -> DataFrame:
    """search_title_body restricted to documents created in [t1, t2) (whole
    UTC seconds). The time condition selects only; it adds no score."""
    limit = check_limit(limit)
    single_request(index, [], combiner)
    if not keys:
        return _no_hits(index)
    cond = time_range_condition(t1, t2, True, False)
    matches = keyword_search_matches(index, keys, combiner)
    in_range = index.documents.filter(cond).select("doc_id")
    return ranked(index, matches.join(in_range, "doc_id", "left_semi"), limit)


def search_with_exclusion(
    index: Index, keys: Sequence[str], combiner: str, negative: Sequence[str], limit: int
) -> DataFrame:
    """Ranked search that drops documents matching any negative key."""
    limit = check_limit(limit)
    return ranked(index, exclude_matches(index, keys, combiner, negative), limit)


def boosted_matches(index: Index, keys: Sequence[str], combiner: str, title_weight: float = 2.0) -> DataFrame:
    """Keyword matches in which every literal's title score is multiplied by
    ``title_weight`` before adding; body scores keep weight 1."""
    if not title_weight > 0:
        raise ValueError("title weight must be > 0")
    rows = single_explain(index, keys, combiner)
    weighted = rows.withColumn(
        "score", F.col("score") * F.when(F.col("field") == "title", F.lit(float(title_weight))).otherwise(F.lit(1.0))
    )
    return combine(weighted).select("doc_id", "score")


def boosted_title_search(
    index: Index, keys: Sequence[str], combiner: str, limit: int, title_weight: float = 2.0
) -> DataFrame:
    """Ranked search in which title matches weigh ``title_weight`` times more."""
    limit = check_limit(limit)
    single_request(index, [], combiner)
    if not keys:
        return _no_hits(index)
    return ranked(index, boosted_matches(index, keys, combiner, title_weight), limit)


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def keyword_search_sql(keys: Sequence[str], combiner: str, limit: int | None, fields: Sequence[str] = ("title", "body")) -> str:
    """Reference SQL (DuckDB, over a ``kb_docs`` view) for a keyword search:
    the same matching and BM25 scoring written as plain joins over exploded
    token positions. With ``limit`` None it returns the matches (doc_id,
    score); otherwise the ranked hits with stored fields."""
    from textdex.functions.tokens import py_literals
    from textdex.operators.indexing import TOKENS_CTE

    rows = [(k, j, lit) for k, key in enumerate(keys) for j, lit in enumerate(py_literals(key))]
    n_keys = len(keys)
    if rows:
        values = ", ".join(f"({k}, {j}, {_sql_text(lit)})" for k, j, lit in rows)
    else:
        values = "(0, 0, NULL)"
    field_list = ", ".join(_sql_text(f) for f in fields)
    having = f"HAVING count(DISTINCT key_pos) = {n_keys}" if combiner == "AND" else ""
    matches = f"""WITH {TOKENS_CTE},
lits(key_pos, literal_pos, literal) AS (VALUES {values}),
lit_toks AS (
    SELECT key_pos, literal_pos, CAST(unnest(range(len(tk))) AS INTEGER) AS token_pos, unnest(tk) AS term, len(tk) AS n
    FROM (SELECT key_pos, literal_pos, regexp_extract_all(literal, '(?s)[A-Za-z0-9]+|\\r\\n|.') AS tk
          FROM lits WHERE literal IS NOT NULL)
),
occ AS (
    SELECT l.key_pos, l.literal_pos, t.field, t.doc_id, t.pos - l.token_pos AS start, max(l.n) AS n, count(*) AS c
    FROM lit_toks l JOIN tokens t ON t.term = l.term
    WHERE t.field IN ({field_list})
    GROUP BY ALL
),
freq AS (SELECT key_pos, literal_pos, field, doc_id, count(*) AS tf FROM occ WHERE c = n GROUP BY ALL),
dl AS (SELECT doc_id, field, len(toks) AS dl FROM arrays),
cs AS (SELECT field, count(*) AS n_docs, sum(dl) * 1.0e0 / count(*) AS avgdl FROM dl GROUP BY field),
df AS (SELECT field, term, count(DISTINCT doc_id) AS df FROM tokens
       WHERE term IN (SELECT term FROM lit_toks) GROUP BY ALL),
idf AS (
    SELECT l.key_pos, l.literal_pos, df.field,
           sum(ln(1.0e0 + (cs.n_docs - df.df + 0.5e0) / (df.df + 0.5e0))) AS idf
    FROM lit_toks l JOIN df ON df.term = l.term JOIN cs ON cs.field = df.field
    GROUP BY ALL
),
scored AS (
    SELECT freq.key_pos, freq.doc_id,
           idf.idf * 2.2e0 * freq.tf / (freq.tf + 1.2e0 * (0.25e0 + 0.75e0 * dl.dl / cs.avgdl)) AS s
    FROM freq JOIN idf USING (key_pos, literal_pos, field) JOIN dl USING (doc_id, field) JOIN cs USING (field)
),
matches AS (SELECT doc_id, sum(s) AS score FROM scored GROUP BY doc_id {having})"""
    if limit is None:
        return matches + "\nSELECT doc_id, score FROM matches"
    return (
        matches
        + f""",
top AS (
    SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS INTEGER) AS rank, doc_id, score
    FROM matches QUALIFY rank <= {int(limit)}
)
SELECT top.rank, top.doc_id, top.score, k.title, k.body,
       regexp_replace(strftime(timezone('UTC', k.create_at), '%Y-%m-%dT%H:%M:%S.%g'), '\\.?0{{1,3}}$', '') || 'Z'
         AS create_at
FROM top JOIN kb_docs k USING (doc_id)
ORDER BY top.rank"""
    )
