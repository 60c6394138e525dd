"""Top-k and retrieval of stored fields.

Ties are real (exact copies score alike) and floating-point sums depend on
the order of addition, so ranking sorts by the score rounded to 6 decimals,
descending, then by doc_id; the unrounded score is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textdex.functions.timefmt import format_create_at

# Largest hit list that is broadcast to the document table as is; longer
# lists are joined with a shuffle.
BROADCAST_HITS = 100_000


#: Ids that share a partition of stored documents. Saved collections rely on it.
ID_RANGE = 1_000_000


def id_range() -> Column:
    """The partition of the column doc_id, rounded down also below zero."""
    return F.expr(f"(doc_id - pmod(doc_id, {ID_RANGE}L)) div {ID_RANGE}L")


def rank_order() -> list[Column]:
    return [F.round(F.col("score"), 6).desc(), F.col("doc_id").asc()]


def check_limit(k) -> int:
    if k is None or int(k) < 1:
        raise ValueError(f"limit must be >= 1, not {k!r}")
    return int(k)


def top_k(matches: DataFrame, k: int) -> DataFrame:
    """The k best matches, best first: rank (from 1), doc_id, score.

    orderBy + limit plans as TakeOrderedAndProject: each partition keeps its
    own k best and only those reach the final merge."""
    k = check_limit(k)
    best = matches.select("doc_id", "score").orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return best.select(F.row_number().over(w).alias("rank"), "doc_id", "score")


def top_k_per_request(matches: DataFrame, limit: Column | str = "limit", buckets: int | None = None) -> DataFrame:
    """Per query_id, the ``limit`` best matches: query_id, rank, doc_id, score.

    Two phases so that one request matching a third of the collection never
    lands in one task: matches are hash-partitioned by (query_id, bucket of
    doc_id); each bucket keeps its own ``limit`` best, and only those survive
    to the per-request ranking."""
    spark = matches.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    lim = F.col(limit) if isinstance(limit, str) else limit
    pre = (
        matches.withColumn("_lim", lim)
        .withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
        .repartition("query_id", "_bucket")
    )
    w1 = Window.partitionBy("query_id", "_bucket").orderBy(*rank_order())
    local = pre.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= F.col("_lim"))
    w2 = Window.partitionBy("query_id").orderBy(*rank_order())
    return (
        local.withColumn("rank", F.row_number().over(w2))
        .filter(F.col("rank") <= F.col("_lim"))
        .select("query_id", "rank", "doc_id", "score")
    )


def fetch_documents(documents: DataFrame, hits: DataFrame, max_hits: int | None = None) -> DataFrame:
    """Attach stored title, body and create_at (as RFC 3339 text) to hits,
    in rank order. Hits whose doc_id is not stored are dropped.

    ``max_hits`` is a known upper bound of the hit count (a requested limit).
    Within :data:`BROADCAST_HITS` the hits are broadcast, so that the document
    table is read without a shuffle; beyond it the planner joins by shuffle.
    Documents of a saved collection lie in partitions by id range (``part``):
    there, so few hits are ranked at once, and only their partitions are
    opened."""
    keys = [c for c in hits.columns if c in ("query_id", "rank", "doc_id", "score")]
    h = hits.select(*keys)
    if max_hits is not None and max_hits <= BROADCAST_HITS:
        if "part" in documents.columns:
            found = h.collect()
            ids = sorted({r.doc_id for r in found})
            documents = documents.where(F.col("part").isin(sorted({i // ID_RANGE for i in ids})) & F.col("doc_id").isin(ids))
            h = h.sparkSession.createDataFrame(found, h.schema)
        h = F.broadcast(h)
    joined = documents.select("doc_id", "title", "body", "create_at").join(h, "doc_id")
    out = [c for c in keys if c != "doc_id"]
    cols = [*(["query_id"] if "query_id" in out else []), F.col("rank").cast("int").alias("rank"), "doc_id", "score"]
    res = joined.select(*cols, "title", "body", format_create_at(F.col("create_at")).alias("create_at"))
    order = (["query_id"] if "query_id" in out else []) + ["rank"]
    return res.orderBy(*order)
