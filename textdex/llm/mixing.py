"""Mixing sources to target weights.

Every document gets a random key made from its id. Documents of a source are
put in order of their keys and taken until the source's budget of words is
used up; a budget above the source's size repeats it. Keys are cut in ranges,
so that the running sum of words needs no task to see a whole source: first
the sums of the ranges are added up, then the documents inside each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textdex.llm.tables import read_table, set_aside, stored

#: Ranges of the random keys within a source, a power of two.
RANGE_BITS = 10

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: float = 3) -> DataFrame:
    """Words to take of each source: ``(source, source_size, target)`` from
    ``(source, source_size)``.

    The sources in the order of their names, null last, take the weights in
    turn. They share the sum of all sizes by weight, but none gets more than
    ``most_epochs`` times its size; the others share what is left over. So
    all get ``level * weight`` or their limit. With the sources in the order
    of limit by weight, the level follows from the sums before and after
    each, and is the largest of the values they give.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(names) - 1, F.lit(len(weights)))
    shares = F.array(*[F.lit(float(w)) for w in weights])
    sized = sizes.withColumn("weight", F.get(shares, turn)).withColumn("limit", F.col("source_size") * float(most_epochs))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) - before) / after
    return (
        sized.withColumn("level", level)
        .withColumn("target", F.least("limit", F.max("level").over(whole) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: float = 3, seed: int = 0) -> DataFrame:
    """Add to each document how much of it the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``size``, its length in words;
    other columns pass through, but for those with the names of added ones. Adds ``source_size``, ``target`` (of its
    source, see :func:`source_targets`) and ``taken``: the words that the mix
    takes, repeats counted. A source's words add up to its rounded target, so
    the last document of a source may be taken in part. Documents of size 0
    are taken 0 times. The same rows give the same mix in every run.
    """
    docs = docs.drop("source_size", "target", "taken")
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    docs = docs.withColumn("_key", key).withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGE_BITS))
    sums = docs.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, most_epochs)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    ranges = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).select(
        ranges["source"].alias("_source"), F.col("_range").alias("_of"), "_before", "source_size", "target"
    )
    order = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_inside", F.coalesce(F.sum("size").over(order), F.lit(0)))
    placed = placed.join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before") - F.col("_inside")))
    taken = (epochs * F.col("size") + part).cast("long")
    return placed.withColumn("taken", taken).drop("_key", "_range", "_inside", "_source", "_of", "_before")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` with the columns they had, each as
    often as the mix takes it. Documents stay whole: the one in a source that
    the mix takes in part is taken or left, whichever is nearer to the target."""
    renamed, columns = set_aside(docs, "doc_id", "source", "text")
    mixed = mix_sources(renamed.withColumn("size", word_count("text")), **options).where("taken > 0")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return mixed.withColumn("_time", F.explode(F.array_repeat(F.lit(0), times))).select(*columns)


def mix_documents(spark, tables_dir: str) -> DataFrame:
    """How much of each of the ``documents`` goes into a mix of their sources."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
