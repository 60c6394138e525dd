"""Exact duplicates through an extendible-hash index on shared files.

The index has one entry for each distinct text: its hash, its digest, the
document that stays and the number of copies. Texts with the same hash are
compared byte by byte, so a collision makes a chain of entries under one key.
A directory addresses the entries by the leading bits of their hash. It starts
as one bucket; while a bucket is overfull, the directory doubles for it and
the bucket splits on the next bit. Each bucket, a range of keys, is one file
that one task owns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.llm.tables import read_table
from textdex.session import work_path

#: Entries that a bucket holds before it splits.
BUCKET_ENTRIES = 20_000
#: Bits of the hash that the directory can use: it has 2**14 addresses at most.
MOST_BITS = 14


def text_index(docs: DataFrame, hash_of: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """The stored index of the distinct texts of ``docs``: ``(bucket, key,
    text_sha256, keep_id, group_size)``.

    A null text counts as empty. ``keep_id`` is the largest doc_id of a text,
    null only if all are. Copies are combined before they are shuffled, so a
    text that makes up much of the corpus is no heavier than another.
    ``hash_of`` may be any function of the text's column; a poor one only
    makes longer chains.
    """
    entries = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("key", hash_of("text").cast("long"))
        .groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    path = work_path(docs.sparkSession, "text-entries")
    entries.write.parquet(path)
    entries = docs.sparkSession.read.schema(entries.schema).parquet(path)

    addressed = entries.withColumn("address", _address("key"))
    dealt = addressed.join(F.broadcast(directory(addressed)), "address").drop("address")  # 2**MOST_BITS rows at most
    path = work_path(docs.sparkSession, "text-index")
    dealt.repartition("bucket").sortWithinPartitions("bucket", "key").write.partitionBy("bucket").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)


def _address(key: str) -> Column:
    return F.shiftrightunsigned(key, 64 - MOST_BITS)


def directory(addressed: DataFrame, most: int = BUCKET_ENTRIES) -> DataFrame:
    """Which bucket each address leads to: ``(address, bucket)``.

    An address belongs to the shallowest bucket on its path of bits that is
    not overfull. Buckets are named by their leading bits after a 1, so that
    names of different depths differ.
    """
    counts = addressed.groupBy("address").agg(F.count("*").alias("entries"))
    paths = counts.select("address", "entries", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))).alias("depth"))
    name = F.expr(f"shiftright(address + {1 << MOST_BITS}, {MOST_BITS} - depth)")
    paths = paths.withColumn("bucket", name)
    filled = paths.groupBy("depth", "bucket").agg(F.sum("entries").alias("filled"))
    fitting = filled.where((F.col("filled") <= most) | (F.col("depth") == MOST_BITS)).select("bucket")
    return paths.join(fitting, "bucket").groupBy("address").agg(F.min("bucket").alias("bucket"))


def mark_copies(docs: DataFrame, hash_of: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Look every document up in the index of its corpus: ``(doc_id, keep_id,
    group_size, kept, text_sha256)``, one row per row of ``docs``.

    Of equal texts the document with the largest doc_id is kept. If a row is
    repeated as a whole, one of the repeats is kept. Other columns are not
    looked at.
    """
    index = text_index(docs, hash_of).select("key", "text_sha256", "keep_id", "group_size")
    text = F.coalesce("text", F.lit(""))
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
        .select("doc_id", hash_of("text").cast("long").alias("key"), F.sha2("text", 256).alias("text_sha256"))
        .groupBy("doc_id", "key", "text_sha256")
        .agg(F.count("*").alias("repeats"))
    )
    found = rows.join(index, ["key", "text_sha256"]).withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def mark_document_copies(spark, tables_dir: str) -> DataFrame:
    """Exact copies among ``documents``, dropped ones included."""
    return mark_copies(read_table(spark, tables_dir, "documents"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, one for each text,
    with all their columns."""
    kept = mark_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = rows.join(kept, (F.col("_digest") == F.col("_sha")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return rows.dropDuplicates(["_digest"]).select(*docs.columns)
