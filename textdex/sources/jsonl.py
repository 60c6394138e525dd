"""JSON-lines import files: one document object per line."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textdex.functions.jsondoc import decode_lines
from textdex.functions.timefmt import format_create_at
from textdex.schemas import FIELDS


def decoded_lines(lines: DataFrame) -> DataFrame:
    """Import lines (line_id, file_name, line_no, line) with reason, title
    and body added; reason is null for an accepted line."""
    return decode_lines(lines, "line")


def read_jsonl(lines: DataFrame) -> DataFrame:
    """Accepted lines as documents: line_id, title, body. Lines that do not
    decode as one document object are skipped silently."""
    return decoded_lines(lines).filter(F.col("reason").isNull()).select("line_id", "title", "body")


def json_reject_report(lines: DataFrame) -> DataFrame:
    """The lines read_jsonl skips: line_id, file_name, line_no, reason."""
    return decoded_lines(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in a folder: line_id, file_name (the path below
    the folder), line_no (from 1) and line.

    Only a line feed ends a line. ``line_id`` numbers the lines of the whole
    folder, so it is unique and the same at each reading. The files are
    numbered by their splits: lines are counted per split and then within it,
    so however the files are divided, no line is moved or sorted."""
    split = ["_path", "_start"]
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    raw = raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
    )
    splits = raw.groupBy(*split).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    before = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    splits = splits.withColumn("_file_before", F.min("_before").over(Window.partitionBy("_path")))
    line_id = F.col("_before") + F.col("_at") - F.col("_first") + 1
    path = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    below = re.sub(r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "", folder).rstrip("/") + "/"
    # One row per split of the files, so small enough to broadcast.
    return raw.join(F.broadcast(splits), split).select(
        line_id.alias("line_id"),
        F.substring(path, F.instr(path, below) + len(below), F.length(path)).alias("file_name"),
        (line_id - F.col("_file_before")).alias("line_no"),
        "line",
    )


def write_jsonl(documents: DataFrame, folder: str) -> None:
    """Write documents as JSON lines with title, body and create_at (text),
    replacing an earlier export. :func:`read_jsonl` accepts every line."""
    texts = [F.coalesce(f, F.lit("")).alias(f) for f in FIELDS]
    line = F.to_json(F.struct(*texts, format_create_at(F.col("create_at")).alias("create_at")))
    documents.select(line.alias("value")).write.mode("overwrite").option("lineSep", "\n").text(folder)
