"""Input documents: projection onto the fixed (title, body) shape and the
ingest stamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.functions.timefmt import ingest_time


def normalize_documents(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project input rows onto (title, body); a missing or null field becomes
    "". Columns named in ``keep`` are carried along unchanged."""
    cols = df.columns
    text = [
        (F.coalesce(F.col(f).cast("string"), F.lit("")) if f in cols else F.lit("")).alias(f) for f in ("title", "body")
    ]
    return df.select(*[c for c in keep if c in cols], *text)


def stamp_create_at(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Add create_at: one ingest time per job, at millisecond precision (or
    a supplied column)."""
    return df.withColumn("create_at", at if at is not None else ingest_time())


def titled_texts(texts: DataFrame) -> DataFrame:
    """Plain texts (doc_id, text) in the collection's shape: the first line is
    the title, what follows its line feed the body. Both are "" for a null
    text; nothing is trimmed."""
    text = F.coalesce("text", F.lit(""))
    feed = F.instr(text, "\n")
    return normalize_documents(
        texts.select(
            "doc_id",
            F.substring_index(text, "\n", 1).alias("title"),
            F.when(feed > 0, F.substring(text, feed + 1, F.length(text))).alias("body"),
        ),
        keep=("doc_id",),
    )


# Reference SQL (DuckDB) for titled texts.
TITLED_TEXTS_SQL = """
SELECT doc_id,
       CASE WHEN instr(t, chr(10)) > 0 THEN left(t, instr(t, chr(10)) - 1) ELSE t END AS title,
       CASE WHEN instr(t, chr(10)) > 0 THEN substr(t, instr(t, chr(10)) + 1) ELSE '' END AS body
FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)"""
