"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textdex import schemas

TABLE_SCHEMAS = {
    "kb_docs": schemas.DOCUMENTS,
    "doc_lines": schemas.DOC_LINES,
    "push_batches": schemas.PUSH_BATCHES,
    "keyword_requests": schemas.KEYWORD_REQUESTS,
    "title_requests": schemas.TITLE_REQUESTS,
    "form_requests": schemas.FORM_REQUESTS,
    "delete_requests": schemas.DELETE_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema; fails if it is missing.

    All times are UTC, so the session is set to that zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A large table already arrives in many splits and is returned as is; a
    small file stored as a single row group would otherwise put all its
    tokenizing into one or two tasks."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a collection given as a kb_docs table."""
    return spread(read_table(spark, tables_dir, "kb_docs"))
