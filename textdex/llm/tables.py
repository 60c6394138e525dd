"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textdex.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame below ``spark.checkpoint.dir`` and read it back, so
    that later steps neither compute it again nor depend on the executors
    that made it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all but the used columns renamed, so that they clash with
    none that an operator adds, and the expressions that give back the columns
    as they were."""
    names = [c if c in used else f"_aside_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, docs.columns)]
