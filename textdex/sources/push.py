"""Pushed batches: each request carries a JSON array of documents and is
accepted or rejected as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.functions.jsondoc import decode_payloads


def unique_requests(batches: DataFrame) -> DataFrame:
    """One row per request_id: redelivered copies count once."""
    return batches.dropDuplicates(["request_id"])


def decoded_requests(batches: DataFrame) -> DataFrame:
    """request_id, received_at, payload, reason (null when accepted) and
    docs (array of title/body structs), one row per request."""
    return decode_payloads(unique_requests(batches), "payload")


def documents_of(decoded: DataFrame) -> DataFrame:
    """Explode accepted requests into request_id, element_index, title, body."""
    return decoded.filter(F.col("reason").isNull()).select(
        "request_id", F.posexplode("docs").alias("element_index", "d")
    ).select(
        "request_id",
        F.col("element_index").cast("int").alias("element_index"),
        F.col("d.title").alias("title"),
        F.col("d.body").alias("body"),
    )


def read_json_batches(batches: DataFrame) -> DataFrame:
    """Documents of the accepted requests: request_id, element_index, title, body."""
    return documents_of(decoded_requests(batches))


def push_reject_report(batches: DataFrame) -> DataFrame:
    """Rejected requests with the reason: request_id, received_at, reason."""
    return decoded_requests(batches).filter(F.col("reason").isNotNull()).select(
        "request_id", "received_at", "reason"
    )
