"""Fixed schemas of the collection tables. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

FIELDS = ("title", "body")

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("create_at", T.TimestampType()),
    ]
)

POSTINGS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("tf", T.LongType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("dl", T.LongType()),
    ]
)

TERM_STATS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("df", T.LongType()),
    ]
)

CORPUS_STATS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("n_docs", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("avgdl", T.DoubleType()),
    ]
)

MATCHES = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("score", T.DoubleType())])

HITS = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("title", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("create_at", T.StringType()),
    ]
)

KEYWORD_REQUESTS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("args", T.ArrayType(T.StringType())),
        T.StructField("combiner", T.StringType()),
        T.StructField("limit", T.LongType()),
    ]
)

TITLE_REQUESTS = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("limit", T.LongType()),
    ]
)

FORM_REQUESTS = (
    "query_id bigint, asked_at timestamp, groups array<struct<occur: string, boost: double, clauses: array<struct<"
    "occur: string, boost: double, form: string, field: string, text: string, terms: array<string>, "
    "lo: string, hi: string, bounds: string, slop: bigint>>>>, limit bigint"
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("ts", T.StringType()),
    ]
)

DOC_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PUSH_BATCHES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
