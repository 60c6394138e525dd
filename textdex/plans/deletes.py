"""Deletion by title key and creation second.

A request (request_id, title, ts) removes every document whose title
matches the key the way a title search does (literals OR-ed, title field
only) and whose creation time lies in the UTC second named by ts. One
request may remove many documents (a common title, a bulk-load second); one
that matches nothing is not an error. Invalid requests are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.functions.occurrences import last_removals
from textdex.functions.timefmt import format_create_at, instant_second
from textdex.functions.tokens import literals, tokens
from textdex.index import Index

#: Characters of titles of one second, and phrases, that meet at a time.
BLOCK_CHARS = 4_000_000
BLOCK_PHRASES = 500_000


def validate_delete_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid, second (the UTC second ts selects, when valid)."""
    second = instant_second(F.col("ts"))
    valid = F.col("title").isNotNull() & second.isNotNull()
    return requests.select(
        "request_id",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, second).alias("second"),
    )


def invalid_delete_requests(requests: DataFrame) -> DataFrame:
    """The requests that are skipped: request_id, title, ts."""
    checked = validate_delete_requests(requests).filter(~F.col("valid")).select("request_id")
    return requests.join(checked, "request_id", "left_semi").select("request_id", "title", "ts")


def delete_pairs(index: Index, requests: DataFrame) -> DataFrame:
    """(request_id, doc_id) for every valid request and each document it removes.

    Requests and documents meet on the second and on that token of a key's
    literal which the fewest titles of the second hold, so a bulk load within
    one second, or a common first word, brings no more titles together than
    the literal needs. Only then is the title searched for the whole literal.
    Equal requests are resolved once."""
    checked = validate_delete_requests(requests).filter(F.col("valid"))
    reqs = requests.join(checked, "request_id").select("request_id", "title", "second")
    wanted = (
        reqs.select("title", "second")
        .distinct()
        .select("title", "second", F.explode(literals(F.col("title"))).alias("literal"))
        .withColumn("phrase", tokens(F.col("literal")))
    )
    named = index.documents.select(
        "doc_id", F.date_trunc("second", F.col("create_at")).alias("second"), tokens(F.col("title")).alias("words")
    )
    sought = wanted.select("title", "second", "phrase", F.explode(F.array_distinct("phrase")).alias("token"))
    held = named.select("doc_id", "second", "words", F.explode(F.array_distinct("words")).alias("token"))
    held = held.join(sought.select("second", "token").distinct(), ["second", "token"], "left_semi")
    titles = held.groupBy("second", "token").agg(F.count(F.lit(1)).alias("titles"))
    rarest = (  # a token that no title of the second holds leaves its phrase without a match
        sought.join(titles, ["second", "token"])
        .groupBy("title", "second", "phrase")
        .agg(F.min(F.struct("titles", "token")).alias("rarest"), F.count(F.lit(1)).alias("known"))
        .where(F.col("known") == F.size(F.array_distinct("phrase")))
        .select("title", "second", "phrase", "rarest.token")
    )
    starts = F.sequence(F.lit(1), F.size("words") - F.size("phrase") + 1)
    holds = F.exists(starts, lambda i: F.slice("words", i, F.size("phrase")) == F.col("phrase"))
    found = (
        held.join(rarest, ["second", "token"])
        .where((F.size("words") >= F.size("phrase")) & F.when(F.size("words") >= F.size("phrase"), holds))
        .select("title", "second", "doc_id")
        .distinct()
    )
    return reqs.join(found, ["title", "second"]).select("request_id", "doc_id")


def deleted_documents(index: Index, requests: DataFrame) -> DataFrame:
    """The documents that any valid request removes: doc_id, and ``asked``, the
    latest ``asked_at`` of their requests in microseconds (0 without that column).

    A bulk load puts all its documents into one second, and as many requests may
    name it. So they are not paired: the different phrases of a second are searched
    together in blocks of its titles, and a document leaves its block once."""
    asked = F.unix_micros("asked_at") if "asked_at" in requests.columns else F.lit(0)
    phrases = (
        requests.select("title", instant_second(F.col("ts")).alias("second"), F.coalesce(asked, F.lit(0)).alias("asked"))
        .where("second IS NOT NULL")
        .select("second", F.explode(literals(F.col("title"))).alias("phrase"), "asked")
        .groupBy("second", "phrase")
        .agg(F.max("asked").alias("asked"))
    )
    titles = index.documents.select("doc_id", F.date_trunc("second", F.col("create_at")).alias("second"), "title").where("title != ''")
    parts = phrases.groupBy("second").agg((1 + F.count(F.lit(1)) / BLOCK_PHRASES).cast("int").alias("parts"))
    blocks = titles.groupBy("second").agg((1 + F.sum(F.length("title")) / BLOCK_CHARS).cast("int").alias("blocks"))
    sizes = parts.join(blocks, "second")

    def each(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def nth(key: str, n: str):
        return F.pmod(F.xxhash64(key), F.col(n)).cast("int")

    titles = titles.join(sizes, "second").select("second", nth("doc_id", "blocks").alias("block"), each("parts").alias("part"), "doc_id", "title")
    phrases = phrases.join(sizes, "second").select("second", each("blocks").alias("block"), nth("phrase", "parts").alias("part"), "phrase", "asked")
    titles, phrases = (t.groupBy("second", "block", "part") for t in (titles, phrases))
    doc_id = index.documents.schema["doc_id"].dataType.simpleString()
    found = titles.cogroup(phrases).applyInArrow(last_removals, f"doc_id {doc_id}, asked bigint")
    return found.groupBy("doc_id").agg(F.max("asked").alias("asked"))


def delete_preview(index: Index, requests: DataFrame) -> DataFrame:
    """request_id, doc_id, title, create_at (text) of every document each
    valid request would delete."""
    pairs = delete_pairs(index, requests)
    return pairs.join(index.documents.select("doc_id", "title", "create_at"), "doc_id").select(
        "request_id", "doc_id", "title", format_create_at(F.col("create_at")).alias("create_at")
    )


def remaining_documents(index: Index, requests: DataFrame) -> DataFrame:
    """The documents left after applying every valid request."""
    return index.documents.join(deleted_documents(index, requests), "doc_id", "left_anti")
