"""A saved collection: documents and index tables as Parquet datasets.

Layout below the collection root::

    documents/write_id=<w>/part=<p>/     doc_id, title, body, create_at (+ origin_id, origin_pos)
    postings/index_id=<i>/field=<f>/     term, n_tokens, doc_ids, dls, positions
    term_stats/index_id=<i>/             field, term, df
    corpus_stats/index_id=<i>/           field, n_docs, n_tokens
    requests/write_id=<w>/               request_id (pushed requests that were taken in)
    deletions/deletion=<d>/              write_id, doc_id
    batches/batch_id=<b>/                write_id, index_id, max_doc_id

A batch is what a caller appends: an import, or a log of pushed requests. Its
rows go to partitions of their own, and its row in ``batches`` is written last.
Readers keep the rows that ``batches`` names, so a failed write is never seen,
and a repeated batch replaces the earlier one as a whole.

A deletion writes the ids that it removes; readers drop them by an anti-join.
Nothing that a batch wrote is changed by it. Statistics are sums over the
batches: of those that lost documents they are counted from the postings left,
of all others they are read as written.

Documents lie in partitions by ranges of ids, so that attaching texts to a few
hits opens only the partitions of those hits. Postings are stored in segments:
a file holds those of a range of documents, sorted by term, so that an index is
written without moving postings between tasks and a term lookup skips row groups.
A row lists the postings of a term in some thousand documents, as a row for each
posting takes most of the time of a write.

An :class:`Index` shows the collection as it was when it was opened; open it
again after a write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textdex import schemas
from textdex.functions.timefmt import ingest_time, parse_instant
from textdex.index import Index
from textdex.operators.indexing import listed_postings, posting_lists
from textdex.operators.matching import check_instant
from textdex.operators.ranking import id_range
from textdex.plans.deletes import deleted_documents
from textdex.session import ensure_checkpointing
from textdex.sources.documents import normalize_documents, stamp_create_at
from textdex.sources.jsonl import read_jsonl, read_line_files
from textdex.sources.push import read_json_batches

#: Schema and partition columns of each table.
TABLES = {
    "documents": (
        "doc_id bigint, title string, body string, create_at timestamp, origin_id bigint, origin_pos int, "
        "write_id string, part bigint",
        ["write_id", "part"],
    ),
    "postings": (
        "term string, n_tokens bigint, doc_ids array<bigint>, dls array<bigint>, positions array<array<int>>, "
        "index_id string, field string",
        ["index_id", "field"],
    ),
    "term_stats": ("field string, term string, df bigint, index_id string", ["index_id"]),
    "corpus_stats": ("field string, n_docs bigint, n_tokens bigint, index_id string", ["index_id"]),
    "requests": ("request_id bigint, write_id string", ["write_id"]),
    "deletions": ("write_id string, doc_id bigint, deletion string", ["deletion"]),
    "batches": ("write_id string, index_id string, max_doc_id bigint, batch_id string", ["batch_id"]),
}

#: Characters of text that one segment of postings covers at most, give or take a document.
SEGMENT_CHARS = 8_000_000


class CollectionError(RuntimeError):
    """No collection at a path, or a write that would break one."""


class Collection:
    """A collection rooted at a path on a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _read(self, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(TABLES[table][0]).parquet(self.path(table))
        except Exception as err:  # a missing path is an AnalysisException
            raise CollectionError(f"no collection at {self.root}") from err

    def _write(self, rows: DataFrame, table: str, mode: str = "append") -> None:
        """Add partitions to a table; ``overwrite`` replaces those that ``rows`` has."""
        writer = rows.to(self._read(table).schema).write.mode(mode).partitionBy(*TABLES[table][1])
        writer.option("partitionOverwriteMode", "dynamic").option("compression", "zstd").parquet(self.path(table))

    # -- lifecycle --------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Collection:
        """Replace whatever collection is at ``root`` with an empty one,
        touching only this collection's own tables."""
        c = cls(spark, root)
        for table, (schema, parts) in TABLES.items():
            spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(*parts).parquet(c.path(table))
        return c

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Collection:
        """Open an existing collection; fail when there is none."""
        c = cls(spark, root)
        c._read("batches").schema  # raises when absent
        return c

    def delete_all(self) -> DataFrame:
        """Empty the collection, keeping it usable; returns its statistics."""
        return Collection.create(self.spark, self.root).corpus_stats()

    # -- reading ----------------------------------------------------------
    def _current(self, table: str) -> DataFrame:
        """The rows of a table that belong to a batch, deleted documents included."""
        key = TABLES[table][1][0]
        return self._read(table).join(self._read("batches").select(key), key, "left_semi")

    def _live(self, table: str) -> DataFrame:
        """The rows of documents or postings whose document is not deleted."""
        rows, deleted, key = self._current(table), self._read("deletions"), TABLES[table][1][0]
        rows = listed_postings(rows) if table == "postings" else rows
        if deleted.isEmpty():
            return rows
        gone = deleted.join(self._read("batches"), "write_id").select(key, "doc_id")
        return rows.join(gone, [key, "doc_id"], "left_anti")

    def documents(self, with_origin: bool = False) -> DataFrame:
        origin = ["origin_id", "origin_pos"] if with_origin else []
        return self._live("documents").select("doc_id", "title", "body", "create_at", *origin)

    def postings(self) -> DataFrame:
        return self._live("postings").select("field", "term", "doc_id", "tf", "positions", "dl")

    def _statistics(self, table: str) -> DataFrame:
        """Statistics by batch: as written where no document has gone since,
        else counted from the rows left."""
        written, deleted = self._current(table), self._read("deletions")
        if deleted.isEmpty():
            return written
        lost = self._read("batches").join(deleted, "write_id", "left_semi").select("write_id", "index_id")
        postings = self._live("postings").join(lost, "index_id", "left_semi").withColumns({"n_docs": F.lit(1), "n_tokens": F.col("tf")})
        counted = term_stats(postings) if table == "term_stats" else corpus_stats(self._live("documents").join(lost, "write_id"), postings)
        return written.join(lost, "index_id", "left_anti").unionByName(counted)

    def term_stats(self) -> DataFrame:
        return self._statistics("term_stats").groupBy("field", "term").agg(F.sum("df").alias("df"))

    def corpus_stats(self) -> DataFrame:
        zeros = self.spark.createDataFrame([(f, 0, 0) for f in schemas.FIELDS], "field string, n_docs bigint, n_tokens bigint")
        return (
            self._statistics("corpus_stats")
            .select("field", "n_docs", "n_tokens")
            .unionByName(zeros)
            .groupBy("field")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .withColumn("avgdl", F.try_divide(F.col("n_tokens").cast("double"), F.col("n_docs").cast("double")))
        )

    def index(self) -> Index:
        """The collection as a searchable :class:`Index` over its saved tables."""
        documents = self._live("documents").select("doc_id", "title", "body", "create_at", "part")
        return Index(documents, self.postings(), self.term_stats(), self.corpus_stats())

    def max_doc_id(self) -> int:
        """The highest doc_id of any batch, deleted documents included."""
        top = self._read("batches").agg(F.max("max_doc_id")).first()[0]
        return -1 if top is None else top

    def has_batch(self, batch_id: str) -> bool:
        return not self._read("batches").where(F.col("batch_id") == batch_id).isEmpty()

    # -- writing ----------------------------------------------------------
    def write_batch(self, docs: DataFrame, batch_id: str, pushed: bool = False) -> DataFrame:
        """Store documents that carry doc_id and create_at (and may carry
        origin_id and origin_pos) as one batch with its index, replacing an
        earlier batch of that name. ``pushed`` documents have their request's
        id in origin_id, which is listed as taken in.

        Ids and stamps are evaluated once, when the documents are written; all
        else is derived from the written rows, which are returned."""
        write_id = uuid.uuid4().hex
        origin = {c: F.lit(None) for c in ("origin_id", "origin_pos") if c not in docs.columns}
        rows = docs.withColumns(origin | {"write_id": F.lit(write_id), "part": id_range()})
        self._write(rows.sortWithinPartitions("doc_id"), "documents")
        written = self._read("documents").where(F.col("write_id") == write_id)
        if pushed:
            self._write(written.select(F.col("origin_id").alias("request_id"), "write_id").distinct(), "requests")
        self._write_index(written.withColumn("index_id", F.col("write_id")), F.col("index_id") == write_id)
        top = max(self.max_doc_id(), written.agg(F.coalesce(F.max("doc_id"), F.lit(-1))).first()[0])
        marker = self.spark.createDataFrame([(write_id, write_id, top, batch_id)], TABLES["batches"][0])
        self._write(marker, "batches", "overwrite")
        return written

    def _write_index(self, docs: DataFrame, new: Column) -> None:
        """Write postings and statistics of stored documents, by index_id;
        ``new`` tells their index_ids from those already there.

        Only the texts are dealt out, in segments small enough to be sorted
        in memory. The statistics are counted from the written postings."""
        size = F.length(F.coalesce("title", F.lit(""))) + F.length(F.coalesce("body", F.lit("")))
        chars = docs.agg(F.sum(size)).first()[0] or 0
        cores = self.spark.sparkContext.defaultParallelism
        segments = 1 + chars // min(SEGMENT_CHARS, max(chars // cores, SEGMENT_CHARS // 100))
        texts = docs.select("index_id", "doc_id", "title", "body").repartitionByRange(segments, "index_id", "doc_id")
        lists = posting_lists(texts.sortWithinPartitions("index_id", "doc_id"))
        self._write(lists.sortWithinPartitions("index_id", "field", "term"), "postings")
        written = self._read("postings").where(new).withColumn("n_docs", F.size("doc_ids"))
        self._write(term_stats(written), "term_stats")
        self.write_corpus_stats(docs, written)

    def write_corpus_stats(self, docs: DataFrame, postings: DataFrame) -> None:
        self._write(corpus_stats(docs, postings), "corpus_stats")

    def delete_batch(self, doomed: DataFrame, deletion: str) -> DataFrame:
        """Remove the live documents whose doc_id is in ``doomed``; returns the
        removed doc_ids. A deletion of that name that is already there is not
        applied again: a replay returns what it removed the first time."""
        named = F.col("deletion") == deletion
        if self._read("deletions").where(named).isEmpty():
            gone = self._live("documents").join(doomed.select("doc_id").distinct(), "doc_id", "left_semi")
            self._write(gone.select("write_id", "doc_id", F.lit(deletion).alias("deletion")), "deletions")
        return self._read("deletions").where(named).select("doc_id")


def term_stats(postings: DataFrame) -> DataFrame:
    """Documents with each term, by part of the index. Rows of ``postings``
    tell their ``n_docs`` and ``n_tokens``."""
    return postings.groupBy("index_id", "field", "term").agg(F.sum("n_docs").alias("df"))


def corpus_stats(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """Documents (those with an empty field included) and tokens of each
    field, by part of the index."""
    fields = F.explode(F.array(*[F.lit(f) for f in schemas.FIELDS])).alias("field")
    counted = docs.groupBy("index_id").agg(F.count(F.lit(1)).alias("n_docs")).select("index_id", fields, "n_docs")
    summed = postings.groupBy("index_id", "field").agg(F.sum("n_tokens").alias("n_tokens"))
    return counted.join(summed, ["index_id", "field"], "left").withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)))


def new_batch_id(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def assign_ids(docs: DataFrame, first_id: int) -> DataFrame:
    """Give each row a new doc_id of at least ``first_id``, unique without a
    shuffle or a single-task numbering step."""
    return docs.withColumn("doc_id", F.lit(first_id) + F.monotonically_increasing_id())


def bulk_load(spark: SparkSession, root: str, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Create a collection at ``root`` (replacing one that is there) and
    load ``docs`` (title, body[, origin_id]) as one stamped batch.

    Returns the stored rows, for the caller to compare their count."""
    coll = Collection.create(spark, root)
    return append(coll, docs, batch_id)


def append(coll: Collection, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Append documents (title, body[, origin_id, origin_pos]) as one new
    batch, stamped with one ingest time; duplicates are kept. Rerunning with
    the same ``batch_id`` replaces that batch."""
    clean = stamp_create_at(normalize_documents(docs, keep=("origin_id", "origin_pos")))
    return coll.write_batch(assign_ids(clean, coll.max_doc_id() + 1), batch_id or new_batch_id())


def import_documents(coll: Collection, docs: DataFrame, batch_id: str = "import") -> DataFrame:
    """Store documents that already have doc_id and create_at (an existing
    collection given as a table) as one batch, keeping their values."""
    rows = docs.select("doc_id", "title", "body", "create_at")
    return coll.write_batch(rows.repartitionByRange("doc_id"), batch_id)


def import_line_files(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Create a collection at ``root`` (replacing one that is there) from all
    JSON-lines files of a folder, as one batch; fail unless every accepted
    line is stored. Returns file_name, line_no, doc_id, title and body. Lines
    keep their doc_id when the same folder is imported again."""
    lines = read_line_files(spark, folder)
    accepted = read_jsonl(lines)
    coll = Collection.create(spark, root)
    stamped = stamp_create_at(accepted.withColumnRenamed("line_id", "doc_id"))
    import_documents(coll, stamped)
    stored, expected = coll.documents(), accepted.count()
    if (n := stored.count()) != expected:
        raise CollectionError(f"stored {n} documents, expected {expected}")
    places = lines.select(F.col("line_id").alias("doc_id"), "file_name", "line_no")
    return stored.join(places, "doc_id").select("file_name", "line_no", "doc_id", "title", "body")


def restore(
    spark: SparkSession, root: str, at: str, added: DataFrame, pushes: DataFrame, deletes: DataFrame
) -> Collection:
    """Write the collection as it stood at the instant ``at`` to a new root.

    ``added`` holds documents by their creation time, ``pushes`` the pushed
    requests and ``deletes`` the deletion requests, which remove only what was
    there when they were asked. Events after ``at`` don't count."""
    check_instant(at)
    until = parse_instant(F.lit(at))
    ensure_checkpointing(spark)
    received = pushes.groupBy("request_id").agg(F.min("received_at").alias("since")).where(F.col("since") <= until)
    pushed = read_json_batches(pushes).join(received, "request_id")
    top = added.agg(F.max("doc_id")).first()[0]
    pushed = assign_ids(pushed, 0 if top is None else top + 1)
    docs = added.where(F.col("create_at") <= until).withColumn("since", F.col("create_at"))
    docs = docs.unionByName(
        stamp_create_at(pushed, F.date_trunc("millisecond", "since")).select("doc_id", "title", "body", "create_at", "since")
    ).checkpoint()
    # The latest deletion of a document removes all that the earlier ones do.
    removed = deleted_documents(Index.from_documents(docs), deletes.where(F.col("asked_at") <= until))
    removed = removed.join(docs.select("doc_id", "since"), "doc_id").where(F.unix_micros("since") <= F.col("asked"))
    coll = Collection.create(spark, root)
    import_documents(coll, docs.join(removed, "doc_id", "left_anti"), "restore")
    return coll


def reindex(coll: Collection) -> DataFrame:
    """Rebuild postings, term_stats and corpus_stats from the stored
    documents; returns corpus_stats read back. Searches use the earlier index
    until the new one is complete."""
    version = uuid.uuid4().hex
    index_id = F.concat_ws("-", "write_id", F.lit(version))
    coll._write_index(coll._live("documents").withColumn("index_id", index_id), F.col("index_id").endswith(version))
    batches = coll._read("batches").withColumn("index_id", index_id)
    ensure_checkpointing(coll.spark)
    coll._write(batches.checkpoint(), "batches", "overwrite")
    return coll.corpus_stats()


def remove_documents(coll: Collection, doomed: DataFrame, out_root: str) -> Collection:
    """Write the collection without the doc_ids in ``doomed`` to a new root.

    Batches keep their names, and applied requests stay listed. What remains
    is indexed anew, as moving its postings would take more than its texts."""
    if out_root.rstrip("/") == coll.root:
        raise CollectionError("the remaining collection must go to a new location")
    out = Collection.create(coll.spark, out_root)
    ids = doomed.select("doc_id").distinct()
    out._write(coll._live("documents").join(ids, "doc_id", "left_anti"), "documents")
    batches = coll._read("batches")
    kept = out._read("documents").join(batches.select("write_id", "index_id"), "write_id")
    out._write_index(kept, F.lit(True))
    out._write(coll._current("requests"), "requests")
    out._write(batches, "batches")
    return out


def append_pushed(coll: Collection, pushes: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Append the documents of every accepted request of a push log that the
    collection has not taken in yet.

    A rejected request adds nothing. One delivered again (in this log, in a
    later one, or after its documents were deleted) adds nothing either, as
    the collection lists the requests it has applied. Neither does a log whose
    ``batch_id`` is already there. Returns the added rows: request_id,
    element_index, doc_id, title, body, create_at."""
    batch_id = batch_id or new_batch_id("push")
    if coll.has_batch(batch_id):
        written = coll._read("batches").where(F.col("batch_id") == batch_id).select("write_id")
        return pushed_rows(coll._live("documents").join(written, "write_id", "left_semi"))
    docs = read_json_batches(pushes).join(coll._current("requests"), "request_id", "left_anti")
    rows = assign_ids(docs, coll.max_doc_id() + 1).select(
        "doc_id",
        "title",
        "body",
        ingest_time().alias("create_at"),
        F.col("request_id").alias("origin_id"),
        F.col("element_index").alias("origin_pos"),
    )
    return pushed_rows(coll.write_batch(rows, batch_id, pushed=True))


def pushed_rows(docs: DataFrame) -> DataFrame:
    """Documents with origin columns shown as pushed rows."""
    return docs.select(
        F.col("origin_id").alias("request_id"),
        F.col("origin_pos").alias("element_index"),
        "doc_id",
        "title",
        "body",
        "create_at",
    )
