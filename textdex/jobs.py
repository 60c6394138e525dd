"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input tables
(``kb_docs.parquet``, ``doc_lines.parquet``, ``push_batches.parquet``,
``keyword_requests.parquet``, ``title_requests.parquet``,
``delete_requests.parquet``, ``form_requests.parquet``) and returns a DataFrame. ``kb_docs`` is the
stored collection; jobs that search it derive the index from it on the fly.
Jobs that write (collections, exports) put their output in a fresh folder
below the session's ``spark.checkpoint.dir``, or below ``out`` when given.

Search parameters have defaults so that each job can run as is; pass your
own keys, limits and bounds as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textdex.functions.timefmt import format_create_at, format_stamp
from textdex.index import Index
from textdex.operators import combine as C
from textdex.operators import indexing as I
from textdex.operators import matching as M
from textdex.operators import ranking as R
from textdex.plans import batch as B
from textdex.plans import collection as CO
from textdex.plans import deletes as D
from textdex.plans import forms as FO
from textdex.plans import search as S
from textdex.plans import vocabulary as V
from textdex.streaming import ingest as ST
from textdex.session import work_path
from textdex.sources import jsonl, push
from textdex.sources.documents import stamp_create_at as stamp_documents
from textdex.sources.documents import titled_texts
from textdex.sources.tables import read_documents, read_table, spread, table_path

DEFAULT_KEYS = ("常见问题", "with")
DEFAULT_COMBINER = "OR"
DEFAULT_LIMIT = 10
DEFAULT_TITLE = "常见问题解答"
DEFAULT_LITERAL = "常见问题"

# Reference SQL (DuckDB, over views named like the tables) for the jobs with
# their default parameters.
SEARCH_TITLE_BODY_SQL = S.keyword_search_sql(DEFAULT_KEYS, DEFAULT_COMBINER, DEFAULT_LIMIT)
FETCH_DOCUMENTS_SQL = SEARCH_TITLE_BODY_SQL
TOP_K_SQL = f"SELECT rank, doc_id, score FROM ({SEARCH_TITLE_BODY_SQL})"
COMBINE_OR_SQL = S.keyword_search_sql(DEFAULT_KEYS, "OR", None)
COMBINE_AND_SQL = S.keyword_search_sql(DEFAULT_KEYS, "AND", None)
SEARCH_TITLE_SQL = S.keyword_search_sql([DEFAULT_TITLE], "OR", DEFAULT_LIMIT, fields=("title",))
MATCH_FIELDS_SQL = S.keyword_search_sql([DEFAULT_LITERAL], "OR", None)
MATCH_ALL_SQL = "SELECT doc_id, 1.0e0 AS score FROM kb_docs"
MATCH_TERM_SQL = S.keyword_search_sql(["with"], "OR", None, fields=("body",))
MATCH_PHRASE_SQL = S.keyword_search_sql([DEFAULT_LITERAL], "OR", None, fields=("title",))
MATCH_TERM_SET_SQL = (
    f"WITH {I.TOKENS_CTE} SELECT DISTINCT doc_id, 1.0e0 AS score FROM tokens "
    "WHERE field = 'title' AND term IN ('问', '答')"
)
MATCH_TERM_RANGE_SQL = (
    f"WITH {I.TOKENS_CTE} SELECT DISTINCT doc_id, 1.0e0 AS score FROM tokens "
    "WHERE field = 'title' AND term >= 'A' AND term < 'C'"
)
MATCH_TIME_SQL = (
    "SELECT doc_id, 1.0e0 AS score FROM kb_docs "
    "WHERE date_trunc('second', create_at) = TIMESTAMPTZ '2024-01-08 03:15:42+00'"
)
MATCH_TIME_RANGE_SQL = (
    "SELECT doc_id, 1.0e0 AS score FROM kb_docs "
    "WHERE date_trunc('second', create_at) >= TIMESTAMPTZ '2024-01-01 00:00:00+00' "
    "AND date_trunc('second', create_at) < TIMESTAMPTZ '2024-01-08 00:00:00+00'"
)
TERM_PREFIX_SUGGEST_SQL = f"""WITH {I.TOKENS_CTE},
df AS (SELECT term, count(DISTINCT doc_id) AS df FROM tokens WHERE field = 'title' AND starts_with(term, '常') GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY df DESC, term) AS INTEGER) AS rank, term, df FROM df
QUALIFY rank <= 10"""
EXCLUDE_MATCHES_SQL = (
    f"SELECT * FROM ({S.keyword_search_sql(['常见问题'], 'OR', None)}) "
    f"WHERE doc_id NOT IN (SELECT doc_id FROM ({S.keyword_search_sql(['解答'], 'OR', None)}))"
)
COMBINE_REQUIRED_OPTIONAL_SQL = (
    f"SELECT r.doc_id, r.score + coalesce(o.score, 0.0e0) AS score "
    f"FROM ({S.keyword_search_sql(['常见问题'], 'AND', None)}) r "
    f"LEFT JOIN ({S.keyword_search_sql(['with'], 'OR', None)}) o USING (doc_id)"
)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kb_docs collection with its fixed schema, spread over at least one partition per core."""
    return read_documents(spark, tables_dir)


def index(spark: SparkSession, tables_dir: str) -> Index:
    """An index derived on the fly from the kb_docs collection."""
    return Index.from_documents(documents(spark, tables_dir))


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or work_path(spark, name)


# -- index tables -----------------------------------------------------------


def tokenize_corpus(spark, tables_dir):
    """Positioned tokens of every document field."""
    return I.tokenize_corpus(documents(spark, tables_dir)).select(
        "doc_id", "field", F.col("pos").cast("int").alias("pos"), "term"
    )


def postings(spark, tables_dir):
    """Positional inverted index of the collection."""
    return I.postings(documents(spark, tables_dir))


def field_lengths(spark, tables_dir):
    """Token count of each document field."""
    return I.field_lengths(documents(spark, tables_dir))


def term_stats(spark, tables_dir):
    """Document frequency of every term per field."""
    return index(spark, tables_dir).term_stats


def corpus_stats(spark, tables_dir):
    """Document count, token total and mean length per field."""
    return I.corpus_stats(documents(spark, tables_dir))


def bm25_score(spark, tables_dir):
    """BM25 weight of every posting."""
    return I.score_documents(documents(spark, tables_dir))


def format_create_at_job(spark, tables_dir):
    """Creation time of every document as RFC 3339 UTC text."""
    return documents(spark, tables_dir).select("doc_id", format_create_at(F.col("create_at")).alias("create_at"))


# -- match predicates -------------------------------------------------------


def match_term(spark, tables_dir, field="body", token="with"):
    """Documents whose field holds one exact, case-sensitive token, BM25 scored."""
    return M.match_term(index(spark, tables_dir), field, token)


def match_phrase(spark, tables_dir, field="title", literal="常见问题"):
    """Documents whose field holds a run of tokens at consecutive positions (a CJK word, words with spaces)."""
    return M.match_phrase(index(spark, tables_dir), field, literal)


def match_proximity(spark, tables_dir, field="body", literal="with the", slop=2):
    """Phrase match allowing a budget of position moves between the tokens."""
    return M.match_proximity(index(spark, tables_dir), field, literal, slop)


def match_phrase_prefix(spark, tables_dir, field="body", literal="with th"):
    """Phrase match whose last token may be any term starting with the typed text (type-ahead)."""
    return M.match_phrase_prefix(index(spark, tables_dir), field, literal)


def match_term_set(spark, tables_dir, field="title", terms=("问", "答")):
    """Documents whose field holds any token of a set, constant score."""
    return M.match_term_set(index(spark, tables_dir), field, terms)


def match_term_range(spark, tables_dir, field="title", lo="A", hi="C", lo_inclusive=True, hi_inclusive=False):
    """Documents whose field holds a token in a UTF-8 byte-order range, constant score."""
    return M.match_term_range(index(spark, tables_dir), field, lo, hi, lo_inclusive, hi_inclusive)


def match_time(spark, tables_dir, ts="2024-01-08T03:15:42Z"):
    """Documents created within the UTC second of an RFC 3339 instant."""
    return M.match_time(index(spark, tables_dir), ts)


def match_time_range(spark, tables_dir, t1="2024-01-01T00:00:00Z", t2="2024-01-08T00:00:00Z"):
    """Documents whose creation time in whole UTC seconds lies in a range."""
    return M.match_time_range(index(spark, tables_dir), t1, t2)


def match_all(spark, tables_dir):
    """Every document of the collection, constant score."""
    return M.match_all(index(spark, tables_dir))


def match_fields(spark, tables_dir, literal=DEFAULT_LITERAL, field=None):
    """One literal tried in title and body (or one named field), field scores added."""
    return M.match_fields(index(spark, tables_dir), literal, field)


# -- combination and ranking ------------------------------------------------


def combine_or(spark, tables_dir, keys: Sequence[str] = DEFAULT_KEYS):
    """Union of plain keys over title and body; scores of matching keys add."""
    return C.combine_or(index(spark, tables_dir), keys)


def combine_and(spark, tables_dir, keys: Sequence[str] = DEFAULT_KEYS):
    """Intersection of plain keys over title and body; every key must match, scores add."""
    return C.combine_and(index(spark, tables_dir), keys)


def exclude_matches(spark, tables_dir, keys=("常见问题",), combiner="OR", negative=("解答",)):
    """Keyword matches minus documents matching any negative key, scores unchanged."""
    return C.exclude_matches(index(spark, tables_dir), keys, combiner, negative)


def combine_required_optional(spark, tables_dir, required=("常见问题",), optional=("with",)):
    """Required keys select documents; optional keys only add score."""
    return C.combine_required_optional(index(spark, tables_dir), required, optional)


def boost_matches(spark, tables_dir, clauses=(("title", "常见问题", 2.0), ("body", "常见问题", 1.0))):
    """Weighted OR of (field, literal, weight) clauses."""
    return C.boost_matches(index(spark, tables_dir), clauses)


def top_k(spark, tables_dir, keys=DEFAULT_KEYS, combiner=DEFAULT_COMBINER, k=DEFAULT_LIMIT):
    """The k best matches of a keyword query with a repeatable tie order."""
    ix = index(spark, tables_dir)
    return R.top_k(C.keyword_search_matches(ix, keys, combiner), k)


def fetch_documents(spark, tables_dir, keys=DEFAULT_KEYS, combiner=DEFAULT_COMBINER, k=DEFAULT_LIMIT):
    """Stored title, body and creation time attached to ranked hits, in rank order."""
    ix = index(spark, tables_dir)
    hits = R.top_k(C.keyword_search_matches(ix, keys, combiner), k)
    return R.fetch_documents(ix.documents, hits, max_hits=k)


def explain_scores(spark, tables_dir, keys=DEFAULT_KEYS, combiner=DEFAULT_COMBINER):
    """Each matched document's score broken down by key, literal and field."""
    return C.explain_scores(index(spark, tables_dir), keys, combiner)


# -- searches ---------------------------------------------------------------


def search_title_body(spark, tables_dir, keys=DEFAULT_KEYS, combiner=DEFAULT_COMBINER, limit=DEFAULT_LIMIT):
    """Flagship: ranked keyword search over title and body."""
    return S.search_title_body(index(spark, tables_dir), keys, combiner, limit)


def search_title(spark, tables_dir, title=DEFAULT_TITLE, limit=DEFAULT_LIMIT):
    """Ranked search of titles only for one key."""
    return S.search_title(index(spark, tables_dir), title, limit)


def search_in_time_range(
    spark,
    tables_dir,
    keys=DEFAULT_KEYS,
    combiner=DEFAULT_COMBINER,
    limit=DEFAULT_LIMIT,
    t1="2023-12-01T00:00:00Z",
    t2="2024-01-01T00:00:00Z",
):
    """Ranked keyword search restricted to documents created in a time range."""
    return S.search_in_time_range(index(spark, tables_dir), keys, combiner, limit, t1, t2)


def search_with_exclusion(
    spark, tables_dir, keys=DEFAULT_KEYS, combiner=DEFAULT_COMBINER, negative=("解答",), limit=DEFAULT_LIMIT
):
    """Ranked keyword search that drops documents matching negative keys."""
    return S.search_with_exclusion(index(spark, tables_dir), keys, combiner, negative, limit)


def boosted_title_search(
    spark, tables_dir, keys=DEFAULT_KEYS, combiner=DEFAULT_COMBINER, limit=DEFAULT_LIMIT, title_weight=2.0
):
    """Ranked keyword search in which title matches weigh more than body matches."""
    return S.boosted_title_search(index(spark, tables_dir), keys, combiner, limit, title_weight)


# -- request tables ---------------------------------------------------------


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "keyword_requests"), read_table(spark, tables_dir, "title_requests")


def validate_search_requests(spark, tables_dir):
    """Every search request with its route, validity and first failing check."""
    return B.validate_search_requests(*_requests(spark, tables_dir))


def search_batch(spark, tables_dir):
    """Hits of every valid keyword and title request, served in one job."""
    return B.search_batch(index(spark, tables_dir), *_requests(spark, tables_dir))


def count_matches_batch(spark, tables_dir):
    """Matches of every valid request before its limit applies."""
    return B.count_matches_batch(index(spark, tables_dir), *_requests(spark, tables_dir))


def zero_hit_requests(spark, tables_dir):
    """Valid requests that match nothing, to spot vocabulary gaps."""
    return B.zero_hit_requests(index(spark, tables_dir), *_requests(spark, tables_dir))


def document_exposure(spark, tables_dir):
    """How many requests return each document and its best rank, to find documents that users never see."""
    return B.document_exposure(index(spark, tables_dir), *_requests(spark, tables_dir))


def search_forms(spark, tables_dir, rejected_out=None):
    """Hits of every valid structured request; the ids of invalid ones are
    listed with the reason in a side table."""
    requests = read_table(spark, tables_dir, "form_requests")
    rejected = FO.validate_form_requests(requests).where("reason IS NOT NULL").select("query_id", "reason")
    rejected.write.mode("overwrite").parquet(_out(spark, "forms-rejected", rejected_out))
    return FO.search_forms(index(spark, tables_dir), requests)


def export_results_json(spark, tables_dir, out=None):
    """A JSON success or failure envelope per request, written to a folder and read back."""
    results = B.export_results(index(spark, tables_dir), *_requests(spark, tables_dir))
    return B.write_export(results, _out(spark, "export", out))


def approx_match_count(spark, tables_dir):
    """Estimated number of matches of each valid keyword request."""
    kw, _ = _requests(spark, tables_dir)
    return B.approx_match_count(index(spark, tables_dir), kw)


def tokenize_request_keys(spark, tables_dir):
    """Keys, literals and tokens of each readable keyword request."""
    return V.tokenize_request_keys(read_table(spark, tables_dir, "keyword_requests"))


def term_prefix_suggest(spark, tables_dir, prefix="常", k=10, field="title"):
    """The most frequent title terms starting with a typed prefix."""
    return V.term_prefix_suggest(index(spark, tables_dir), prefix, k, field)


def approx_vocabulary_size(spark, tables_dir):
    """Estimated number of distinct terms per field."""
    return V.approx_vocabulary_size(documents(spark, tables_dir))


def approx_frequent_terms(spark, tables_dir, phi=0.01):
    """Terms held by at least a fraction phi of the documents, per field."""
    return V.approx_frequent_terms(index(spark, tables_dir), phi)


# -- sources ----------------------------------------------------------------


def _lines(spark, tables_dir):
    return spread(read_table(spark, tables_dir, "doc_lines"))


def read_jsonl(spark, tables_dir):
    """Accepted import lines as (line_id, title, body) documents."""
    return jsonl.read_jsonl(_lines(spark, tables_dir))


def json_reject_report(spark, tables_dir):
    """Import lines that do not decode as one document object, with the reason."""
    return jsonl.json_reject_report(_lines(spark, tables_dir))


def read_json_batches(spark, tables_dir, rejected_out=None):
    """Documents of the accepted pushed requests; the ids of rejected
    requests are listed (with the reason) in a side table."""
    log = read_table(spark, tables_dir, "push_batches")
    push.push_reject_report(log).write.mode("overwrite").parquet(_out(spark, "push-rejected", rejected_out))
    return push.read_json_batches(log)


def push_reject_report(spark, tables_dir):
    """Pushed requests whose payload is rejected, with the reason."""
    return push.push_reject_report(read_table(spark, tables_dir, "push_batches"))


# -- deletions --------------------------------------------------------------


def validate_delete_requests(spark, tables_dir):
    """Each deletion request's validity and the UTC second it selects."""
    return D.validate_delete_requests(read_table(spark, tables_dir, "delete_requests"))


def delete_preview(spark, tables_dir):
    """The documents each valid deletion request would remove."""
    return D.delete_preview(index(spark, tables_dir), read_table(spark, tables_dir, "delete_requests"))


def _collection_from_kb(spark, tables_dir, name, out=None) -> CO.Collection:
    coll = CO.Collection.create(spark, _out(spark, name, out))
    CO.import_documents(coll, documents(spark, tables_dir))
    return coll


def delete_documents(spark, tables_dir, out=None):
    """Apply delete_requests to the collection and write what remains to a
    new location, with its index; returns the remaining documents."""
    coll = _collection_from_kb(spark, tables_dir, "delete-source")
    reqs = read_table(spark, tables_dir, "delete_requests")
    target = _out(spark, "delete-result", out)
    # Skipped requests are listed next to the result.
    D.invalid_delete_requests(reqs).write.mode("overwrite").parquet(target.rstrip("/") + "-invalid")
    doomed = D.deleted_documents(coll.index(), reqs)
    remaining = CO.remove_documents(coll, doomed, target)
    return remaining.documents()


def normalize_documents(spark, tables_dir):
    """The plain texts of ``documents`` as titled documents, ready to index."""
    return titled_texts(spark.read.schema("doc_id bigint, text string").parquet(table_path(tables_dir, "documents")))


def stamp_create_at(spark, tables_dir):
    """The ingest stamp of every pushed document, taken from the time its
    request was received, as a timestamp and as the text a later delete takes."""
    pushes = read_table(spark, tables_dir, "push_batches")
    received = pushes.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    docs = push.read_json_batches(pushes).select("request_id", "element_index").join(received, "request_id")
    stamped = stamp_documents(docs, F.date_trunc("millisecond", F.col("received_at")))
    return stamped.select("request_id", "element_index", "create_at", format_stamp(F.col("create_at")).alias("stamp"))


# -- collections ------------------------------------------------------------


def _accepted_docs(spark, tables_dir) -> DataFrame:
    return jsonl.read_jsonl(_lines(spark, tables_dir)).select(
        "title", "body", F.col("line_id").alias("origin_id")
    )


def bulk_load_collection(spark, tables_dir, out=None):
    """Create a collection from the accepted import lines (one batch)."""
    root = _out(spark, "bulk", out)
    docs = _accepted_docs(spark, tables_dir)
    CO.bulk_load(spark, root, docs)
    expected = docs.count()
    coll = CO.Collection.open(spark, root)
    got = coll.documents().count()
    if got != expected:
        raise CO.CollectionError(f"stored {got} documents, expected {expected}")
    return coll.documents()


def open_collection(spark, tables_dir, out=None):
    """Save the kb_docs collection, then reopen it with the fixed schema."""
    coll = _collection_from_kb(spark, tables_dir, "open", out)
    return CO.Collection.open(spark, coll.root).documents()


def append_documents(spark, tables_dir, out=None):
    """Append the accepted import lines to the kb_docs collection as one batch."""
    coll = _collection_from_kb(spark, tables_dir, "append", out)
    CO.append(coll, _accepted_docs(spark, tables_dir))
    return coll.documents()


def append_returning_time(spark, tables_dir, out=None):
    """Append the accepted import lines; return line_id, doc_id and the
    24-character stamp that a later delete takes."""
    coll = _collection_from_kb(spark, tables_dir, "append-time", out)
    stored = CO.append(coll, _accepted_docs(spark, tables_dir))
    return stored.select(
        F.col("origin_id").alias("line_id"), "doc_id", format_stamp(F.col("create_at")).alias("create_at")
    )


def push_documents(spark, tables_dir, out=None):
    """Apply every accepted pushed request to the kb_docs collection, each
    request its own batch; redelivered requests count once."""
    coll = _collection_from_kb(spark, tables_dir, "push", out)
    log = read_table(spark, tables_dir, "push_batches")
    # Rejected requests are listed next to the collection.
    push.push_reject_report(log).write.mode("overwrite").parquet(coll.root + "-rejected")
    return CO.append_pushed(coll, log)


def delete_all(spark, tables_dir, out=None):
    """Empty a saved copy of the kb_docs collection; returns its statistics."""
    coll = _collection_from_kb(spark, tables_dir, "clear", out)
    return coll.delete_all()


def reindex_collection(spark, tables_dir, out=None):
    """Rebuild the index tables of a saved kb_docs collection."""
    coll = _collection_from_kb(spark, tables_dir, "reindex", out)
    return CO.reindex(coll)


def lifecycle_check(spark, tables_dir, out=None):
    """Clear a collection, add the accepted import lines, find each by its
    full title, then delete each by title and returned time."""
    root = _out(spark, "lifecycle", out)
    coll = CO.Collection.create(spark, root)
    coll.delete_all()
    stored = CO.append(coll, _accepted_docs(spark, tables_dir))
    n_added = stored.count()
    ix = coll.index()
    finds = stored.select(
        F.col("doc_id").alias("query_id"),
        F.lit(None).cast("timestamp").alias("asked_at"),
        "title",
        F.lit(1).cast("bigint").alias("limit"),
    )
    no_keyword = spark.createDataFrame([], B_KEYWORD_SCHEMA)
    hits = B.search_batch(ix, no_keyword, finds)
    n_found = hits.select("query_id").distinct().count()
    deletes = stored.select(
        F.col("doc_id").alias("request_id"),
        F.lit(None).cast("timestamp").alias("asked_at"),
        "title",
        format_stamp(F.col("create_at")).alias("ts"),
    )
    doomed = D.deleted_documents(ix, deletes)
    after = CO.remove_documents(coll, doomed, root.rstrip("/") + "-after")
    n_left = after.documents().count()
    return spark.createDataFrame(
        [(n_added, n_found, n_left)], "n_added bigint, n_found bigint, n_left bigint"
    )


B_KEYWORD_SCHEMA = "query_id bigint, asked_at timestamp, args array<string>, combiner string, limit bigint"


def restore_collection_at(spark, tables_dir, at="2024-02-15T00:00:00Z", out=None):
    """The collection as it stood at an instant, written with its index to a
    new location from the logs of added, pushed and deleted documents."""
    logs = (read_table(spark, tables_dir, name) for name in ("kb_docs", "push_batches", "delete_requests"))
    return CO.restore(spark, _out(spark, "restored", out), at, *logs).documents()


def import_jsonl_files(spark, folder, out=None):
    """Import a folder of JSON-lines files into a new collection; returns each
    document with its file and line."""
    return CO.import_line_files(spark, _out(spark, "imported", out), folder)


def export_jsonl_files(spark, tables_dir, out=None):
    """Write the kb_docs collection as JSON-lines files; returns them read back."""
    folder = _out(spark, "jsonl", out)
    jsonl.write_jsonl(documents(spark, tables_dir), folder)
    return spark.read.schema("title string, body string, create_at string").option("lineSep", "\n").json(folder)


# -- streams ----------------------------------------------------------------


def _stream_source(spark, tables_dir, name):
    # A table stored as one file is streamed through a glob that matches it.
    from textdex.sources.tables import TABLE_SCHEMAS, table_path

    path = table_path(tables_dir, name)
    return ST.read_stream(spark, path[:-1] + "[" + path[-1] + "]", TABLE_SCHEMAS[name])


def stream_ingest(spark, tables_dir, out=None):
    """The push log as a stream into a saved copy of the kb_docs collection;
    returns the documents added, once drained."""
    coll = _collection_from_kb(spark, tables_dir, "stream-ingest", out)
    q = ST.ingest_stream(coll, _stream_source(spark, tables_dir, "push_batches"), coll.root + "-checkpoint", True)
    q.awaitTermination()
    return CO.pushed_rows(coll.documents(with_origin=True).where("origin_pos IS NOT NULL"))


def stream_search_requests(spark, tables_dir, out=None):
    """Keyword requests as a stream against the kb_docs collection; returns
    all hits written, once drained."""
    coll = _collection_from_kb(spark, tables_dir, "stream-search", out)
    hits = coll.root + "-hits"
    q = ST.search_stream(
        coll, _stream_source(spark, tables_dir, "keyword_requests"), hits, coll.root + "-checkpoint", True
    )
    q.awaitTermination()
    return ST.read_search_output(spark, hits)


def stream_delete_requests(spark, tables_dir, out=None):
    """Deletion requests as a stream against a saved copy of kb_docs;
    returns the remaining documents, once drained."""
    coll = _collection_from_kb(spark, tables_dir, "stream-delete", out)
    q = ST.delete_stream(coll, _stream_source(spark, tables_dir, "delete_requests"), coll.root + "-checkpoint", True)
    q.awaitTermination()
    return coll.documents()


def stream_corpus_stats(spark, tables_dir, out=None):
    """Running document frequencies of pushed documents; returns the table
    published after the last micro-batch."""
    root = _out(spark, "stream-stats", out)
    q = ST.term_stats_stream(_stream_source(spark, tables_dir, "push_batches"), root + "/df", root + "/checkpoint", True)
    q.awaitTermination()
    return spark.read.schema("field string, term string, df bigint").parquet(root + "/df")
