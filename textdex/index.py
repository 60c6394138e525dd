"""A searchable collection: its documents plus the derived index tables.

An :class:`Index` is either derived on the fly from a documents DataFrame or
opened from saved Parquet tables (see :mod:`textdex.plans.collection`). Every
match operator reads it through :meth:`Index.postings_for` and
:meth:`Index.term_stats_for`, which narrow the index to the terms a query
needs before anything is aggregated or joined:

* a Python list of terms becomes a literal ``isin`` filter that Catalyst
  pushes into the Parquet scan of saved postings;
* a DataFrame of terms becomes a ``left_semi`` join, which adaptive
  execution broadcasts when the term set is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textdex.operators import indexing
from textdex.schemas import FIELDS

Terms = DataFrame | Sequence[str] | None


class Index:
    """Documents (doc_id, title, body, create_at) and their index tables."""

    def __init__(
        self,
        documents: DataFrame,
        postings: DataFrame | None = None,
        term_stats: DataFrame | None = None,
        corpus_stats: DataFrame | None = None,
    ):
        self.documents = documents
        self._postings = postings
        self._term_stats = term_stats
        self._corpus_stats = corpus_stats

    @classmethod
    def from_documents(cls, documents: DataFrame) -> Index:
        """Derive the index lazily from a documents DataFrame."""
        return cls(documents.select("doc_id", "title", "body", "create_at"))

    @property
    def derived(self) -> bool:
        return self._postings is None

    @property
    def sparkSession(self):
        return self.documents.sparkSession

    # -- whole tables -------------------------------------------------
    @property
    def postings(self) -> DataFrame:
        if self._postings is not None:
            return self._postings
        return indexing.postings(self.documents)

    @property
    def term_stats(self) -> DataFrame:
        if self._term_stats is not None:
            return self._term_stats
        return indexing.document_frequencies(self.documents)

    @property
    def corpus_stats(self) -> DataFrame:
        if self._corpus_stats is not None:
            return self._corpus_stats
        return indexing.corpus_stats(self.documents)

    # -- narrowed to the terms of a query -------------------------------
    def postings_for(self, terms: Terms, fields: Sequence[str] = FIELDS) -> DataFrame:
        """Postings of only the given terms (optionally only some fields)."""
        fields = list(fields)
        if self._postings is not None:
            base = self._postings
            if set(fields) != set(FIELDS):
                base = base.filter(F.col("field").isin(fields))
            return _narrow(base, terms)
        return _narrow(indexing.postings(self.documents, fields), terms)

    def narrowed(self, terms: Sequence[str]) -> Index:
        """An index that holds only the postings of ``terms``, with the
        collection-wide statistics intact.

        For a saved index this is a filter (pushed into the scans). For a
        derived index the documents are tokenized once: each document field
        yields one length row plus the positions of the wanted terms, the
        rows are aggregated in one shuffle on (field, term, doc_id), which the
        postings, term statistics and corpus statistics of one query can
        share. Nothing is cached, so nothing has to be released."""
        if not self.derived:
            return Index(self.documents, _narrow(self._postings, terms), _narrow(self.term_stats, terms), self.corpus_stats)
        # Told apart by their positions alone, the parts below need the same shuffle, which Spark then runs once.
        rows = indexing.text_terms(self.documents, terms)
        positions = F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions")
        agg = rows.groupBy("field", "term", "doc_id", "dl").agg(positions)
        held = F.size("positions")
        post = agg.filter(held > 0).select("field", "term", "doc_id", held.cast("bigint").alias("tf"), "positions", "dl")
        lengths = agg.filter(held == 0).select("doc_id", "field", "dl")
        return Index(self.documents, post, indexing.term_stats(post), indexing.corpus_stats_from_lengths(lengths))

    def term_stats_for(self, terms: Terms, fields: Sequence[str] = FIELDS) -> DataFrame:
        """Document frequencies of only the given terms."""
        if self._term_stats is not None:
            base = self._term_stats
            if set(fields) != set(FIELDS):
                base = base.filter(F.col("field").isin(list(fields)))
            return _narrow(base, terms)
        return _narrow(indexing.document_frequencies(self.documents, fields), terms)


def _narrow(df: DataFrame, terms: Terms) -> DataFrame:
    if terms is None:
        return df
    if isinstance(terms, DataFrame):
        cols = ["field", "term"] if "field" in terms.columns else ["term"]
        return df.join(terms.select(*cols).distinct(), cols, "left_semi")
    return df.filter(F.col("term").isin(sorted(set(terms))))
