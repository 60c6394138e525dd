"""Toxicity from the nearest labelled examples.

Texts and examples are TF-IDF vectors over all terms of the examples: words
and their first letters, so that unseen endings of a known stem count too.
The more clearly a term tells toxic from other examples, the heavier it is; no
term is dropped. A text is scored by the votes of its nearest examples by
cosine, each weighted by its similarity. The share of toxic examples that got
the same vote turns it into a probability. The nearest examples are returned
as evidence.

The search is exact. Terms that many examples share are compared at once, as a
product of matrices. The others lie in an inverted index over blocks of
examples, which knows each term's largest weight in every block. That bounds
the similarity of a whole block, so blocks that are too far away stay closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.llm import words
from textdex.llm.tables import read_table, stored

#: Labelled examples to learn from, at most.
EXAMPLES = 5_000
#: Letters of a word's beginning that are a term of their own, in UTF-8 bytes.
STEM = 5
NEIGHBOURS = 15
BLOCK = 64
#: A term is common if more than one in this many examples has it.
COMMON = 25
#: Texts that are compared with the common terms at a time.
BATCH = 256
#: Score from which a text is called toxic.
TOXIC_FROM = 0.3


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents set aside for measuring accuracy: a quarter, by their ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def term_counts(part: words.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term (a hash) and frequency, in the order of texts and terms."""
    rows = part.word_rows()
    longer = part.ends - part.starts > STEM
    begin = part.starts[longer]
    stems = words.mix(part.hasher(begin, begin + STEM) ^ np.uint64(STEM))
    hashes, rows = np.concatenate([part.hashes, stems]), np.concatenate([rows, rows[longer]])
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return rows[first], hashes[first], np.diff(first, append=len(hashes))


def known_terms(vocabulary: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are in the ascending vocabulary, and their places there."""
    if not len(vocabulary):
        return np.zeros(len(hashes), dtype=bool), np.zeros(0, np.int64)
    places = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[places] == hashes
    return known, places[known]


def label_evidence(terms: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """Log-likelihood ratio of each of ``size`` terms and the label. The term
    and label of each pair of term and example are given; ``labels`` ends with
    those of all examples."""
    pairs, examples = labels[: len(terms)], labels[len(terms) :]
    n, k = np.bincount(terms, minlength=size).astype(float), np.bincount(terms, pairs, minlength=size)
    total, toxic = len(examples), examples.sum()
    evidence = np.zeros(size)
    for seen, row, column in ((k, n, toxic), (n - k, n, total - toxic), (toxic - k, total - n, toxic), (total - toxic - n + k, total - n, total - toxic)):
        some = seen > 0
        evidence[some] += 2 * seen[some] * np.log(seen[some] * total / (row[some] * column))
    return np.maximum(evidence, 0)


class NearestExamples:
    """Block-max inverted index over the examples' vectors. All that it knows
    is arrays, so ``vars()`` of it travels to workers that lack this module."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, ids: np.ndarray, weight: np.ndarray):
        """``rows``, ``terms`` and ``counts`` are the examples' term frequencies,
        ordered by row; ``labels`` and ``ids`` belong to the examples, ``weight``
        to the terms."""
        size = len(labels)
        self.weight = weight
        weights = self._weigh(rows, terms, counts)
        # Examples with the same strongest term lie together, which keeps the bounds of blocks tight.
        strongest = np.full(size, -1)
        by_weight = np.argsort(weights, kind="stable")
        strongest[rows[by_weight]] = terms[by_weight]
        order = np.argsort(strongest, kind="stable")
        place = np.empty(size, dtype=np.int64)
        place[order] = np.arange(size)
        self.labels, self.ids = labels[order].astype(float), ids[order]
        spread = np.bincount(terms, minlength=len(weight))
        #: Row of each common term in ``shared``, else -1.
        self.common = np.where(spread * COMMON > size, np.cumsum(spread * COMMON > size) - 1, -1)
        self.shared = np.zeros((int(self.common.max(initial=-1)) + 1, -(-size // BLOCK) * BLOCK), dtype=np.float32)
        often = self.common[terms] >= 0
        self.shared[self.common[terms[often]], place[rows[often]]] = weights[often]
        # Postings of the other terms, and an entry for each term and block with its postings and largest weight.
        order = np.flatnonzero(~often)[np.lexsort((place[rows[~often]], terms[~often]))]
        self.posted, self.posted_weights = place[rows[order]].astype(np.int32), weights[order].astype(np.float32)
        new = np.ones(len(order), dtype=bool)
        blocks, terms_posted = self.posted // BLOCK, terms[order]
        new[1:] = (blocks[1:] != blocks[:-1]) | (terms_posted[1:] != terms_posted[:-1])
        first = np.flatnonzero(new)
        self.entry_blocks, self.entry_bounds = blocks[first], np.append(first, len(order)).astype(np.int32)
        self.entry_peaks = np.maximum.reduceat(self.posted_weights, first) if len(first) else np.zeros(0, np.float32)
        self.term_bounds = np.searchsorted(terms_posted[first], np.arange(len(weight) + 1)).astype(np.int32)
        blank = np.bincount(rows, minlength=size) == 0
        #: Share of toxic examples among those without any term.
        self.blank_vote = float(labels[blank].mean()) if blank.any() else float(labels.mean()) if size else 0.0
        self.knots = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        if size:
            votes, _ = self._votes(rows, terms, weights, size, place)
            self.knots = rising_shares(votes, labels.astype(float))

    @classmethod
    def of(cls, arrays: dict) -> NearestExamples:
        """The index whose ``vars()`` are given."""
        index = cls.__new__(cls)
        vars(index).update(arrays)
        return index

    def _weigh(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weight[terms]
        norms = np.sqrt(np.bincount(rows, weights**2)) if len(rows) else np.zeros(0)
        return weights / norms[rows]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, shared: np.ndarray | None = None, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and similarities of the ``k`` nearest examples that share
        a term; of equally near ones, those that come first. ``shared`` is
        what the common terms add to the similarity with each example."""
        if shared is None:
            often = self.common[terms] >= 0
            shared = weights[often].astype(np.float32) @ self.shared[self.common[terms[often]]]
        near = shared.astype(float)
        if without >= 0:
            near[without] = -2.0
        floor = np.partition(near, -k)[-k] if len(near) > k else 0.0  # the last of the k nearest is at least as near
        entries, of = _ranges(self.term_bounds[terms], self.term_bounds[terms + 1])
        bounds = np.bincount(self.entry_blocks[entries], self.entry_peaks[entries] * weights[of], minlength=len(near) // BLOCK)
        opened = near.reshape(-1, BLOCK).max(axis=1) + bounds > floor - 1e-5
        kept = opened[self.entry_blocks[entries]]
        entries, of = entries[kept], of[kept]
        places, entry = _ranges(self.entry_bounds[entries], self.entry_bounds[entries + 1])
        near += np.bincount(self.posted[places], self.posted_weights[places] * weights[of[entry]], minlength=len(near))
        near = near.round(6)  # what single precision can tell apart
        least = max(np.partition(near, -k)[-k], 1e-6) if len(near) > k else 1e-6
        best = np.flatnonzero(near >= least)
        best = best[np.argsort(-near[best], kind="stable")][:k]
        return best, near[best]

    def _votes(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, without: np.ndarray | None = None) -> tuple[np.ndarray, list[list[int]]]:
        votes, evidence = np.full(size, self.blank_vote), [[] for _ in range(size)]
        edges = np.searchsorted(rows, np.arange(size + 1))
        for first in range(0, size, BATCH):
            last = min(first + BATCH, size)
            part = slice(edges[first], edges[last])
            often = self.common[terms[part]] >= 0
            queries = np.zeros((last - first, len(self.shared)), dtype=np.float32)
            queries[rows[part][often] - first, self.common[terms[part][often]]] = weights[part][often]
            shared = queries @ self.shared
            for i in range(first, last):
                a, b = edges[i], edges[i + 1]
                if a < b:
                    best, near = self.nearest(terms[a:b], weights[a:b], NEIGHBOURS, shared[i - first], -1 if without is None else without[i])
                    if len(best):
                        votes[i], evidence[i] = near @ self.labels[best] / near.sum(), self.ids[best[:3]].tolist()
        return votes, evidence

    def score(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, list[list[int]]]:
        """Probability and evidence for each of ``size`` texts."""
        if not len(self.labels):
            return np.zeros(size), [[] for _ in range(size)]
        votes, evidence = self._votes(rows, terms, self._weigh(rows, terms, counts), size)
        return np.interp(votes, *self.knots), evidence


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, one range after the other, and the range each is from."""
    sizes = (ends - starts).astype(np.int64)
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - (np.cumsum(sizes) - sizes))[of], of


def rising_shares(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The share of label 1 as a function of the vote that never falls
    (isotonic regression): votes and shares to interpolate between."""
    votes, inverse, counts = np.unique(votes.round(6), return_inverse=True, return_counts=True)
    shares = np.bincount(inverse, labels) / counts
    pools: list[list[float]] = []  # share, weight, first vote, last vote
    for vote, share, count in zip(votes, shares, counts):
        pools.append([share, count, vote, vote])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            share, count, _, last = pools.pop()
            total = pools[-1][1] + count
            pools[-1] = [(pools[-1][0] * pools[-1][1] + share * count) / total, total, pools[-1][2], last]
    return np.array([v for p in pools for v in p[2:]]), np.array([p[0] for p in pools for _ in range(2)])


def learn(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, NearestExamples]:
    """The terms of the examples, as ascending hashes, and the index of the
    examples. ``labels`` has ``doc_id`` and ``label`` (0 or 1). At most
    :data:`EXAMPLES` labelled documents, drawn by their ids, are learnt from;
    how rare a term is rests on all of ``docs``."""
    labels = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # EXAMPLES rows

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column(1), lower=True, letters=True):
                rows, hashes, counts = term_counts(part)
                edges = pa.array(np.searchsorted(rows, np.arange(len(part) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(edges, pa.array(values)) for values in (hashes.view(np.int64), counts)]
                ids, found = (batch.column(i).slice(part.first, len(part)) for i in (0, 2))
                yield pa.RecordBatch.from_arrays([ids, found, *lists], ["doc_id", "label", "terms", "counts"])

    found = stored(examples.select("doc_id", "text", "label").mapInArrow(vectors, "doc_id long, label int, terms array<long>, counts array<long>"), "examples")
    found = found.orderBy("doc_id", "terms", "counts").toArrow().combine_chunks()  # EXAMPLES rows, but for repeated ids
    flat = lambda name: found[name].combine_chunks().flatten().to_numpy().astype(np.int64)
    vocabulary, terms = np.unique(flat("terms").view(np.uint64), return_inverse=True)
    rows = np.repeat(np.arange(len(found)), [len(t) for t in found["terms"]]).astype(np.int64)
    size = len(vocabulary)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)  # the terms of EXAMPLES texts

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            total[size] += batch.num_rows
            for part in words.slices(batch.column(0), lower=True, letters=True):
                total[:size] += np.bincount(known_terms(sent.value, term_counts(part)[1])[1], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "texts"])

    counted = docs.select("text").mapInArrow(frequencies, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toPandas()
    texts = np.zeros(size + 1)
    texts[counted["term"].to_numpy(np.int64)] = counted["texts"]
    rarity = np.log((1 + texts[size]) / (1 + texts[:size])) + 1
    labelled = found["label"].to_numpy().astype(np.int64)
    evidence = label_evidence(terms, np.concatenate([labelled[rows], labelled]), size)
    weight = rarity * (0.01 + evidence)
    return vocabulary, NearestExamples(rows, terms, flat("counts"), labelled, found["doc_id"].to_numpy().astype(np.int64), weight)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs``: ``(doc_id, score, predicted,
    evidence)``, one row per row.

    ``labels`` are those to learn from, as for :func:`learn`. ``score`` is the
    estimated probability of label 1. Texts without any known term, empty
    and null ones too, get the share of toxic examples among such texts.
    ``evidence`` has the ids of up to three nearest examples. Without any
    labels all scores are 0.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    vocabulary, index = learn(docs, labels)
    known = docs.sparkSession.sparkContext.broadcast((vocabulary, vars(index)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, arrays = known.value
        index = NearestExamples.of(arrays)
        for batch in batches:
            for part in words.slices(batch.column(1), lower=True, letters=True):
                rows, hashes, counts = term_counts(part)
                found, terms = known_terms(vocabulary, hashes)
                scores, evidence = index.score(rows[found], terms, counts[found], len(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, len(part)),
                        pa.array(scores),
                        pa.array((scores >= TOXIC_FROM).astype(np.int32)),
                        pa.array(evidence, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "score", "predicted", "evidence"],
                )

    return docs.mapInArrow(score, "doc_id long, score double, predicted int, evidence array<long>")


def score_documents(spark, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from the ``labels`` of those that
    are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out())
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
