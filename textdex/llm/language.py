"""Language of a text, from the letter sequences it holds.

Two texts are as alike as the share of letter sequences that both hold (a
presence kernel over sequences of three to five letters, the blended
spectrum). Some texts serve as landmarks (Nyström); one ridge regression for
each language then learns, from the kernel between examples and landmarks, how
likely a text is of that language. As the kernel is a product of presence
vectors, the fitted model folds into one weight for each sequence and language,
and texts are scored in batches by one matrix product.

Sequences lie within words. A word's ends count as a space, so ``a`` alone holds
the sequence ``" a "``. Sequences are numbered by a hash of 16 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textdex.llm.tables import read_table, stored

#: Lengths of the letter sequences.
ORDERS = (3, 4, 5)
SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
#: About how many different texts the model is fitted on, dealt evenly to the languages.
EXAMPLES = 4000
LANDMARKS = 256
RIDGE = 1e-3
#: The language of texts without letters.
UNKNOWN = "und"
#: Texts whose presence vectors are held at a time.
BLOCK = 128
_SPACE = 32


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def presence(texts: list[str]) -> np.ndarray:
    """Which sequences each text holds: a row of 0 and 1 for each text, given
    in lower case."""
    found = np.zeros((len(texts), SLOTS), dtype=np.uint8)
    codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), dtype=np.uint32)
    inside = letters()[codes]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    owner = np.concatenate([[0], owner])  # the first space
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # one space after each word
    kept[0] = True
    codes, inside, owner = np.where(inside, codes, _SPACE)[kept].astype(np.uint32), inside[kept], owner[kept]
    flat = found.reshape(-1)
    sums, within = codes, np.ones(len(codes), dtype=bool)
    for n in range(2, max(ORDERS) + 1):
        end = len(codes) - n + 1
        if end <= 0:
            break
        sums = sums[:end] * np.uint32(0x01000193) + codes[n - 1 :]
        within = within[:end] & inside[n - 2 : n - 2 + end] if n > 2 else within[:end]
        if n in ORDERS:
            at = np.flatnonzero(within)
            slots = (sums[at] ^ (sums[at] >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)
            flat[owner[at + 1] * SLOTS + slots] = 1
    return found


def blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """Presence vectors of a text column, some texts at a time."""
    column = pc.utf8_lower(column.fill_null(""))
    for first in range(0, len(column), BLOCK):
        yield presence(column.slice(first, BLOCK).to_pylist())


def scaled(found: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1; those without any sequence stay 0."""
    return found.astype(np.float32) / np.sqrt(np.maximum(found.sum(axis=1, dtype=np.float32), 1))[:, None]


@dataclass
class LanguageModel:
    """The languages, and the weight of each sequence for each of them."""

    languages: list[str]
    weights: np.ndarray


def choose_examples(examples: DataFrame, count: int) -> DataFrame:
    """About ``count`` different texts, as many of each language as there are:
    ``(lang, key, text)``. A text's hash decides, so reruns agree."""
    rows = examples.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.xxhash64("text").alias("key"), "text")
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    sizes = sizes.orderBy(F.desc("texts"), "lang").limit(count)  # more languages than examples cannot be learnt
    shares = sizes.select("lang", (F.lit(count) / F.count("*").over(Window.partitionBy()) / F.col("texts")).alias("share"))
    return (
        rows.join(F.broadcast(shares), "lang")
        .where(F.pmod("key", F.lit(1 << 30)) < F.col("share") * (1 << 30))
        .groupBy("lang", "key")
        .agg(F.max("text").alias("text"))
    )


def fit_languages(examples: DataFrame, count: int = EXAMPLES, landmarks: int = LANDMARKS) -> LanguageModel:
    """Learn the languages in the column ``lang`` from the column ``text``.
    Rows without one of them teach nothing. Only about ``count`` texts are
    learnt from; the driver gets their kernel with the landmarks."""
    chosen = stored(choose_examples(examples, count), "language-examples")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in blocks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in np.packbits(found, axis=1)], pa.binary())], ["found"])

    packed = chosen.orderBy("key", "lang").limit(landmarks).select("text").mapInArrow(pack, "found binary").collect()
    if not packed:
        return LanguageModel([], np.zeros((SLOTS, 0), dtype=np.float32))
    marks = np.unpackbits(np.array([np.frombuffer(r.found, dtype=np.uint8) for r in packed]), axis=1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = scaled(marks).T
        for batch in batches:
            near = np.concatenate([scaled(found) @ base for found in blocks(batch.column(2))] or [np.zeros((0, len(marks)))])
            rows = pa.array(list(near.astype(np.float64)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], ["lang", "key", "near"])

    rows = sorted(chosen.mapInArrow(compare, "lang string, key long, near array<double>").collect(), key=lambda r: (r.lang, r.key))
    languages = sorted({r.lang for r in rows})
    near = np.array([r.near for r in rows])
    wanted = np.array([[r.lang == name for name in languages] for r in rows], dtype=np.float64)
    base = scaled(marks).astype(np.float64)
    values, vectors = np.linalg.eigh(base @ base.T)
    used = values > 1e-6 * values.max(initial=0)
    root = vectors[:, used] / np.sqrt(values[used])
    features = near @ root
    fitted = np.linalg.solve(features.T @ features + RIDGE * len(rows) * np.eye(features.shape[1]), features.T @ wanted)
    return LanguageModel(languages, (base.T @ (root @ fitted)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every whole text: ``(doc_id, lang_pred,
    score)``, ``score`` between 0 and 1.

    Null texts, texts without a letter, and all texts if the model knows no
    language, are ``und`` with score 0. Of equal languages the first by name
    wins. Repeated rows are answered each; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights = known.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch in batches:
            best, score = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
            for found in blocks(batch.column(1)):
                fits = np.concatenate([scaled(found) @ weights, np.full((len(found), 1), -np.inf)], axis=1)
                fits[~found.any(axis=1), :-1] = -np.inf
                fits[np.isneginf(fits).all(axis=1), -1] = 0
                best.append(fits.argmax(axis=1))
                score.append(np.clip(fits.max(axis=1), 0, 1))
            columns = [batch.column(0), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score).astype(np.float64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def predict_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all ``documents``. A fifth of them, by a checksum of the
    id, is held out: the model learns from the others' texts and ``lang``."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
