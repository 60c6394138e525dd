"""Quality rules: fixed limits, then outliers among the texts of a source.

Each text is described by a few statistics. For the texts of each language
and source that pass the fixed limits, the minimum-covariance-determinant
method estimates centre and spread from the half that lies closest together,
so a source with many bad texts does not set its own standard. Texts whose
Mahalanobis distance from the centre is too large are rejected.

The estimates are found in concentration steps, each an aggregate over the
statistics of all texts: measure distances, take the nearer half, estimate
again from it. Several starts compete, and the one whose half has the smallest
determinant of covariance goes on. A source of few texts leans on what its
language has in common.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textdex.llm.tables import read_table, set_aside, stored
from textdex.llm.text_statistics import add_statistics

#: A source of this many texts counts as much as its language in its own estimate; a larger one counts for more.
LANGUAGE_TEXTS = 200
#: Share of the texts that the estimates rest on.
CORE = 0.5
#: Concentration steps for all starts, and further ones for the best; distances hardly change after a few.
TRIAL_STEPS, STEPS = 2, 2
#: A text is rejected if one in this many ordinary texts would lie as far out.
ONE_IN = 1e7


def features() -> dict[str, tuple[Column, float]]:
    """The transformed statistics, each with a tolerance: a spread that is
    always allowed for, added to the one estimated."""
    n = F.greatest("n_words", F.lit(1))
    return {
        "length": (F.log(n), 0.8),
        "word_length": (F.log(F.greatest("word_chars", F.lit(1)) / n), 0.07),
        "symbols": (F.col("n_symbols") / n, 0.04),
        "repeated_lines": (10 * F.col("n_dup_lines") / n, 0.1),
        "repeated_words": (F.col("n_repeat_words") / n, 0.075),
    }


def base_failed() -> Column:
    """The fixed limits: under 50 words, or over half of them in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` the statistics of each text, ``base_failed``,
    ``distance`` and ``kept``.

    ``docs`` needs ``text``, ``lang`` and ``source``; its columns pass
    through, but for those with the names of added ones. Null languages and
    sources are values like others. Null, empty and blank texts fail the fixed
    limits; texts that fail them have a distance too, but no say in the
    estimates.
    """
    counted = add_statistics(docs.select("lang", "source", "text")).where(~base_failed())
    facts = [f.alias(name) for name, (f, _) in features().items()]
    facts = stored(counted.select(_place().alias("place"), F.to_json(F.struct("lang")).alias("language"), *facts), "text-features")
    # Stored tables have a known size: Spark sends these few rows to the texts instead of dealing the texts by source.
    known = stored(_estimates(facts), "text-estimates")

    judged = add_statistics(docs.drop("base_failed", "distance", "kept")).withColumn("_place", _place())
    for name, (f, _) in features().items():
        judged = judged.withColumn(f"_{name}", f)
    judged = judged.join(known.withColumnRenamed("place", "_place"), "_place", "left")
    distance = F.sqrt(_squared_distance([f"_{name}" for name in features()]))
    limit = math.sqrt(chi_square_quantile(1 - 1 / ONE_IN))
    return (
        judged.withColumn("distance", distance)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
        .drop("_place", "_centre", "_inverse", *[f"_{name}" for name in features()])
    )


def good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with the columns they had."""
    renamed, columns = set_aside(docs, "lang", "source", "text")
    return judge_quality(renamed).where("kept").select(*columns)


def _place() -> Column:
    """Language and source as text, in which nulls differ from all values."""
    return F.to_json(F.struct("lang", "source"))


def _estimates(facts: DataFrame) -> DataFrame:
    """Centre and inverse covariance for each place: ``(place, _centre, _inverse)``."""
    names = list(features())
    ranges = facts.groupBy("place").agg(*[F.percentile_approx(c, [0.1, 0.25, 0.75, 0.9], 1000).alias(f"_{c}") for c in names])
    # One start from the texts that are extreme in no feature, and one from the middle half of each feature.
    ordinary = F.lit(True)
    for c in names:
        ordinary &= F.col(c).between(F.col(f"_{c}")[0], F.col(f"_{c}")[3])
    starts = [ordinary] + [F.col(c).between(F.col(f"_{c}")[1], F.col(f"_{c}")[2]) for c in names]
    starts = F.array_compact(F.array(*[F.when(inside, F.lit(i)) for i, inside in enumerate(starts)]))
    started = facts.join(stored(ranges, "text-ranges"), "place").withColumn("start", F.explode(starts))
    cores = stored(_moments(started), "text-cores")
    for _ in range(TRIAL_STEPS):
        cores = _concentrate(facts, cores)
    best = _inverted(cores).groupBy("place").agg(F.min(F.struct("_determinant", "start")).alias("best"))
    cores = stored(cores.join(best.select("place", F.col("best.start").alias("start")), ["place", "start"]), "text-cores")
    for _ in range(STEPS):
        cores = _concentrate(facts, cores)
    return _inverted(_with_language(cores)).select("place", "_centre", "_inverse")


def _products() -> list[tuple[int, int]]:
    size = len(features())
    return [(i, j) for i in range(size) for j in range(i, size)]


def _moments(rows: DataFrame) -> DataFrame:
    """Number of texts and means of the features and their products, for each place and start."""
    names = list(features())
    means = [F.avg(c).alias(f"m{i}") for i, c in enumerate(names)]
    means += [F.avg(F.col(names[i]) * F.col(names[j])).alias(f"p{i}_{j}") for i, j in _products()]
    return rows.groupBy("place", "language", "start").agg(F.count("*").alias("texts"), *means)


def _concentrate(facts: DataFrame, cores: DataFrame) -> DataFrame:
    """Moments of the texts nearest to the estimates from the given moments."""
    known = stored(_inverted(cores).select("place", "start", "_centre", "_inverse"), "text-estimates")
    far = facts.join(known, "place").withColumn("_far", _squared_distance(list(features()))).drop("_centre", "_inverse")
    most = far.groupBy("place", "start").agg(F.percentile_approx("_far", CORE, 1000).alias("_most"))
    return stored(_moments(far.join(stored(most, "text-limits"), ["place", "start"]).where("_far <= _most")), "text-cores")


def _with_language(cores: DataFrame) -> DataFrame:
    """Moments of each place mixed with those of all cores of its language:
    the fewer texts a place has, the more its language counts."""
    means = [c for c in cores.columns if c not in ("place", "language", "start", "texts")]
    common = cores.groupBy("language").agg(*[(F.sum(F.col("texts") * F.col(c)) / F.sum("texts")).alias(f"_{c}") for c in means])
    own = F.col("texts") / (F.col("texts") + CORE * LANGUAGE_TEXTS)
    mixed = [(own * F.col(c) + (1 - own) * F.col(f"_{c}")).alias(c) for c in means]
    return cores.join(common, "language").select("place", "start", *mixed)


def _inverted(moments: DataFrame) -> DataFrame:
    """Centre, inverse covariance and its determinant, from moments."""
    tolerances = np.diag([t**2 for _, t in features().values()])
    size, products = len(tolerances), _products()
    # The nearer part of a normal distribution spreads less than the whole by this factor.
    widen = CORE / chi_square_cdf(chi_square_quantile(CORE), size + 2)

    def invert(rows: pd.DataFrame) -> pd.DataFrame:
        centre = rows[[f"m{i}" for i in range(size)]].to_numpy()
        cov = np.zeros((len(rows), size, size))
        for i, j in products:
            cov[:, i, j] = cov[:, j, i] = rows[f"p{i}_{j}"] - centre[:, i] * centre[:, j]
        cov = cov * widen + tolerances
        inverse = np.linalg.inv(cov).reshape(-1, size**2)
        found = {"_centre": list(centre), "_inverse": list(inverse), "_determinant": np.linalg.det(cov)}
        return pd.DataFrame({"place": rows["place"], "start": rows["start"], **found})

    schema = "place string, start int, _centre array<double>, _inverse array<double>, _determinant double"
    return moments.mapInPandas(lambda batches: map(invert, batches), schema)


def _squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance of the named columns from ``_centre``, squared."""
    size = len(names)
    off = [F.col(c) - F.col("_centre")[i] for i, c in enumerate(names)]
    total = F.lit(0.0)
    for i in range(size):
        for j in range(size):
            total = total + off[i] * off[j] * F.col("_inverse")[i * size + j]
    return total


def chi_square_cdf(x: float, freedom: int) -> float:
    """Distribution function of chi-square for an odd number of degrees of freedom."""
    term = total = math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for k in range(3, freedom, 2):
        term *= x / k
        total += term
    return math.erf(math.sqrt(x / 2)) - total


def chi_square_quantile(p: float, freedom: int = 5) -> float:
    low, high = 0.0, 200.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, freedom) < p else (low, middle)
    return high


def judge_documents(spark, tables_dir: str) -> DataFrame:
    """Statistics and verdict for each of the ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
