"""Word counts, neighbouring words and forms against brute force."""

import collections
import random
import re

import pytest

from textdex.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts):
    rows = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        rows[w] = [best if best and counts[best] >= 5 * n else None, n, len(others)]
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        rows[w].append(root)
    return rows


def test_words_are_counted(spark):
    texts = [None, "", "Straße straßE STRASSE", "naïve naïve×x 中naïve1naïve", "ÀB ab÷ " * 3, "x" * 50_000 + " longest-longest"]
    docs = spark.createDataFrame(list(enumerate(texts)), "word long, text string").selectExpr("*", "1 AS n")
    counts = collections.Counter(
        "".join(c.lower() if c < "\x80" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    for letters, times in ((1, 1), (3, 2)):
        found = spelling.count_words(docs, letters, times).collect()
        assert {r.word: r.n for r in found} == {w: n for w, n in counts.items() if len(w) >= letters and n >= times}
        assert len(found) == len({r.word for r in found})


@pytest.mark.parametrize("most", [3, 2000])
def test_near_words_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (most,))
    rng = random.Random(3)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))): int(5 ** rng.uniform(0, 6)) for _ in range(350)}
    counts |= {"a" * 3000: 7, "a" * 3001: 40, "b" + "a" * 3000: 2, "zzzzzzzz": 1}
    rows = [*counts.items(), (None, 4), ("", 9), ("null", None)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").selectExpr("*", "1 AS root")).collect()
    assert {r.word: [r.form, r.n, r.n_near, r.root] for r in found} == variants(counts)
    assert all(r.form_n == (counts[r.form] if r.form else None) for r in found)
    assert len(found) == len(counts)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("...",)], "text string")
    assert spelling.spelling_variants(spelling.count_words(docs)).collect() == []
