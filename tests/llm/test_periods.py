"""Runs of words against a brute-force search."""

import hashlib
import random
import re

from textdex.llm import periods, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(w, least):
    """Try every period and stretch."""
    found = set()
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q) and not any(w[i : j + q - d] == w[i + d : j + q] for d in range(1, q)):
                found.add((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(w, found):
    gone = {i for s, n, q in found for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def test_lyndon_lengths():
    rng = random.Random(1)
    for _ in range(400):
        s = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 24))]
        longest = [max(k for k in range(1, len(s) - i + 1) if all(s[i : i + k] < s[i + j : i + k] for j in range(1, k))) for i in range(len(s))]
        assert periods.lyndon_lengths(s) == longest


def texts():
    rng = random.Random(2)
    out = [None, "", " \n\t", "a", "a " * 11, "a " * 12, "a\n" * 13, "é " * 40, "x　y\u0085z " * 12, "a b a b a b a b a b a b", "a " * 3000 + "b"]
    for _ in range(250):
        some = [rng.choice("abcé") for _ in range(rng.randint(1, 30))]
        text = []
        while len(text) < rng.randint(1, 120):
            a = rng.randrange(len(some))
            text += some[a : a + rng.randint(1, 9)] * rng.randint(1, 8)
        out.append(rng.choice([" ", "\n", "  "]).join(text))
    return out


def test_runs_equal_brute_force(spark, monkeypatch):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS collapsed")
    for least in (2, 7, 12):
        found = periods.find_runs(docs, least).collect()
        assert len(found) == len(rows) + 3
        for r in found:
            w = WORD.findall(rows[r.doc_id][1] or "")
            want = runs(w, least)
            assert [tuple(x) for x in r.runs] == want
            assert r.collapsed == collapsed(w, want)
    assert periods.find_runs(docs.limit(0)).collect() == []


def test_slices_do_not_change_runs(monkeypatch):
    import pyarrow as pa

    column = pa.array(texts())
    def all_runs():
        return sum(len(periods.runs_of_part(p, 12)) for p in words.slices(column))
    whole = all_runs()
    monkeypatch.setattr(words, "SLICE_BYTES", 40)
    assert all_runs() == whole > 50


def test_summary(spark):
    docs = spark.createDataFrame([(1, "a b " * 6 + "c " * 12), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in periods.summarize_runs(periods.find_runs(docs)).collect()}
    assert found[1][1:6] == (2, 0, 12, 2, 6000)
    assert found[1].runs_sha256 == hashlib.sha256(b"0,12,2\n12,12,1\n").hexdigest()
    assert found[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert found[2][1:6] == (0, None, None, None, None)
    assert found[2].runs_sha256 == found[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
