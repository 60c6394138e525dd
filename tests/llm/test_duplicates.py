"""Exact copies, near copies and components against brute force over made-up texts."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from textdex.llm import exact_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, key string, component_id string"


def made_up_documents():
    """Families of edited texts, exact copies, short, blank and missing texts, repeated rows and ids."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "ß", "漢字"]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two", "one two three"]
    for size in (20, 60, 200):
        base = [rng.choice(words) for _ in range(size)]
        for edits in [0, 0, 1, 1, 1, 2, 2, 3, 5, 9]:
            text = list(base)
            for _ in range(edits):
                text[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(text))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(40)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, texts[15], None, None), (3, "another text under a used id", "x", "y")]
    return rows


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(n))))


def expected_components(rows, n, percent):
    sets = [shingles(r[1], n) for r in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    out = []
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None]
        out.append((r[0], len(sets[i]), min(ids) if sets[i] and ids else r[0]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("hash_of", [F.xxhash64, lambda c: F.length(c) % 3], ids=["good hash", "colliding hash"])
def test_exact_copies_equal_brute_force(spark, hash_of):
    rows = made_up_documents()
    found = exact_copies.mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), hash_of).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, i in enumerate(sorted(ids, key=lambda i: i != keep)):
            want.append((i, keep, len(ids), n == 0, digest))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_directory_splits_only_overfull_buckets(spark):
    most = exact_copies.MOST_BITS
    addresses = [0] * 5 + [1] * 5 + [1 << (most - 1)] * 2
    found = exact_copies.directory(spark.createDataFrame([(a,) for a in addresses], "address long"), most=6)
    buckets = dict(map(tuple, found.collect()))
    assert buckets[1 << (most - 1)] == 0b11  # the upper half needs one bit
    assert buckets[0] == 1 << most and buckets[1] == (1 << most) + 1  # neighbours part at the last bit


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    rows = made_up_documents()
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "key", "component_id"]
    assert sorted(r.text or "" for r in kept.collect()) == sorted({r[1] or "" for r in rows})
    assert exact_copies.drop_copies(spark.createDataFrame([], SCHEMA)).collect() == []
