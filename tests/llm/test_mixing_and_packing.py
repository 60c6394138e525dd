"""Mixing to targets and packing into sequences, on made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from textdex.llm import mixing, packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def reshared_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop sources at their limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = float(sum(sizes.values())), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_mix_meets_every_target(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "b", "B", "é", None, "", "hot", "hot", "hot"]), rng.randint(0, 50), "t") for i in range(800)]
    rows += [(7, "hot", 3, "t"), (7, "hot", 3, "t"), (None, "rare", 1, "t"), (900, "none", 0, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    found = mixing.mix_sources(docs).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    want = reshared_targets(sizes)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))


def test_mixed_texts_are_whole_and_keep_their_columns(spark):
    rows = [(1, "a  b\nc", "x", 0, "p"), (2, "d e f g ", "x", 1, "q"), (3, None, "x", 2, "r"), (4, "h i j k l m n o p q", "y", 3, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int, target string")
    out = mixing.mixed_texts(docs, weights=(1, 1))  # 17 words: 8.5 of each source
    assert out.columns == docs.columns
    out = out.collect()
    assert {tuple(r) for r in out} <= set(rows)
    for source, longest in (("x", 4), ("y", 10)):
        assert abs(sum(len(r.text.split()) for r in out if r.source == source) - 8.5) <= longest / 2 + 1
    assert mixing.mixed_texts(docs.limit(0)).collect() == []


def test_packing_is_a_round_trip(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "<|endoftext|> é", "word " * 5000, "x" * 3000]
    texts += [" ".join(rng.choice(["alpha", "Beta", "ñ", "1"]) for _ in range(rng.randint(1, 1500))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(8, texts[8])]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), RANKS).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert (out.groupby("doc_id").size() > 0).sum() == len(texts)
    for doc_id, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        pieces = out[out.doc_id == doc_id].sort_values("start")
        if doc_id == 8:
            assert (pieces.groupby("piece").size() == 2).all()
            pieces = pieces.drop_duplicates("piece")
        assert pieces.start.tolist() == [0, *np.cumsum(pieces.length)[:-1]] and pieces.length.sum() == len(ids)
        assert set(pieces.length[1:]) <= {2048} and pieces.length.max() <= 2048
        assert [zlib.crc32(ids[s : s + n]) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    placed = out.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 2048
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []


def test_evolution_beats_best_fit_where_it_can():
    """Six sequences of 4, 5 and 6 are enough; best fit starts with pairs of 6."""
    lengths = [4, 4, 5, 5, 6, 6] * 3
    best = packing.evolve_packing(lengths, 15, elite=[[4, 5, 6]], seed=1)
    assert len(best) == 6 and sorted(i for s in best for i in s) == list(range(len(lengths)))
    assert len(packing.best_fit(lengths, 15, [], list(range(len(lengths))))) > 6


def test_long_white_space_gives_the_same_tokens():
    coding = packing.byte_coding(RANKS)
    tokenizer = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    for run in (" " * 2_000_000, "\n" * 2_000_000, " \u3000\r\n" * 5_000, "\x1c" * 20_000):
        for text in (run, f"a{run}b", f"a {run}.\n{run}<|endoftext|>", f"{run}\n1"):
            assert packing.token_ids(coding, text) == tokenizer.encode(text, add_special_tokens=False).ids
