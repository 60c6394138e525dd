"""Language identification on made-up languages, and its letter sequences."""

import random

import pyarrow as pa

from textdex.llm import language

ENDINGS = {"aa": ["ing", "tion", "the"], "bb": ["heit", "lich", "der"], "cc": ["ств", "ение", "ого"], "dd": ["的人", "在了", "我们是"]}


def text(rng, lang, length):
    return " ".join("".join(rng.choices(ENDINGS[lang] + ["a", "o"], k=rng.randint(1, 3))) for _ in range(length))


def test_presence_equals_brute_force():
    rng = random.Random(5)
    texts = ["", "a", "..", "ab, cd.", "ÉÉ é 1", "中文 𝒳b"] + ["".join(rng.choice("abÉ中 .\n") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    whole = [b for b in language.blocks(pa.array(texts))]
    rows = [r for b in whole for r in b]
    grams = []
    for t in texts:
        words = "".join(c if c.isalpha() else " " for c in t.lower()).split()
        grams.append({f" {w} "[i : i + n] for w in words for n in language.ORDERS for i in range(len(w) + 3 - n)})
    slot = {g: i for g in set().union(*grams) for i in [int(language.presence([g.strip()]).argmax())] if len(g) == 3 and g == f" {g.strip()} "}
    for row, held in zip(rows, grams):
        assert len(held) - 2 <= row.sum() <= len(held)  # two sequences may share a number
        assert all(row[slot[g]] for g in held if g in slot)


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    rows = []
    for i in range(1200):
        lang = rng.choice(["aa"] * 6 + ["bb", "cc", "dd"])  # one language has most texts
        rows.append((i, text(rng, lang, rng.choice([3, 20, 400])), lang))
    rows += [(5000 + i, text(random.Random(0), "aa", 30), "aa") for i in range(300)]  # copies
    rows += [(6000, None, "aa"), (6001, "", None), (6002, "123 !?", "bb"), (6003, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'?' AS lang_pred", "1 AS score")
    model = language.fit_languages(docs.where("doc_id % 5 <> 0"), count=400, landmarks=64)
    assert model.languages == sorted(ENDINGS)
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert len(found) == len(rows)
    held = [(found[i], lang) for i, _, lang in rows if i < 1200 and i % 5 == 0]
    assert sum(r.lang_pred == lang for r, lang in held) > 0.97 * len(held)
    assert [found[i].lang_pred for i in (6000, 6001, 6002)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    again = language.fit_languages(docs.where("doc_id % 5 <> 0").repartition(3), count=400, landmarks=64)
    assert abs(again.weights - model.weights).max() < 1e-4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = language.predict_languages(docs, language.fit_languages(docs)).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2
