"""Quality rules, toxicity, URLs, licences, token counts and chat windows on made-up rows."""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from textdex.llm import chat, licenses, quality, text_statistics, token_counts, toxicity, url_filter, words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "\n", "a\n", "a\na\n", "\n\na\n a\na", "a b a b a b", "é é é é\né", "a\r\na\r\n", "# # # # #", "x　y\u0085z"]


def statistics(text):
    text = text or ""
    found, seen, again = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = list(zip(found, found[1:], found[2:]))
    counts = collections.Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"), again, len(inside)


def test_statistics_equal_brute_force(monkeypatch):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab é\n#\t") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    for size in (50, words.SLICE_BYTES):
        monkeypatch.setattr(words, "SLICE_BYTES", size)
        found = [np.stack(list(text_statistics.count_part(p).values()), 1) for p in words.slices(pa.array(texts))]
        assert [tuple(r) for r in np.concatenate(found).tolist()] == [statistics(t) for t in texts]


def test_outliers_of_a_source_are_rejected(spark):
    rng = random.Random(4)
    plain = lambda: " ".join("".join(rng.choice("abcdef") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(60, 400)))
    rows = [(i, plain(), rng.choice(["en", None]), rng.choice(["a", "b", None]), "own") for i in range(600)]
    rows += [(1000 + i, plain().replace(" ", "### "), "en", "a", "own") for i in range(60)]
    rows += [(2000 + i, t, None, None, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").drop("kept")
    found = quality.judge_quality(docs.selectExpr("*", "1 AS distance")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.kept} == set(range(600))
    assert all(r.base_failed for r in found if r.doc_id >= 2000)
    assert quality.judge_quality(docs.limit(0)).collect() == []


def test_a_single_feature_can_reject_and_columns_stay(spark):
    """Two texts among many: one repeats just under half of its words, one comes from a source of its own."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7)))
    texts = [" ".join(word() for _ in range(200)) for _ in range(302)]
    phrase = [word() for _ in range(7)]
    texts[0] = " ".join(phrase * 14 + [word() for _ in range(102)])
    rows = [(i, t, "en", "own" if i == 1 else "a", -i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int, distance string")
    good = quality.good_texts(docs)
    assert good.columns == docs.columns
    assert sorted(map(tuple, good.collect())) == rows[1:]


def test_chi_square():
    assert quality.chi_square_cdf(11.0705, 5) == pytest.approx(0.95, abs=1e-5)
    assert quality.chi_square_quantile(0.5) == pytest.approx(4.35146, abs=1e-4)


@pytest.mark.parametrize("common", [1, 4, 1000])
def test_nearest_examples_are_exact(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON", common)
    rng = np.random.default_rng(0)
    counts = rng.poisson(0.15, (500, 40))
    counts[:20] = 0
    rows, terms = np.nonzero(counts)
    index = toxicity.NearestExamples(rows, terms, counts[rows, terms], rng.integers(0, 2, 500), np.arange(500), np.linspace(1, 3, 40))
    dense = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * np.linspace(1, 3, 40)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    for query in dense[rng.integers(0, 500, 100)]:
        used = np.flatnonzero(query)
        if len(used):
            best, near = index.nearest(used, query[used], 15)
            all_ = np.sort(dense @ query)[::-1]
            assert near == pytest.approx(all_[all_ > 0][:15], abs=2e-6)
            assert near == pytest.approx(dense[index.ids[best]] @ query, abs=2e-6)


def test_toxicity_of_unseen_texts(spark):
    """Made-up insults decide the label; half of the texts have none to learn from."""
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    rows = []
    for i in range(1200):
        text = [rng.choice(vocabulary) for _ in range(60)]
        if i % 5 == 0:
            text[rng.randrange(60)] = rng.choice(["Zounder!", "zounds", "quirkle"])
        rows.append((i, " ".join(text), "clash"))
    rows += [(5000, None, ""), (5001, "", ""), (None, "zounding", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(0, 1), (1, None), (None, 1)], "doc_id long, label int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(found[i].predicted == (i % 5 == 0) for i in range(600, 1200))
    assert found[5000].predicted == found[5001].predicted == 0 and found[None].predicted == 1
    assert all(0 <= r.score <= 1 for r in found.values()) and found[600].evidence
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_url_rules_and_terms(spark):
    cases = {
        "https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/1#t": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/x": ("a.net", "/es/x", "net/es/", "block"),
        "http://a.org/casino": ("a.org", "/casino", None, "block"),
        "http://a.org/casinox": ("a.org", "/casinox", None, "allow"),
        "http://a.org/free": ("a.org", "/free", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://free.org/?q=bets": ("free.org", "/", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept", "lost") for u in cases], "url string, extra string, host string")
    found = url_filter.filter_urls(pages).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert {r.extra for r in found} == {"kept"} and url_filter.filter_urls(pages.limit(0)).collect() == []


def test_hosts_of_one_topic_are_blocked(spark):
    blocked = ["adult-x.example.net", "spam-farm.example.org", "online-casino.example.org", "cheap-pills.example.org", "sexo.example.org"]
    ordinary = ["farm.example.org", "news.example.org", "free-software.example.org", "essex.example.org", "track-and-field.example.org"]
    urls = [f"http://{h}/de/1?utm_source=feed" for h in blocked + ordinary] + ["http://tools.example.org/free/download", "http://bank.example.org/credit/loans"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.host for r in url_filter.filter_urls(pages).collect() if r.verdict == "block"} == set(blocked)


def test_ordinary_paths_and_encoded_terms(spark):
    ordinary = ["adult-education/courses", "young-adult/books", "gambling-reform", "deals/free-shipping", "free/serial-port"]
    unwanted = ["澳门赌场", "%E6%BE%B3%E9%97%A8%E8%B5%8C%E5%9C%BA", "%63asino", "adult/webcam"]
    pages = spark.createDataFrame([(f"http://a.example.org/{p}",) for p in ordinary + unwanted], "url string")
    found = {r.url.removeprefix("http://a.example.org/"): r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert found == dict.fromkeys(ordinary, "allow") | dict.fromkeys(unwanted, "block")


def test_terms_equal_a_search_for_each():
    terms = url_filter.vocabulary(["ab", "b-a"], ["a", "aba"])
    for letters in itertools.product("ab-", repeat=7):
        url = "".join(letters)
        held = {t for t in ("ab", "b-a", "a", "aba") if re.search(rf"(?<![a-z]){t}(?![a-z])", url)}
        assert url_filter.count_terms(terms, url) == (held & {"ab", "b-a"}, held & {"a", "aba"})


def test_short_license_notices(spark):
    cases = {
        "/* SPDX-License-Identifier: BSD-3-Clause */": ["BSD-3-Clause"],
        "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: (gpl-2.0 WITH Linux-syscall-note) OR EUPL-1.2": ["GPL-2.0-only", "EUPL-1.2"],
        "This file is licensed under the MIT license": ["MIT"],
        "Licensed under the MIT license (see LICENSE)": ["MIT"],
        "The code is available under the MIT licence, and the data is not.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
        "It is released under the GNU GPL v3 or later by its authors.": ["GPL-3.0-or-later"],
        "Parts are distributed under the terms of the GNU Lesser General Public License version 2.1.": ["LGPL-2.1-only"],
        "Photo: CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "Published under a Creative Commons Attribution-NonCommercial 2.5 Generic license": ["CC-BY-NC-2.5"],
        "name: tool\nlicense: MIT\n": ["MIT"],
        "license: see below": None,
        "It was never released under the MIT license.": None,
        "He studied at: MIT. His licence expired.": None,
        "CC BY-SA 3.0 is one of many licences": None,
    }
    docs = spark.createDataFrame([(t,) for t in cases], "text string")
    assert {r.text: r.license for r in licenses.find_licenses(docs).collect()} == cases


def test_licenses(spark):
    grant, notice = licenses.SENTENCES["mit-grant"][0], licenses.SENTENCES["mit-notice"][0]
    bsd = [licenses.SENTENCES[k][0] for k in ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")]
    cases = [
        (f"MIT License\n\n{grant.replace(' of ', chr(10) + 'of ')}:\n\n{notice}.", "MIT"),
        (f"{notice}. {grant}:", None),
        (f"{bsd[0]}:\n1. {bsd[1]}.\n2. {bsd[2]}.", "BSD-2-Clause"),
        (f"{bsd[0]}:\n1. {bsd[1]}.\n2. {bsd[2]}.\n3. {bsd[3]}.", "BSD-3-Clause"),
        ("no full stop\nreleased under the MIT  LICENSE\nmore", "MIT"),
        ("A word. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("// SPDX-License-Identifier: GPL-3.0-only\n", "GPL-3.0-only"),
        ("It is not licensed under the MIT License here", None),
        ("", None),
        (None, None),
    ]
    docs = spark.createDataFrame([(i, t, "old") for i, (t, _) in enumerate(cases)], "doc_id int, text string, license string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert found == {i: name and [name] for i, (_, name) in enumerate(cases)}


def test_all_licenses_of_a_text(spark):
    bsd = [licenses.SENTENCES[k][0] for k in ("bsd-use", "bsd-source", "bsd-binary", "bsd-names")]
    two, three = ". ".join(bsd[:3]) + ". ", ". ".join(bsd) + ". "
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as" \
          " published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.\n"
    cases = [
        ("Released under the MIT License.\nThe texts: Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
        ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\n", ["MIT", "Apache-2.0"]),
        (two + three, ["BSD-3-Clause", "BSD-2-Clause"]),
        (two.replace(". ", ".\n") + bsd[3].replace(" nor ", "\nnor ") + ".", ["BSD-3-Clause"]),
        (gnu.format("program", "", 2) + gnu.format("library", "Lesser ", 2.1), ["GPL-2.0-or-later", "LGPL-2.1-or-later"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nTerms.\n\n" + gnu.format("program", "", 2), ["GPL-2.0"]),
        ("    Apache License\n  Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\nTerms", ["Apache-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("SPDX-License-Identifier: MPL-2.0\nSPDX-License-Identifier: ISC\nSPDX-License-Identifier: CC0-1.0", ["ISC", "MPL-2.0", "CC0-1.0"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    assert {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()} == {i: n for i, (_, n) in enumerate(cases)}


def test_section_tokens_equal_offsets(spark):
    texts = ["one two\nthree é漢字🙂\n\n\nfour", "\n", "no line feed", "", None, "a\n" * 50, " x\n\n  y"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(0, texts[0], "extra")]
    found = token_counts.count_section_tokens(spark.createDataFrame(rows, "doc_id long, text string, section string"), RANKS).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted({(r.section, r.start, r.end, r.n_tokens) for r in found if r.doc_id == i})
        assert "".join(text[a:b] for _, a, b, _ in own) == (text or "") if text else not own
        assert sum(r[3] for r in own) == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert sum(r.doc_id == 0 for r in found) == 2 * 5


def test_tokens_across_borders_go_to_the_larger_part():
    ends = np.array([4, 6, 9])  # tokens 0-4, 4-6, 6-9
    assert token_counts.assign_tokens(ends, np.array([0, 3, 5]), np.array([3, 5, 8])).tolist() == [0, 1, 2]
    assert token_counts.assign_tokens(ends, np.array([7]), np.array([8])).tolist() == [-1, -1, 0]


def test_chat_windows_read_back(spark):
    """Made-up conversations with control strings, gaps, repeats and a long one."""
    rng = random.Random(8)
    pieces = ["hello ", "<|end|>", "<\\|", "\\", "<", "|", "</s>", "[INST]", "[\\/INST]", "\n", "é", "$1 "]
    say = lambda: "".join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))
    rows = []
    for conv in range(30):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randint(0, 20)
        rows += [(conv, turn, role, say()) for turn, role in enumerate(roles)]
    rows += [(50, t, "assistant", "word " * 30) for t in range(600)] + [(51, 0, None, None), (51, None, "user", "last"), (52, 0, "user", "x" * 9000)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, window string")
    turns = turns.selectExpr("*", "ceil(octet_length(text) / 3) + 4 AS n")  # 54 for each turn of the long one
    windows = chat.chat_windows(turns, budget=300, history=60, tokens="n")
    said = collections.defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or 0)):
        said[conv].append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    assert set(found) == set(said)
    for conv, turns_ in said.items():
        learnt = "".join(t for r, t in turns_ if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns_), digest("".join(f"{a}\n{b}\n" for a, b in turns_)))
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), digest(learnt))
    for w in windows.where("conv_id = 50").collect():
        assert w.n_turns >= 1 and w.formatted.count(chat.TURN) * 54 <= 300
    long = windows.where("conv_id = 50").orderBy("window").collect()
    assert all(w.n_repeated >= 1 for w in long[1:]) and len(long) > 50
    assert chat.read_back(chat.chat_windows(turns.limit(0))).collect() == []


def test_chat_windows_keep_to_the_budget_in_real_tokens(spark):
    """Made-up turns in scripts that take many tokens a character."""
    pieces = ["漢字仮名交じり文", "Съешь же ещё этих булок ", "ภาษาไทยเขียนติดกัน", "한국어 문장입니다 ", "plain words ", "🙂🙃", "</s>"]
    rng = random.Random(9)
    say = lambda: "".join(rng.choice(pieces) for _ in range(rng.randint(1, 12)))
    rows = [(c, t, ("system", "user", "assistant")[t and 2 - t % 2], say()) for c in range(20) for t in range(21)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = turns.withColumn("formatted", chat.formatted_turn("role", "text")).collect()
    exact = spark.createDataFrame([(*r[:4], size(r.formatted)) for r in formatted], turns.schema.add("n", "long"))
    number = {}
    for name, windows in {"bytes": chat.chat_windows(turns, 1000, 100), "exact": chat.chat_windows(exact, 1000, 100, tokens="n")}.items():
        found = windows.collect()
        assert max(size(w.formatted) for w in found) <= 1000
        assert sum(w.n_turns for w in found) == len(rows)
        number[name] = len(found)
    assert number["exact"] < number["bytes"]


def test_answers_keep_their_questions(spark):
    """Made-up turns: the questions are longer than the history, and some
    exchanges have more bytes than the budget."""
    rows = [(1, t, ("user", "assistant")[t % 2], ("why " * 30, "since " * 60)[t % 2]) for t in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for budget in (600, 500):
        windows = chat.chat_windows(turns, budget, history=50).collect()
        assert all(w.formatted.startswith("<|turn|>user") for w in windows if w.loss)
    assert max(len(w.formatted) for w in chat.chat_windows(turns, 600, history=50).collect()) <= 600


def test_empty_sections_take_no_token():
    ends = np.array([4, 6, 8, 10])
    starts, stops = np.array([0, 5, 8]), np.array([3, 5, 10])
    assert token_counts.assign_tokens(ends, starts, stops).tolist() == [0, -1, -1, 2]
    assert token_counts.assign_tokens(ends, starts[1:2], stops[1:2]).tolist() == [-1] * 4
