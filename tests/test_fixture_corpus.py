"""Operators on a small hand-written corpus with scores worked out by hand
and in plain Python."""

import pytest

from fixtures import ids, scored, small_docs, small_index
from textdex.operators import combine as C
from textdex.operators import matching as M
from textdex.plans import search as S


@pytest.fixture(scope="module")
def ix(spark):
    return small_index(spark)


def test_or_keeps_duplicates_and_breaks_ties_by_id(ix):
    assert scored(C.combine_or(ix, ["儿童", "头痛"])) == [(1, 7.777034), (9, 7.777034), (2, 4.124002), (3, 2.024358)]


def test_and_keys_may_match_in_different_fields(ix):
    assert scored(C.combine_and(ix, ["儿童", "头痛"])) == [(1, 7.777034), (9, 7.777034), (2, 4.124002)]


def test_literals_within_a_key_are_ored(ix):
    assert scored(C.combine_and(ix, ["儿童 头痛"])) == [(1, 7.777034), (9, 7.777034), (2, 4.124002), (3, 2.024358)]


def test_exclusion_leaves_scores(ix):
    assert scored(C.exclude_matches(ix, ["头痛"], "OR", ["儿童"])) == [(3, 2.024358)]
    with pytest.raises(ValueError):
        C.exclude_matches(ix, [], "OR", ["儿童"])


def test_phrase_needs_adjacent_characters(ix):
    assert scored(C.combine_or(ix, ["湿气"], ["title"])) == [(4, 2.995386)]
    assert scored(M.match_fields(ix, "湿气")) == [(5, 4.769902), (4, 2.995386)]


def test_title_search_of_the_service_example(ix):
    hits = S.search_title(ix, "云朵", 1).collect()
    assert [(h["rank"], h["doc_id"], round(h["score"], 6)) for h in hits] == [(1, 6, 2.765681)]


def test_terms_are_exact(ix):
    assert scored(M.match_term(ix, "body", "静")) == [(6, 2.60854)]
    assert scored(C.combine_or(ix, ["Vitamin"])) == [(7, 2.049567)]
    assert scored(C.combine_or(ix, ["vitamin", "B"])) == []


def test_phrase_with_space_token(ix):
    assert scored(M.match_phrase(ix, "body", "big bad")) == [(7, 5.163296)]
    assert scored(M.match_phrase(ix, "body", "big wolf")) == []


def test_proximity_and_prefix(ix):
    assert ids(M.match_proximity(ix, "body", "big wolf", 1)) == []
    assert ids(M.match_proximity(ix, "body", "big wolf", 2)) == [7]
    assert scored(M.match_proximity(ix, "body", "big bad", 0)) == scored(M.match_phrase(ix, "body", "big bad"))
    assert ids(M.match_phrase_prefix(ix, "body", "big ba")) == [7]


def test_constant_score_matches(ix):
    assert ids(M.match_term_set(ix, "title", ["湿", "飘", "湿"])) == [4, 5, 6]
    assert ids(M.match_term_range(ix, "title", "A", "C")) == [7]
    assert ids(M.match_time(ix, "2023-12-22T12:58:00Z")) == [1, 2]
    assert ids(M.match_time(ix, "2023-12-22t20:58:00.999+08:00")) == [1, 2]
    assert ids(M.match_time_range(ix, "2023-12-22T12:58:01Z", "2023-12-22T12:58:03Z")) == [3, 4]
    assert ids(M.match_all(ix)) == list(range(1, 10))
    with pytest.raises(ValueError):
        M.match_time(ix, "2023-12-22 12:58:00")
    with pytest.raises(ValueError):
        M.match_time(ix, "2023-02-30T00:00:00Z")


def test_required_optional_and_boost(ix):
    assert [d for d, _ in scored(C.combine_required_optional(ix, ["头痛"], ["儿童"]))] == [1, 9, 2, 3]
    assert [d for d, _ in scored(C.boost_matches(ix, [("title", "湿气", 2.0), ("body", "湿气", 1.0)]))] == [4, 5]
    one = scored(C.boost_matches(ix, [("title", "儿童", 1.0), ("body", "儿童", 1.0)]))
    two = scored(C.boost_matches(ix, [("title", "儿童", 2.0), ("body", "儿童", 2.0)]))
    assert [(d, round(2 * s, 5)) for d, s in one] == [(d, round(s, 5)) for d, s in two]


def test_explain_sums_to_score(ix):
    parts = C.explain_scores(ix, ["儿童", "头痛"], "AND").groupBy("doc_id").sum("score")
    total = {r[0]: round(r[1], 6) for r in parts.collect()}
    assert total == dict(scored(C.combine_and(ix, ["儿童", "头痛"])))


def test_search_validates_arguments(ix):
    with pytest.raises(ValueError):
        S.search_title_body(ix, ["儿童"], "XOR", 10)
    with pytest.raises(ValueError):
        S.search_title_body(ix, ["儿童"], "OR", 0)
    assert S.search_title_body(ix, [], "OR", 10).count() == 0


def test_search_returns_rendered_times(ix):
    hits = S.search_title_body(ix, ["儿童", "头痛"], "OR", 3).collect()
    assert [h["create_at"] for h in hits] == ["2023-12-22T12:58:00Z", "2023-12-22T12:58:07Z", "2023-12-22T12:58:00.12Z"]


def test_boosted_title_weight_one_is_plain(ix, spark):
    plain = [(r["doc_id"], round(r["score"], 6)) for r in S.search_title_body(ix, ["儿童", "头痛"], "OR", 5).collect()]
    same = [(r["doc_id"], round(r["score"], 6)) for r in S.boosted_title_search(ix, ["儿童", "头痛"], "OR", 5, 1.0).collect()]
    assert plain == same
    assert small_docs(spark).count() == 9


def test_blank_keys_match_nothing(ix):
    assert S.search_title_body(ix, ["  "], "OR", 10).count() == 0
    assert S.search_title_body(ix, ["\t", "儿童"], "AND", 10).count() == 0
    assert [d for d, _ in scored(C.combine_or(ix, [" ", "儿童"]))] == [1, 9, 2]
    assert S.search_title(ix, " \r\n", 3).count() == 0
