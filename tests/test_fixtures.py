"""Small hand-built inputs with known answers, including malformed and repeated rows."""

from collections import Counter

import pytest

from tally.operators import ranking, recommend, words
from tally.operators.interactions import users_by_item
from tally.sources import parse
from tests.conftest import lines_df

# All inputs below are made up for these tests, including the malformed lines.
TEXT = ["the cat saw The cat,", "", "  the\tdog  saw", "a\vb"]

READINGS = ["7", "Jan 31 45", "Feb 28 Mar 50", "61", "Jan 40 -5 99", "Apr 12.5", "New York 80"]

RATINGS = [
    "1,10,3.5",
    "1,20,3.0",
    "1,30,2.5",
    "2,30,4.0",
    "2,10,4.0",
    "2,40,3.5,1700000000",
    "3,20,3.0",
    "3,40,5.0",
    "3,40,5.0",
    "4,50,1.0",
    "5,60,0.0",
    "7,70,3.0",
    "8,80,4.0",
    "200,10,3.0",
    "200,20,3.0",
    "200,70,4.5",
]

MALFORMED = ["userId,movieId,rating,timestamp", "", "1,10", "1,,3.0", "1,10,good", "1;10;3.0", "6x,10,3.0"]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_word_count_fixture(spark):
    got = dict((r.word, r.n) for r in words.word_count(lines_df(spark, TEXT)).collect())
    assert got == {"The": 1, "a\x0bb": 1, "cat": 1, "cat,": 1, "dog": 1, "saw": 2, "the": 2}


def test_tokenize_positions_and_blank_lines(spark):
    got = rows(words.tokenize(lines_df(spark, ["  a  b ", "", "   ", "x y​z"])), "line_id", "pos", "token")
    assert got == [(1, 0, "a"), (1, 1, "b"), (4, 0, "x y​z")]


def test_sort_by_key_byte_order(spark):
    counts = words.word_count(lines_df(spark, ["a Z 2 10 é a"]))
    got = [(r.word, r.n, r.position) for r in words.sort_by_key(counts).orderBy("position").collect()]
    assert got == [("10", 1, 1), ("2", 1, 2), ("Z", 1, 3), ("a", 2, 4), ("é", 1, 5)]


def _ratings(spark, extra=()):
    return parse.valid_ratings(lines_df(spark, RATINGS + list(extra)))


def test_parse_ratings_flags_malformed(spark):
    parsed = parse.parse_ratings(lines_df(spark, RATINGS + MALFORMED + [" 12 , 30 ,4.0", "9,9,NaN", "9,9,-1"]))
    assert parsed.where("valid").count() == 19
    assert parsed.where("not valid").count() == len(MALFORMED)
    bad = parse.rating_quarantine(lines_df(spark, MALFORMED))
    assert Counter(r.reason for r in bad.collect()) == Counter(
        {"empty": 1, "too_few_fields": 2, "bad_user": 2, "bad_item": 1, "bad_rating": 1}
    )


def test_likes_and_users(spark):
    r = _ratings(spark)
    assert recommend.likes(r).count() == 13
    assert [x.user_id for x in recommend.distinct_users(r).orderBy("user_id").collect()] == [1, 2, 3, 4, 5, 7, 8, 200]
    got = {x.user_id: x.item_ids for x in recommend.likes_by_user(recommend.likes(r)).collect()}
    assert got == {1: [10, 20], 2: [10, 30, 40], 3: [20, 40, 40], 7: [70], 8: [80], 200: [10, 20, 70]}


def test_neighbors_candidates_recommendations(spark):
    like_rows = recommend.likes(_ratings(spark))
    pairs = rows(recommend.co_like_neighbors(like_rows), "user_id", "neighbor_id")
    undirected = {(1, 2), (1, 3), (1, 200), (2, 3), (2, 200), (3, 200), (7, 200)}
    assert set(pairs) == undirected | {(b, a) for a, b in undirected} and len(pairs) == 14
    assert recommend.neighbor_candidates(like_rows).count() == 37
    bag = Counter(rows(recommend.recommend(like_rows), "user_id", "item_id"))
    expected = Counter(
        {(1, 30): 1, (1, 40): 3, (1, 70): 1, (2, 20): 3, (2, 70): 1, (3, 10): 3, (3, 30): 1, (3, 70): 1,
         (7, 10): 1, (7, 20): 1, (200, 30): 1, (200, 40): 3}
    )
    assert bag == expected
    support = {(x.user_id, x.item_id): x.support for x in recommend.recommendation_support(like_rows).collect()}
    assert support == dict(expected)


def test_best_items_and_running_best(spark):
    r = _ratings(spark, ["6,10,NaN", "0,10,0.0"])
    best = rows(ranking.best_item_per_user(r), "user_id", "item_id", "rating")
    assert best == [(1, 10, 3.5), (2, 10, 4.0), (3, 40, 5.0), (4, 50, 1.0), (7, 70, 3.0), (8, 80, 4.0), (200, 70, 4.5)]
    assert rows(ranking.best_rating(r), "user_id", "item_id", "rating") == [(3, 40, 5.0)]
    run = rows(ranking.running_best_item(r), "user_id", "item_id", "rating")
    assert run[0] == (0, None, None)
    assert run[1:4] == [(1, 10, 3.5), (2, 10, 4.0), (3, 40, 5.0)]
    assert all(x[1:] == (40, 5.0) for x in run[4:]) and [x[0] for x in run[4:]] == [4, 5, 6, 7, 8, 200]


def test_top_items(spark):
    r = _ratings(spark)
    assert rows(ranking.top_items(r, 3), "item_id", "rating", "rank") == [(10, 4.0, 3), (40, 5.0, 1), (70, 4.5, 2)]
    per_user = rows(ranking.top_items_per_user(r, 2), "user_id", "item_id", "rank")
    got = {}
    for u, i, k in per_user:
        got.setdefault(u, []).append((k, i))
    assert {u: [i for _, i in sorted(v)] for u, v in got.items()} == {
        1: [10, 20], 2: [10, 30], 3: [40, 20], 4: [50], 7: [70], 8: [80], 200: [70, 10]
    }


def test_packed_lines(spark):
    packed = lines_df(spark, ["1,10,3.5,2,30,4.0", "3,,40,5.0,", "", "1,10,3.5,1700000000", " 4 , 7 , NaN"])
    got = rows(parse.parse_packed_ratings(packed), "line_id", "pos", "user_id", "item_id")
    assert got == [(1, 0, 1, 10), (1, 1, 2, 30), (2, 0, 3, 40), (5, 0, 4, 7)]
    bad = parse.packed_quarantine(packed).collect()
    assert [(b.line_id, b.reason) for b in bad] == [(4, "partial_triple")]


def test_interactions_index(spark):
    lines = lines_df(spark, ["u2\t10\t1\t1700000000", "u1\t10\t5\t1700000001", "u1\t10\t4\t1700000002", "u3\t20", "u4", "u5\tx7", "042\t 20"])
    got = {r.item_id: r.user_ids for r in users_by_item(parse.parse_interactions(lines)).collect()}
    assert got == {10: ["u1", "u1", "u2"], 20: ["042", "u3"]}
