"""Queries whose result takes a loop to state, against plain Python versions of them."""

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tally.operators import audience, influence, patterns, phrases, recommend
from tally.plans import jobs, queries
from tests.conftest import lines_df


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plain_alarms(tokens, limit=5):
    """``tokens``: (source, line_id, pos, label, reading) in reading order."""
    values = defaultdict(list)
    for *_, label, reading in tokens:
        values[label].append(reading)
    quartiles = {k: (sorted(v)[math.ceil(len(v) / 4) - 1], sorted(v)[math.ceil(3 * len(v) / 4) - 1]) for k, v in values.items()}
    sums, alarms, out = Counter(), {}, []
    for source, line_id, pos, label, reading in tokens:
        q1, q3 = quartiles[label]
        for direction, strays in (("high", reading > q3), ("low", reading < q1)):
            key = source, direction
            sums[key] = sums[key] + 1 if strays else max(sums[key] - 1, 0)
            if sums[key] == 0:
                alarms.pop(key, None)
            elif key in alarms:
                alarms[key][3] = max(alarms[key][3], sums[key])
            elif sums[key] >= limit:
                alarms[key] = [direction, line_id, pos, sums[key]]
                out.append(alarms[key])
    return sorted(map(tuple, out))


def test_frequent_sets(spark):
    rng = np.random.default_rng(1)
    lists = [{int(i) for i in range(8) if rng.random() < 0.9 - i / 10} for _ in range(24)] + [{99}]
    rows = [(u, i) for u, items in enumerate(lists) for i in items for _ in range(1 + u % 2)]
    want = {}
    for size in range(1, 9):
        for items in combinations(range(8), size):
            held = sum(set(items) <= x for x in lists)
            if held * 5 >= len(lists):
                want[items] = held
    assert 5 in want.values()  # exactly one fifth
    got = patterns.frequent_liked_sets(spark.createDataFrame(rows, "user_id long, item_id long")).collect()
    assert len(got) == len(want) and {tuple(r["items"]): r.users for r in got} == want
    assert patterns.frequent_liked_sets(spark.createDataFrame([], "user_id long, item_id long")).count() == 0


def test_influence_equals_the_dense_solution(spark, small):
    like_rows = queries._likes(spark, small)
    edges = Counter((("user", r.user_id), ("item", r.item_id)) for r in like_rows.collect())
    nodes = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (u, i), n in edges.items():
        weights[at[u], at[i]] = weights[at[i], at[u]] = n
    walk = weights / weights.sum(axis=0)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * walk, np.full(len(nodes), 0.15 / len(nodes)))
    got = {(r.kind, r.id): r.score for r in influence.like_graph_influence(like_rows).collect()}
    assert len(got) == len(nodes) and sum(got.values()) == pytest.approx(1)
    assert max(abs(got[n] / want[i] - 1) for n, i in at.items()) < 2e-4


def test_active_users(spark, folder, scratch):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"SELECT DISTINCT CAST(rated_at AS DATE), user_id FROM '{folder}/rating_log.parquet' WHERE rated_at IS NOT NULL AND user_id IS NOT NULL").fetchall()
    users = defaultdict(set)
    for day, user in found:
        users[day].add(user)
    table = f"{scratch}/days"
    got = {(r.day, r.days): r.users for r in jobs.active_users_job(spark.read.parquet(f"{folder}/rating_log.parquet"), table).collect()}
    # Other ranges come from the same summaries.
    got |= {(r.day, r.days): r.users for r in audience.active_users(spark.read.parquet(table), (1, 2, 13, 64)).collect()}
    assert len(got) == 7 * len(users)
    for (day, days), n in got.items():
        exact = len(set().union(*(users.get(day - dt.timedelta(k), ()) for k in range(days))))
        assert abs(n - exact) <= max(1, 0.02 * exact), (day, days)


def test_phrases_with_common_and_repeated_words(spark):
    lines = ["The the THE end, of the-end", "été ÉTÉ the end", "", "end"]
    index = phrases.word_positions(lines_df(spark, lines))
    movies = [(1, "The End (1999)"), (2, "the end"), (3, "The the"), (4, "Été"), (5, "(2001)"), (6, "End 1999"), (7, None), (8, "end of the end (x)"), (9, "End (1999)!")]
    asked = phrases.title_phrases(spark.createDataFrame(movies, "item_id long, title string"))
    got = sorted(map(tuple, phrases.find_phrases(index, asked).collect()))
    words = [[w.lower() for w in re.findall(r"\w+", line)] for line in lines]
    want = []
    for i, phrase in {1: "the end", 2: "the end", 3: "the the", 4: "été", 9: "end"}.items():
        phrase = phrase.split()
        want += [(k + 1, p, i) for k, w in enumerate(words) for p in range(len(w)) if w[p : p + len(phrase)] == phrase]
    assert got == sorted(want)


def error(predicted, actual):
    return math.sqrt(sum((predicted[k] - actual[k]) ** 2 for k in actual) / len(actual))


@pytest.mark.parametrize("name", [ "rating_factors"])
def test_models_do_not_depend_on_partitions(spark, small, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(sorted(map(repr, getattr(queries, name)(spark, small).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_support_by_complement(spark):
    """Few and many neighbors, repeated likes, and a user without any neighbor."""
    rng = np.random.default_rng(2)
    rows = [(u, int(i)) for u in range(30) for i in rng.integers(0, 40, 1 + u % 5 * 3)] + [(7, 0), (7, 0), (50, 999)] + [(u, 0) for u in range(0, 30, 2)]
    held = Counter(rows)
    liked = defaultdict(set)
    for u, i in held:
        liked[u].add(i)
    want = Counter()
    for u in liked:
        for v in liked:
            if u != v and liked[u] & liked[v]:
                want.update({(u, i): held[v, i] for i in liked[v] - liked[u]})
    met = {u: sum(bool(liked[u] & liked[v]) for v in liked) for u in liked}
    assert {2 * n > len(liked) for n in met.values()} == {True, False}
    got = recommend.recommendation_support(spark.createDataFrame(rows, "user_id long, item_id long")).collect()
    assert Counter({(r.user_id, r.item_id): r.support for r in got}) == want and len(got) == len(want)
