"""Approximate, learned and iterative queries, checked against brute force and their laws."""

import math
import os
from collections import Counter, defaultdict, deque

import pyarrow.parquet as pq
import pytest

from tally.operators import ranking, recommend
from tally.plans import queries
from tally.sources import parse


def _valid_likes(spark, folder):
    return recommend.likes(parse.valid_ratings(queries._lines(spark, folder, "rating_lines")))


def _like_sets(spark, folder):
    sets = defaultdict(set)
    for r in _valid_likes(spark, folder).select("user_id", "item_id").collect():
        sets[r.user_id].add(r.item_id)
    return sets


def test_approx_top_words_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.word: r.n for r in queries.word_count(spark, folder).collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in queries.approx_top_words(spark, folder).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got, w
        if c < 0.0005 * total:
            assert w not in got, w
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.0001 * total


def test_approx_distinct_users_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = queries._events(spark, folder).where("user_id is not null").select("user_id").distinct().count()
    est = queries.approx_distinct_users(spark, folder).first()["users"]
    assert abs(est - exact) <= 0.02 * exact


def test_similar_users_against_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sets = _like_sets(spark, folder)
    users = sorted(sets)
    truth = {}
    for i, a in enumerate(users):
        for b in users[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                truth[(a, b)] = inter / len(sets[a] | sets[b])
    got = {(r.user_a, r.user_b): r.similarity for r in queries.approx_similar_users(spark, folder).collect()}
    high = [p for p, j in truth.items() if j >= 0.6]
    assert sum(p in got for p in high) >= 0.9 * len(high)
    for p, s in got.items():
        assert truth.get(p, 0.0) >= 0.3
        assert abs(s - truth[p]) <= 0.1


def test_components_and_hops_against_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sets = _like_sets(spark, folder)
    by_item = defaultdict(set)
    for u, items in sets.items():
        for i in items:
            by_item[i].add(u)
    adj = defaultdict(set)
    for members in by_item.values():
        for u in members:
            adj[u] |= members - {u}
    comp = {}
    for u in sorted(sets):
        if u in comp:
            continue
        seen, todo = {u}, deque([u])
        while todo:
            x = todo.popleft()
            for y in adj[x] - seen:
                seen.add(y)
                todo.append(y)
        for x in seen:
            comp[x] = min(seen)
    sizes = Counter(comp.values())
    got = {r.user_id: (r.component, r.size) for r in queries.like_graph_components(spark, folder).collect()}
    assert got == {u: (c, sizes[c]) for u, c in comp.items()}

    start = min(sets)
    dist, todo = {start: 0}, deque([start])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    hops = {r.user_id: r.hops for r in queries.neighbor_hops(spark, folder).collect()}
    assert hops == dist


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_running_best_laws(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    run = queries.running_best_item(spark, folder).orderBy("user_id").collect()
    ratings = [r.rating for r in run if r.rating is not None]
    assert ratings == sorted(ratings)
    best = queries.best_rating(spark, folder).first()
    assert (run[-1].item_id, run[-1].rating) == (best.item_id, best.rating)


def test_top_one_per_user_equals_best_item(spark, small):
    events = ranking.rated(queries._events(spark, small))
    top1 = ranking.top_items_per_user(events, 1).select("user_id", "item_id", "rating")
    assert sorted(top1.collect()) == sorted(ranking.best_item_per_user(events).collect())
