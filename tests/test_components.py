"""Connected components against a plain search, and the rounds that they take."""

import random

from tally.operators import components


def smallest_reached(edges):
    label = {n: n for e in edges for n in e}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_take_no_round_once_all_point_at_the_smallest(spark, monkeypatch):
    rounds, step = [], components._large_star
    monkeypatch.setattr(components, "_large_star", lambda links: rounds.append(1) or step(links))
    draw = random.Random(3)
    mixed = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(9)]
    mixed = [(a, b) for a, b in mixed if a != b]
    for edges, most in (([(n, 1) for n in range(2, 9)] + [(11, 10)], 0), ([(1, 2), (2, 3)], 1), (mixed, 9), ([], 0)):
        rounds.clear()
        got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
        assert sorted(map(tuple, got)) == sorted(smallest_reached(edges).items())
        assert len(rounds) <= most
