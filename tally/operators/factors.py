"""Taste factors of users and items, by alternating least squares.

A rating is modelled as the mean plus a tendency of the user, one of the item, and the product of
a few taste factors. With all items given, each user's best values solve a small linear system,
and so the other way round; a few rounds of both settle.

The systems are sums over ratings. They are added up by Spark, partly before the shuffle, so that
a user or item with very many ratings is one row per task. The sums are exact, so that the same
ratings give the same factors however they are partitioned.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.models import CUTOFF, exact_sum, split_by_cutoff
from tally.session import save_and_reread

TASTES = 2
ROUNDS = 5
# How many ratings of average taste count as much as what is known about a user or item: for
# the tendency and for each taste. Tastes have to show in many ratings to count.
USER_PRIOR, ITEM_PRIOR, TASTE_PRIOR = 6.0, 3.0, 40.0


def rating_factors(events: DataFrame, tastes: int = TASTES, rounds: int = ROUNDS, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """One row for each user and item rated before ``cutoff``: kind (user or item), id, factors.

    The sum of user factor times item factor over all positions predicts the rating.
    """
    train = save_and_reread(split_by_cutoff(events, cutoff)[0], "training-ratings")
    mean = train.agg((exact_sum(F.col("rating")) / F.count(F.lit(1))).alias("m")).first()["m"] or 0.0
    rated = train.withColumn("rating", F.col("rating") - F.lit(mean))
    # Tastes start at hashes of the item, as equal ones would never part.
    start = [F.xxhash64(F.lit(k), "item_id") / F.lit(2.0**65) for k in range(tastes)]
    items = train.select("item_id").distinct().withColumn("own", F.array(F.lit(0.0), *start))
    for _ in range(rounds):
        users = save_and_reread(_fitted(rated, items, "item_id", "user_id", [USER_PRIOR] + [TASTE_PRIOR] * tastes), "user-factors")
        items = save_and_reread(_fitted(rated, users, "user_id", "item_id", [ITEM_PRIOR] + [TASTE_PRIOR] * tastes), "item-factors")
    of = lambda rows, kind, first: rows.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), F.concat(first, F.slice("own", 2, tastes)).alias("factors"))
    tendency = F.get("own", F.lit(0))
    return of(users, "user", F.array(tendency + F.lit(mean), F.lit(1.0))).unionByName(of(items, "item", F.array(F.lit(1.0), tendency)))


def _fitted(rated: DataFrame, given: DataFrame, given_id: str, wanted_id: str, prior: list[float]) -> DataFrame:
    """Tendency and tastes of each ``wanted_id``, as an array ``own``, that fit the ratings best."""
    size = len(prior)
    joined = rated.join(given, given_id)
    value = lambda k: F.get("own", F.lit(k)) if k else F.lit(1.0)
    rest: Column = F.col("rating") - F.get("own", F.lit(0))
    upper = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [exact_sum(value(i) * value(j)) for i, j in upper] + [exact_sum(value(i) * rest) for i in range(size)]
    systems = joined.groupBy(wanted_id).agg(F.array(*sums).alias("sums"))

    @F.pandas_udf("array<double>")
    def solve(rows: pd.Series) -> pd.Series:
        known = np.stack(rows.to_list())
        left = np.zeros((len(known), size, size)) + np.diag(prior)
        for at, (i, j) in enumerate(upper):
            left[:, i, j] += known[:, at]
            left[:, j, i] = left[:, i, j]
        return pd.Series(list(np.linalg.solve(left, known[:, len(upper) :, None])[:, :, 0].round(9)))

    return systems.select(wanted_id, solve("sums").alias("own"))
