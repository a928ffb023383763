"""Best ratings: per user, overall, running across users, and top-k.

One eligibility rule and one tie-break serve every operator here. A rating is eligible
when it is above 0 and not NaN (Spark orders NaN above every number, so NaN is
excluded explicitly). Ties go to the smaller user id, then the smaller item id.

Arg-max is a ``min`` over ``struct(-rating, user_id, item_id)``: struct comparison is
field by field, the aggregate merges partial results correctly, and the result is
deterministic under any partitioning. Re-delivered copies of an event never change a
maximum, so no de-duplication shuffle is needed for these operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.ordering import top_k, top_k_per_group
from tally.session import shared_dir


def eligible(ratings: DataFrame) -> Column:
    """The eligibility predicate: a positive, non-NaN rating from a known user."""
    r = F.col("rating")
    return F.col("user_id").isNotNull() & r.isNotNull() & (r > 0) & ~F.isnan(r)


def rated(events: DataFrame) -> DataFrame:
    """Events usable for ranking: user and rating both present."""
    return events.where(F.col("user_id").isNotNull() & F.col("rating").isNotNull())


def best_item_per_user(ratings: DataFrame) -> DataFrame:
    """Each user's highest eligible rating, ties to the smallest item: user_id, item_id, rating."""
    best = (
        ratings.where(eligible(ratings))
        .groupBy("user_id")
        .agg(F.min(F.struct((-F.col("rating")).alias("neg"), F.col("item_id").alias("item_id"))).alias("b"))
    )
    return best.select("user_id", F.col("b.item_id").alias("item_id"), (-F.col("b.neg")).alias("rating"))


def best_rating(ratings: DataFrame) -> DataFrame:
    """At most one row: the highest eligible rating, ties to smaller user then item."""
    return (
        ratings.where(eligible(ratings))
        .select("user_id", "item_id", "rating")
        .orderBy(F.desc("rating"), F.asc("user_id"), F.asc("item_id"))
        .limit(1)
    )


def item_scores(ratings: DataFrame) -> DataFrame:
    """Each item's highest eligible rating from any user: item_id, rating."""
    return ratings.where(eligible(ratings)).groupBy("item_id").agg(F.max("rating").alias("rating"))


def top_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest single eligible rating: item_id, rating, rank."""
    return top_k(item_scores(ratings), k, [F.desc("rating"), F.asc("item_id")])


def top_items_per_user(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best distinct items: user_id, item_id, rating, rank."""
    scores = ratings.where(eligible(ratings)).groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
    return top_k_per_group(scores, ["user_id"], k, [F.desc("rating"), F.asc("item_id")])


def running_best_item(ratings: DataFrame) -> DataFrame:
    """For each user in id order, the best eligible rating of any user with an id up to theirs.

    A single ordered window would run in one task. Instead users are reduced to one row
    each and range-partitioned by id, and the running minimum runs inside each range; the
    best of all earlier ranges comes from a table with one row per range and is merged in.
    Users whose ratings are all ineligible still get a row, null until an eligible rating
    exists. The ranges are written once, as a checkpoint, so that all steps see the same.
    """
    users = ratings.where(F.col("user_id").isNotNull())
    best_key = F.when(
        eligible(users), F.struct((-F.col("rating")).alias("neg"), F.col("user_id").alias("uid"), F.col("item_id").alias("iid"))
    )
    shared_dir(ratings.sparkSession)
    per_user = users.groupBy("user_id").agg(F.min(best_key).alias("best"))
    per_user = per_user.repartitionByRange("user_id").withColumn("bucket", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("bucket").orderBy("user_id").rowsBetween(Window.unboundedPreceding, 0)
    running = per_user.withColumn("run", F.min("best").over(inside))
    range_best = per_user.groupBy("bucket").agg(F.min("best").alias("rb"))
    earlier = range_best.select(
        "bucket", F.min("rb").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carry")
    )
    merged = running.join(F.broadcast(earlier), "bucket", "left").withColumn("final", F.least("run", "carry"))
    return merged.select(
        "user_id", F.col("final.iid").alias("item_id"), (-F.col("final.neg")).alias("rating")
    )
