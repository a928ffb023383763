"""What was known just before each rating event.

Each event gets the number and mean of the earlier ratings of its item, and of those by its
user. A window over a whole popular item would put its events into one task. So events look
back only within their hour, and hours are added up among themselves, where an item has one row
for each hour with an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numbers import utc_hour
from tally.operators.events import unique_events
from tally.session import save_and_reread


def rating_context(events: DataFrame) -> DataFrame:
    """Earlier ratings for each distinct event with a time: event_id, item_ratings, item_mean, user_ratings, user_mean.

    Earlier ratings have a strictly earlier ``rated_at`` and are neither null nor NaN, whenever
    they arrived. A mean without ratings is null, and an event without a user has no ratings of
    that user.
    """
    dated = events.where("rated_at is not null").select("event_id", "user_id", "item_id", "rated_at", "rating")
    held = save_and_reread(unique_events(dated), "dated-events")
    usable = F.when(~F.isnan("rating"), F.col("rating")).alias("rating")
    held = held.select("event_id", "user_id", "item_id", utc_hour("rated_at").alias("hour"), F.unix_micros("rated_at").alias("moment"), usable)
    # Events without a user would all meet in one group for each hour.
    of_user = earlier_ratings(held.where("user_id is not null"), "user_id", "user")
    known = earlier_ratings(of_user.unionByName(held.where("user_id is null"), allowMissingColumns=True), "item_id", "item")
    return known.select("event_id", "item_ratings", "item_mean", F.coalesce("user_ratings", F.lit(0)).alias("user_ratings"), "user_mean")


def earlier_ratings(events: DataFrame, key: str, name: str) -> DataFrame:
    """Add number and mean of the earlier ratings of each event's key: <name>_ratings, <name>_mean.

    ``events`` have an ``hour``, a ``moment`` in it and a ``rating`` or null. They are shuffled once,
    by key and hour. Events without a key have no earlier ratings.
    """
    hours = events.where(F.col(key).isNotNull()).groupBy(key, "hour").agg(F.count("rating").alias("n"), F.sum("rating").alias("s"))
    past = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begun = hours.select(key, "hour", F.sum("n").over(past).alias("n_before"), F.sum("s").over(past).alias("s_before"))
    # Events of the same moment are not earlier.
    within = Window.partitionBy(key, "hour").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    looked = events.withColumns({"n": F.count("rating").over(within), "s": F.sum("rating").over(within)}).join(begun, [key, "hour"], "left")
    total = lambda c, before: F.coalesce(c, F.lit(0)) + F.coalesce(before, F.lit(0))
    n = F.when(F.col(key).isNotNull(), total("n", "n_before")).otherwise(0)
    looked = looked.withColumns({f"{name}_ratings": n, f"{name}_mean": F.when(n > 0, total("s", "s_before") / n)})
    return looked.drop("n", "s", "n_before", "s_before")
