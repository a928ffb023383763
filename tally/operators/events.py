"""Rating events as delivered: de-duplication, validation, daily counts, current ratings.

Events may be redelivered as exact copies sharing an ``event_id``. Operators whose
result a copy cannot change (maxima, minima, existence) skip de-duplication; counting
operators drop copies with one shuffle on ``event_id``.

"Current" ratings keep, per (user, item), the event that is latest by
(rated_at, ingested_at, event_id). That order is total, so the choice is a ``max``
over a struct: associative, commutative and idempotent. Folding the same events in
again, in any batches and any order, leaves the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.numbers import utc_day
from tally.operators.ordering import top_k, top_k_per_group
from tally.operators.ranking import item_scores

LEGACY_BEFORE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LATE_AFTER_SECONDS = 3600


def unique_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies are identical, so any copy will do)."""
    return events.dropDuplicates(["event_id"])


def approx_distinct_users(events: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: an estimate of the number of distinct non-null users (HyperLogLog++)."""
    return events.agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users"))


def unknown_item_events(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct events whose item is missing from the catalog: event_id, user_id, item_id, ingested_at."""
    catalog = movies.select("item_id")
    return (
        events.join(catalog, "item_id", "left_anti")
        .dropDuplicates(["event_id"])
        .select("event_id", "user_id", "item_id", "ingested_at")
    )


def validation_problems(events: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per (event_id, problem) for each broken expectation of a distinct event."""
    known = movies.select("item_id").distinct().withColumn("_known", F.lit(True))
    ev = unique_events(events).join(known, "item_id", "left")
    legacy = F.lit(LEGACY_BEFORE)
    checks = [
        (F.col("user_id").isNull(), "null_user"),
        (F.col("rating").isNull(), "null_rating"),
        (F.col("rating").isNotNull() & F.isnan("rating"), "nan_rating"),
        (F.col("rated_at").isNull(), "null_rated_at"),
        (F.col("rated_at") < legacy, "legacy"),
        (F.col("ingested_at") > F.col("rated_at") + F.expr(f"INTERVAL {LATE_AFTER_SECONDS} SECONDS"), "late"),
        (F.col("_known").isNull(), "unknown_item"),
    ]
    problems = F.filter(
        F.array(*[F.when(ok, F.lit(name)) for ok, name in checks]), lambda p: p.isNotNull()
    )
    return ev.select("event_id", F.explode(problems).alias("problem"))


def daily_rating_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of rated_at: events, distinct users and mean non-NaN rating."""
    ev = unique_events(events.where(F.col("rated_at").isNotNull()))
    r = F.col("rating")
    return ev.groupBy(utc_day("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
        F.avg(F.when(~F.isnan(r), r)).alias("mean_rating"),
    )


def item_rating_trend(events: DataFrame) -> DataFrame:
    """How each item's reception changes: item_id, month (first day, UTC), ratings, mean_rating."""
    r = F.col("rating")
    ev = unique_events(events.where(F.col("rated_at").isNotNull() & r.isNotNull() & ~F.isnan(r)))
    month = F.trunc(utc_day("rated_at"), "month")
    return ev.groupBy("item_id", month.alias("month")).agg(F.count(F.lit(1)).alias("ratings"), F.avg(r).alias("mean_rating"))


def user_rating_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's rating sessions: user_id, session_start, session_end, length_seconds, events.

    A session ends when more than ``gap_minutes`` pass without an event. Sessions are found
    within each day of a user and then joined across days, so that no window holds more than
    a day of one account's events, or one row for each of its sessions.
    """
    ev = unique_events(events.where("user_id is not null and rated_at is not null"))
    gap = gap_minutes * 60 * 1_000_000
    begins = lambda before: F.when(F.unix_micros("first") - F.unix_micros(before) <= gap, 0).otherwise(1)

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first", "last")
        marked = rows.withColumn("begins", begins(F.lag("last").over(order)))
        numbered = marked.withColumn("session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")).drop("session")

    moments = ev.groupBy("user_id", F.col("rated_at").alias("first")).agg(F.count(F.lit(1)).alias("events"))
    within = joined(moments.withColumn("last", F.col("first")).withColumn("day", utc_day("first")), "user_id", "day")
    length = (F.unix_micros("last") - F.unix_micros("first")) / F.lit(1e6)
    return joined(within.drop("day"), "user_id").select(
        "user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), length.alias("length_seconds"), "events"
    )


def top_items_with_titles(events: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-scored items with their catalog titles (null when not in the catalog)."""
    best = top_k(item_scores(events), k, [F.desc("rating"), F.asc("item_id")])
    titles = movies.select("item_id", "title")
    return best.join(titles, "item_id", "left").select("item_id", "title", "rating", "rank")


def top_items_per_genre(events: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, catalog items ranked by liking events: genre, item_id, likes, rank."""
    r = F.col("rating")
    liking = events.where(F.col("user_id").isNotNull() & r.isNotNull() & (r >= 3.0) & ~F.isnan(r))
    per_item = liking.groupBy("item_id").agg(F.countDistinct("event_id").alias("likes"))
    genres = movies.select("item_id", F.explode("genres").alias("genre")).distinct()
    joined = per_item.join(genres, "item_id")
    return top_k_per_group(joined, ["genre"], k, [F.desc("likes"), F.asc("item_id")]).select(
        "genre", "item_id", "likes", "rank"
    )


def usable_for_current(events: DataFrame) -> DataFrame:
    """Events that may set a current rating: user, rated_at and a non-NaN rating present."""
    r = F.col("rating")
    return events.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull() & r.isNotNull() & ~F.isnan(r))


def current_ratings(events: DataFrame) -> DataFrame:
    """Per (user, item), the latest event's rating, rated_at and event_id."""
    latest = usable_for_current(events).groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", "ingested_at", "event_id", "rating")).alias("v")
    )
    return latest.select(
        "user_id",
        "item_id",
        F.col("v.rating").alias("rating"),
        F.col("v.rated_at").alias("rated_at"),
        F.col("v.event_id").alias("event_id"),
        F.col("v.ingested_at").alias("ingested_at"),
    )


def merge_current(existing: DataFrame | None, events: DataFrame) -> DataFrame:
    """Fold new events into a current-ratings table, if there is one (same columns as :func:`current_ratings`)."""
    if existing is None:
        return current_ratings(events)
    cols = ["user_id", "item_id", "rated_at", "ingested_at", "event_id", "rating"]
    both = existing.select(*cols).unionByName(usable_for_current(events).select(*cols))
    return current_ratings(both)


__all__ = [
    "approx_distinct_users",
    "current_ratings",
    "daily_rating_counts",
    "item_rating_trend",
    "merge_current",
    "top_items_per_genre",
    "top_items_with_titles",
    "unique_events",
    "unknown_item_events",
    "user_rating_sessions",
    "validation_problems",
]
