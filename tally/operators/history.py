"""Every rating that ever held, as periods of validity.

A rating of a user and item holds from its event's ``rated_at`` until the pair's next one. Each
period keeps the event it came from, so periods can be made anew when an earlier event arrives late.
Of several events at one moment the latest by (ingested_at, event_id) counts. That choice is a
maximum, and periods follow from the chosen events alone: any batches, in any order and any number
of times, end in the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_COLUMNS = ["user_id", "item_id", "valid_from", "valid_to", "rating", "event_id"]


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events that can start a period, and all others with the first ``reason`` that applies."""
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("rated_at").isNull(), "null_rated_at")
        .when(F.col("rating").isNull(), "null_rating")
        .when(F.isnan("rating"), "nan_rating")
    )
    return events.where(reason.isNull()), events.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rating_periods(events: DataFrame) -> DataFrame:
    """One row per period of usable events: the period columns and ``ingested_at``. ``valid_to`` is null for the last."""
    chosen = events.groupBy("user_id", "item_id", F.col("rated_at").alias("valid_from")).agg(
        F.max(F.struct("ingested_at", "event_id", "rating")).alias("last")
    )
    following = Window.partitionBy("user_id", "item_id").orderBy("valid_from")
    return chosen.withColumn("valid_to", F.lead("valid_from").over(following)).select(
        "user_id", "item_id", "valid_from", "valid_to", "last.rating", "last.event_id", "last.ingested_at"
    )


def merge_periods(existing: DataFrame | None, events: DataFrame) -> DataFrame:
    """The periods of a table, if there is one, and of new usable events together."""
    columns = ["user_id", "item_id", "rated_at", "ingested_at", "event_id", "rating"]
    rows = events.select(*columns)
    if existing is not None:
        rows = rows.unionByName(existing.withColumnRenamed("valid_from", "rated_at").select(*columns))
    return rating_periods(rows)


def merge_unusable(existing: DataFrame | None, events: DataFrame) -> DataFrame:
    """Unusable events, each ``event_id`` once."""
    return (events if existing is None else existing.select(*events.columns).unionByName(events)).dropDuplicates(["event_id"])


def ratings_at(periods: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ratings that held at ``moment``: at most one per user and item."""
    at = F.lit(moment)
    return periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        "user_id", "item_id", "rating", "event_id"
    )
