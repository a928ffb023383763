"""Distinct users over any range of days, from one stored summary per day.

A day's users are kept as a HyperLogLog sketch. Sketches can be merged, and merging one twice
changes nothing. So a range of days is the union of two shorter ranges that may overlap: with
ranges of 1, 2, 4, 8, ... days at hand, each twice as long as the one before, every range takes
two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import utc_day
from tally.session import save_and_reread

# 2^16 registers: a standard error of 0.4 %.
PRECISION = 16
RANGES = (7, 30, 365)


def daily_users(events: DataFrame) -> DataFrame:
    """One row for each UTC day with a known user: day, sketch. Repeated events change nothing."""
    known = events.where("user_id is not null and rated_at is not null")
    return known.groupBy(utc_day("rated_at").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("sketch"))


def active_users(days: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Users in the range that ends with each day of ``days``, for each length in days: day, days, users.

    ``days`` are rows of :func:`daily_users`; the events aren't read again.
    """
    asked = days.select("day")
    span, level, out = 1, days, None
    while True:
        for length in sorted(x for x in ranges if span <= x < 2 * span):
            # The first part of the range ends where the second, of the same length, still reaches its end.
            found = _joined(asked, level, 0).join(_joined(asked, level, length - span).withColumnRenamed("sketch", "earlier"), "day")
            users = F.hll_sketch_estimate(_union(F.col("sketch"), F.col("earlier")))
            rows = found.select("day", F.lit(length).alias("days"), users.alias("users"))
            out = rows if out is None else out.unionByName(rows)
        if 2 * span > max(ranges):
            return out
        # A range can begin or end on a day without events.
        ends = level.select("day").unionByName(level.select(F.date_add("day", span).alias("day"))).distinct()
        both = _joined(ends, level, 0).join(_joined(ends, level, span).withColumnRenamed("sketch", "earlier"), "day")
        level = save_and_reread(both.select("day", _union(F.col("sketch"), F.col("earlier")).alias("sketch")), f"users-of-{2 * span}-days")
        span *= 2


def _joined(asked: DataFrame, level: DataFrame, back: int) -> DataFrame:
    """The sketch of ``level`` that ends ``back`` days before each day; null if there is none."""
    return asked.join(level.select(F.date_add("day", back).alias("day"), "sketch"), "day", "left")


def _union(a, b):
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.hll_union(a, b))
