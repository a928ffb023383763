"""Item-to-user indexes over interaction lines (users kept as exact text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def users_by_item(interactions: DataFrame) -> DataFrame:
    """Every item's users, one entry per line, sorted by UTF-8 bytes: item_id, user_ids."""
    return interactions.groupBy("item_id").agg(F.sort_array(F.collect_list("user_id")).alias("user_ids"))


def item_user_counts(interactions: DataFrame) -> DataFrame:
    """Per item: lines and distinct users."""
    per_pair = interactions.groupBy("item_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("item_id").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("users"))


def latest_interaction(timed: DataFrame) -> DataFrame:
    """Per (user, item), stars and time of the latest line (ties to the larger line_id)."""
    latest = timed.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "line_id", "stars")).alias("v"))
    return latest.select("user_id", "item_id", F.col("v.stars").alias("stars"), F.col("v.rated_at").alias("rated_at"))
