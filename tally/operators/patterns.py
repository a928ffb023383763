"""Sets of items that many users like together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import save_and_reread


def frequent_liked_sets(like_rows: DataFrame, one_in: int = 5) -> DataFrame:
    """Every set of items that at least one in ``one_in`` users with a like likes together: items (ascending), users.

    Spark's parallel pattern growth splits the search by item: each task gets the prefixes of
    its items and grows sets in conditional trees. A frequent set has frequent items only, so all
    others go before the users' lists are made. Repeated likes count once.
    """
    pairs = save_and_reread(like_rows.select("user_id", "item_id").distinct(), "liked-pairs")
    least = -(-pairs.select("user_id").distinct().count() // one_in)
    frequent = pairs.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    lists = pairs.join(frequent, "item_id", "left_semi").groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    lists = save_and_reread(lists.select("items"), "liked-lists")
    count = lists.count()
    if not count:
        return like_rows.sparkSession.createDataFrame([], "items array<long>, users long")
    # Half a user below the limit, so that rounding moves none across it.
    found = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.5) / count).fit(lists).freqItemsets
    return found.select(F.sort_array("items").alias("items"), F.col("freq").alias("users"))
