"""Ordering helpers that stay distributed.

A window with ORDER BY and no PARTITION BY runs in one task over the whole input. To
number rows in a global order we instead range-partition and sort (Spark samples the
key to pick balanced bounds), number rows inside each partition with
``monotonically_increasing_id`` (which counts up in row order within a partition), and
add the row counts of all earlier partitions. The partitioned rows are written once, as a
checkpoint: planned twice, for the counts and for the rows, Spark could cut the ranges
differently each time. The offsets table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import shared_dir

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in the given total order, without a single-task window.

    ``order`` must be a total order over the rows (ties make numbering arbitrary).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    shared_dir(df.sparkSession)
    tagged = ranged.sortWithinPartitions(*cols).withColumn("_rid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_rid"), 33)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = tagged.join(F.broadcast(offsets), "_part", "left")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)).drop("_rid", "_part", "_local", "_offset")


def top_k(df: DataFrame, k: int, order: list[Column | str], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total order, numbered 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps its own
    best ``k`` rows and only those reach the final merge, so the work is one pass.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    best = df.orderBy(*cols).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*cols)).cast("long"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column | str], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered 1..k without gaps.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so even a group holding a large share of rows sends at most ``k`` rows per
    map task.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*group).orderBy(*cols)
    return df.withColumn(rank_name, F.row_number().over(w).cast("long")).where(F.col(rank_name) <= k)
