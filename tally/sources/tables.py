"""Named Parquet tables in one folder.

Each input is stored as ``<folder>/<name>.parquet``. Reads go through Spark's Parquet
source, so later projections are pruned into the scan.

A Parquet file splits only at row-group boundaries, so a small file with one row group
is read by one task, and every row-wise step fused into that scan stage (parsing,
tokenizing, partial aggregation) would run on one core. When a scan has fewer tasks
than the session's parallelism, :func:`widen_narrow_scan` spreads its rows round-robin
over that many tasks first. Large inputs already have at least that many splits and
are returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def widen_narrow_scan(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Spread a scan with fewer than ``tasks`` partitions (default: parallelism) round-robin.

    Each column is passed through a condition on the partition id, which is always true
    but not deterministic; Catalyst therefore keeps later filters above the exchange
    instead of moving them back into the single scan task.
    """
    try:
        target = tasks or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return df
    if current >= target:
        return df
    spread = df.repartition(target)
    placed = F.spark_partition_id() >= 0
    return spread.select(*[F.when(placed, F.col(c)).alias(c) for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str, widen: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder``; narrow scans are widened (see module notes)."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return widen_narrow_scan(df) if widen else df
