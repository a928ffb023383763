"""Bounded samples of labelled rows for fitting a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, label: str, draw: Column, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all where there are fewer.

    ``draw`` is a 64-bit hash of the row; rows with the lowest values are taken, so a rerun
    takes the same ones. The number of labels is that of the classes to tell apart.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, count in sorted(counts.items()):
        chance = F.when(F.col(label) == value, F.lit(min(1.0, most / count))).otherwise(chance)
    return rows.where(F.pmod(draw, F.lit(1 << 30)) < chance * F.lit(1 << 30))
