"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixed corpus. Its target over its present bytes gives
a mean repetition rate, and each document is repeated a Poisson number of times with that
mean: 0 leaves it out, 2 makes two copies. The number comes from a hash of the document's
id and a seed, put through the inverse of the distribution, so that a rerun gives the same
corpus. Finally all copies are dealt anew in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Means above this are drawn as a sum of several Poisson numbers with smaller means.
MEAN_PER_DRAW = 8.0
# At this mean, the chance of more events than this is below 1e-16.
_MOST_EVENTS = 44
_PREFIX = "_mix_"


def tempered_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", power: float = 0.5) -> DataFrame:
    """A weight for each source, its bytes to a power: source, weight.

    A power of 1 keeps present shares, 0 makes all equal; between, large sources shrink.
    """
    size = F.sum(_size(text_col)).cast("double")
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Mean repetitions for the documents of each source: source, rate.

    The mixed corpus has ``epochs`` times the bytes of ``docs``, shared out by weight among
    the sources present. A source with no weight, a null or a negative one gets rate 0.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(_size(text_col)).cast("double").alias("bytes"))
    given = weights.groupBy(F.col("source").alias("_source")).agg(F.greatest(F.sum("weight"), F.lit(0.0)).cast("double").alias("weight"))
    held = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").fillna(0.0, ["weight"]).drop("_source")
    sums = held.agg(F.sum("bytes").alias("b"), F.sum("weight").alias("w")).first()
    scale = epochs * sums["b"] / sums["w"] if sums["w"] else 0.0
    return held.select("source", (F.col("weight") * F.lit(scale) / F.col("bytes")).alias("rate"))


def cumulative_poisson(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events, for a mean above 0 and up to MEAN_PER_DRAW."""
    terms = F.array(*[F.exp(F.lit(float(k)) * F.ln(mean) - mean - F.lit(math.lgamma(k + 1))) for k in range(_MOST_EVENTS)])
    return F.transform(
        F.sequence(F.lit(1), F.lit(_MOST_EVENTS)), lambda k: F.aggregate(F.slice(terms, F.lit(1), k), F.lit(0.0), lambda a, b: a + b)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``copy``, from 1, in random order.

    ``weights`` has source and weight; see :func:`repetition_rates`. A null source is a
    source of its own. A null text counts as an empty one. Rows that repeat both id and text
    are repeated equally often. An empty table stays empty. A column of ``docs`` named
    ``copy`` is replaced.
    """
    own = [c for c in docs.columns if c != "copy"]
    rate, draws, cumulative, key, order = (f"{_PREFIX}{c}" for c in ("rate", "draws", "cumulative", "key", "order"))
    rates = repetition_rates(docs, weights, epochs, source_col, text_col).where("rate > 0")
    n = F.ceil(F.col("rate") / F.lit(MEAN_PER_DRAW)).cast("int")
    plans = rates.select(F.col("source").alias(rate), n.alias(draws), cumulative_poisson(F.col("rate") / n).alias(cumulative))

    def events(draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64(F.col(key), draw), 11) / F.lit(float(1 << 53))
        return F.size(F.filter(F.col(cumulative), lambda c: uniform >= c))

    keyed = docs.select(*own, F.xxhash64(F.lit(seed), id_col, text_col).alias(key))
    drawn = keyed.join(plans, F.col(source_col).eqNullSafe(F.col(rate)))
    count = F.aggregate(F.transform(F.sequence(F.lit(0), F.col(draws) - 1), events), F.lit(0), lambda a, b: a + b)
    copies = drawn.select(*own, key, F.explode(F.sequence(F.lit(0), count)).alias("copy")).where("copy > 0")
    dealt = copies.withColumn(order, F.xxhash64(F.lit(seed), key, "copy"))
    return dealt.repartition(order).sortWithinPartitions(order).select(*own, "copy")


def _size(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
