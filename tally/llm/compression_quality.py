"""Text quality by compression.

Two Zstandard dictionaries are built, one from text labelled good and one from text
labelled bad. A text is compressed with each. The one that resembles it more leaves fewer
bytes, and the difference, over the sum of both sizes, becomes a probability by a logistic
curve fitted to labelled texts that no dictionary has seen. Texts are compressed in short
pieces, so that the dictionaries count as much at the end of a long text as at its start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.samples import bounded_sample

# Labelled texts of each kind that a dictionary is built from.
SAMPLE = 2_500
# Labelled texts that the curve is fitted to.
CALIBRATION = 6_000
DICTIONARY_BYTES = 112_640
PIECE_BYTES = 256
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries for good and bad text (empty without labels of that kind), and the curve."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> CompressionModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    Half of the labels serve the dictionaries and half the curve. Null labels and labels of
    missing documents teach nothing. With labels of one kind only, or none, every text gets
    their share of good ones, smoothed by one label of each kind.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(F.lit(2), id_col).alias("draw"))
    half = F.col("draw") % 2 == 0
    every = bounded_sample(known.where(~half).withColumn("all", F.lit(1)), "all", F.col("draw"), CALIBRATION)
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Both samples have a fixed largest size, whatever the number of labels.
    taught = own.join(F.broadcast(bounded_sample(known.where(half), "label", F.col("draw"), SAMPLE)), "id")
    texts = taught.select("label", "text").distinct().orderBy("text").collect()
    bad, good = (_dictionary([r["text"].encode() for r in texts if r["label"] == k]) for k in (0, 1))

    raw = CompressionModel(good, bad, 0.0, 0.0)
    held = own.join(F.broadcast(every.select("id", "label")), "id").select("label", _difference(raw)("text").alias("x"))
    pairs = np.array([(r["x"], r["label"]) for r in held.collect()], np.float64).reshape(-1, 2)
    return CompressionModel(good, bad, *fit_curve(pairs[:, 0], pairs[:, 1]))


def score_quality(docs: DataFrame, model: CompressionModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.

    Null and empty texts get the curve's value for no difference. A column named
    ``score_col`` is replaced, rows may repeat, and an empty table stays empty.
    """
    log_odds = _difference(model)(F.coalesce(text_col, F.lit(""))) * F.lit(model.slope) + F.lit(model.intercept)
    return docs.withColumn(score_col, 1 / (1 + F.exp(-log_odds)))


def _dictionary(passages: list[bytes]) -> bytes:
    pieces = [p[i : i + PIECE_BYTES] for p in passages for i in range(0, len(p), PIECE_BYTES)]
    total = sum(map(len, pieces))
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, max(total // 8, 1_024)), pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to find repeated segments in
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _difference(model: CompressionModel):
    """A column function: (size with bad - size with good) / both sizes."""

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(model.good), _compressor(model.bad)
        for batch in batches:
            yield batch.map(lambda text: _compare(text.encode("utf-8", "replace"), good, bad)).astype("float64")

    return difference


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data)


def _compare(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
    with_good, with_bad = (sum(len(c.compress(p)) for p in pieces) for c in (good, bad))
    return (with_bad - with_good) / max(with_bad + with_good, 1)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve, by Newton's method with a slight pull to 0."""
    share = (y.sum() + 1) / (len(y) + 2)
    slope, intercept = 0.0, math.log(share / (1 - share))
    if len(np.unique(y)) < 2:
        return slope, intercept
    scale = x.std() or 1.0
    design = np.stack([x / scale, np.ones(len(x))], axis=1)
    weights = np.array([0.0, intercept])
    pull = np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        curve = design.T @ (design * (p * (1 - p))[:, None]) + pull
        step = np.linalg.solve(curve, design.T @ (y - p) - pull @ weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0] / scale), float(weights[1])
