"""Similar users by MinHash banding, with exact verification of candidates.

Comparing every pair of users that share an item costs the sum over items of
(users of the item) squared, which grows without bound for popular items. Instead each
user's set of liked items is summarized by ``bands * rows`` MinHash values (one
aggregate over the likes, with one row per user). Users whose ``rows`` values agree
within some band become candidates: for a pair with Jaccard similarity J this happens
with probability 1 - (1 - J**rows)**bands (with 20 bands of 3 rows: 0.99 at J = 0.6,
0.42 at J = 0.3, 0.008 at J = 0.1). Candidates are then verified exactly - the two users'
item lists are intersected - so every reported similarity is exact and
only pairs below the threshold are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.skew import grid_join
from tally.session import shared_dir

DEFAULT_BANDS = 20
DEFAULT_ROWS = 3


def minhash_signatures(like_set: DataFrame, hashes: int) -> DataFrame:
    """Per user: the minimum hash of the liked items by each hash function, and the number of items."""
    least = [F.min(F.xxhash64("item_id", F.lit(k))).alias(f"h{k}") for k in range(hashes)]
    return like_set.groupBy("user_id").agg(*least, F.count(F.lit(1)).alias("n"))


def band_candidates(signatures: DataFrame, bands: int, rows: int, min_similarity: float) -> DataFrame:
    """Pairs user_a < user_b whose signatures agree on all rows of at least one band.

    Pairs whose numbers of items rule out ``min_similarity`` are left out.
    """
    slots = F.array(*[F.struct(F.lit(b).alias("band"), F.xxhash64(*[f"h{b * rows + r}" for r in range(rows)]).alias("bucket")) for b in range(bands)])
    # One row per (user, band); checkpointed because the hot-slot check and the join
    # both read it.
    keyed = signatures.select("user_id", "n", F.explode(slots).alias("slot")).checkpoint()
    a = keyed.withColumnsRenamed({"user_id": "user_a", "n": "na"})
    b = keyed.withColumnsRenamed({"user_id": "user_b", "n": "nb"})
    # A slot shared by very many users is spread over a grid of tasks.
    pairs = grid_join(a, b, "slot", "user_a", "user_b").where(F.col("user_a") < F.col("user_b"))
    sized = F.least("na", "nb") >= F.lit(min_similarity * (1 - 1e-9)) * F.greatest("na", "nb")
    return pairs.where(sized).select("user_a", "user_b").distinct()


def exact_jaccard(candidates: DataFrame, like_set: DataFrame) -> DataFrame:
    """Exact similarity of candidate pairs: shared items over the union of the two sets."""
    sets = like_set.groupBy("user_id").agg(F.collect_list("item_id").alias("items"))
    a, b = (sets.select(F.col("user_id").alias(f"user_{s}"), F.col("items").alias(f"items_{s}")) for s in "ab")
    met = candidates.join(a, "user_a").join(b, "user_b").withColumn("s", F.size(F.array_intersect("items_a", "items_b")))
    return met.select("user_a", "user_b", (F.col("s") / (F.size("items_a") + F.size("items_b") - F.col("s"))).alias("similarity"))


def similar_users(like_rows: DataFrame, min_similarity: float = 0.45, bands: int = DEFAULT_BANDS, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Pairs user_a < user_b with Jaccard similarity of liked-item sets at least ``min_similarity``."""
    shared_dir(like_rows.sparkSession)
    # Parsed once: the signature, bucket and verification steps all read this checkpoint. A user's
    # likes are in one task, so that each sends a single signature on.
    like_set = like_rows.select("user_id", "item_id").repartition("user_id").distinct().checkpoint()
    signatures = minhash_signatures(like_set, bands * rows)
    candidates = band_candidates(signatures, bands, rows, min_similarity)
    return exact_jaccard(candidates, like_set).where(F.col("similarity") >= F.lit(min_similarity))
