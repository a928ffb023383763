"""Influence of users and items in the graph of likes, by random walks with restart.

A walker jumps to any node with a small probability and otherwise follows a like, drawn by
weight. A node's score is its share of steps in the long run.

The scores solve a linear equation. Likes lead both ways, so all its eigenvalues are real, and
Chebyshev's method applies: each round combines the next step of the walk with the scores
before. That takes about a quarter of the rounds of the plain walk for the same accuracy. Likes
only join users with items, so scores of users depend on those of items alone, and the other way
round: rounds take turns, and each brings one of the two kinds up to date.

The likes are kept twice, dealt by user and by item, so they are not shuffled again. A round joins
them with the scores of one kind and sums per node of the other. The sums are partial before the
shuffle, and more so the more likes a task holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import save_and_reread

JUMP = 0.15
# Largest change of a score in the last two rounds, as a part of the score.
TOLERANCE = 1e-5
# Liked (user, item) pairs of a task.
PAIRS_PER_TASK = 8_000_000


def like_graph_influence(like_rows: DataFrame, jump: float = JUMP, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each user with a like and each liked item: kind (user or item), id, score.

    Scores sum to 1. An edge weighs as much as the user has likes for the item.
    """
    spark = like_rows.sparkSession
    counts = save_and_reread(like_rows.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")), "like-edges")
    pairs, total = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    if not pairs:
        return spark.createDataFrame([], "kind string, id long, score double")
    tasks = max(spark.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))
    kinds = ("user_id", "item_id")
    edges = {kind: counts.repartition(tasks, kind).persist() for kind in kinds}
    degrees = {kind: save_and_reread(edges[kind].groupBy(kind).agg(F.sum("n").alias("degree")), "like-degrees") for kind in kinds}
    start = jump / sum(degrees[kind].count() for kind in kinds)
    # The walk starts where it would end if every like were as good as any other.
    first = start + (1 - jump) * F.col("degree") / (2 * total)
    scores = {kind: degrees[kind].withColumn("score", first) for kind in kinds}
    sums, off = {}, {}
    radius, weight = (1 - jump) ** 2, 1.0
    source, target = kinds
    while len(off) < 2 or max(off.values()) > tolerance:
        given = edges[source].join(scores[source].select(source, (F.col("score") / F.col("degree")).alias("share")), source)
        walked = given.groupBy(target).agg((F.lit(start) + (1 - jump) * F.sum(F.col("n") * F.col("share"))).alias("walked"))
        moved = scores[target].withColumnRenamed("score", "before").join(walked, target)
        moved = save_and_reread(moved.withColumn("score", F.col("before") + F.lit(weight) * (F.col("walked") - F.col("before"))), "like-scores")
        # How far each score was from the walk's next step, which is 0 for the solution.
        off[target], sums[target] = moved.agg(F.max(F.abs(F.col("walked") - F.col("before")) / F.col("before")), F.sum("score")).first()
        scores[target] = moved.select(target, "degree", "score")
        weight = 1 / (1 - radius / 2) if weight == 1.0 else 1 / (1 - radius * weight / 4)
        source, target = target, source
    for kept in edges.values():
        kept.unpersist()
    share = (F.col("score") / F.lit(sum(sums.values()))).alias("score")
    users, items = (scores[kind].select(F.lit(name).alias("kind"), F.col(kind).alias("id"), share) for kind, name in zip(kinds, ("user", "item"), strict=True))
    return users.unionByName(items)
