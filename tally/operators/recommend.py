"""Likes, co-like neighborhoods and neighbor-based recommendations.

Data model: a *like* is a rating line at or above a threshold (3.0, never NaN). Two
different users are *neighbors* when they like a common item. A user's recommendations
are the items their neighbors like and they do not, each counted once per neighbor like
line (the *support*).

Two plans, chosen by a size check on the like table (one row per liked (user, item)):

* **Bounded like table** (at most ``BROADCAST_MAX_ROWS`` rows): the table is broadcast
  and the left side is hash-partitioned by user. The self-join on the item, the distinct
  pairs, the expansion into neighbor likes, the sum per (user, item) and the anti join
  then all run inside the tasks of that one partitioning; no large shuffle happens, and
  each user's work is bounded by the size of the broadcast table. Where popular items make
  most users neighbors, support is taken from the other side: all likes of an item, less
  those of the few users who are no neighbors.
* **Larger tables**: users, or items, are dealt into blocks, and pairs are counted in Arrow
  tasks where two blocks meet (:mod:`tally.operators.blocks`). Likes are shuffled, pairs are not.
  Only ``neighbor_candidates`` joins the pairs with the neighbors' likes.

Either way the bag forms (one row per supporting like) are generated from counts at the
very end with ``explode(array_repeat(...))``, so joins and shuffles carry one row per
distinct key instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.blocks import block_count, partner_sums, shared_counts, sharing_pairs
from tally.operators.components import connected_components
from tally.operators.ordering import top_k_per_group
from tally.operators.skew import grid_join
from tally.session import save_and_reread, shared_dir

LIKE_THRESHOLD = 3.0
# Largest like table (rows of distinct liked (user, item)) that is broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def likes(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Rating rows at or above ``threshold`` (NaN never counts): line_id, user_id, item_id."""
    r = F.col("rating")
    keep = [c for c in ("line_id", "user_id", "item_id") if c in ratings.columns]
    return ratings.where(r.isNotNull() & (r >= F.lit(threshold)) & ~F.isnan(r)).select(*keep)


def likes_by_user(like_rows: DataFrame) -> DataFrame:
    """Each user's liked items, repeats kept, ascending: user_id, item_ids."""
    return like_rows.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Every user with any rating row."""
    return ratings.select("user_id").distinct()


# Aggregation keys held by one task of the user-partitioned plan; small hash maps stay
# in cache, so the plan uses more, smaller tasks as users and items grow.
KEYS_PER_TASK = 50_000


class LikeTable:
    """Like counts per (user, item), checkpointed once, with the facts that pick the plan.

    Every later step reads the checkpoint instead of re-parsing the raw lines, and one
    aggregate gives the row count (for the broadcast bound) and the approximate numbers
    of users and items (for the task count).
    """

    def __init__(self, like_rows: DataFrame, key: str = "user_id", other: str = "item_id"):
        shared_dir(like_rows.sparkSession)
        self.counts = (
            like_rows.groupBy(key, other).agg(F.count(F.lit(1)).alias("likes")).checkpoint()
        )
        facts = self.counts.agg(
            F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct(key).alias("k"),
            F.approx_count_distinct(other).alias("o"),
        ).first()
        self.rows, self.keys, self.others = facts["n"], facts["k"] or 0, facts["o"] or 0
        self.small = self.rows <= BROADCAST_MAX_ROWS

    @property
    def pairs(self) -> DataFrame:
        return self.counts.drop("likes")

    def tasks(self) -> int:
        """Tasks for the key-partitioned plan: a task of ``k`` keys holds about
        ``k * max(keys, others)`` aggregation keys."""
        spark = self.counts.sparkSession
        wanted = -(-self.keys * max(self.keys, self.others) // KEYS_PER_TASK)
        floor = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        return int(max(wanted, floor))


def _of_users(rows: DataFrame, users: DataFrame | None) -> DataFrame:
    """The rows of ``users``, or all without them."""
    return rows if users is None else rows.join(users.select("user_id").distinct(), "user_id", "left_semi")


def _both_directions(df: DataFrame, a: str, b: str, value: str) -> DataFrame:
    """Each (a, b, value) row also as (b, a, value), by a generator (no shuffle)."""
    flipped = F.array(
        F.struct(F.col(a).alias(a), F.col(b).alias(b), F.col(value).alias(value)),
        F.struct(F.col(b).alias(a), F.col(a).alias(b), F.col(value).alias(value)),
    )
    return df.select(F.explode(flipped).alias("_p")).select("_p.*")


def _left_blocks(left: DataFrame, users: DataFrame | None, blocks: int) -> int:
    """Blocks of the users whose neighbors are wanted: few users are not spread over many."""
    return blocks if users is None else block_count(left.agg(F.approx_count_distinct("user_id")).first()[0])


def _pairs(table: LikeTable, users: DataFrame | None) -> DataFrame:
    """Ordered neighbor pairs with their shared-item counts.

    For a small like table the right side is broadcast and the output stays partitioned by user.
    """
    left = _of_users(table.pairs, users)
    if table.small:
        right = table.pairs.withColumnRenamed("user_id", "neighbor_id")
        # A fixed task count is not merged away by adaptive execution.
        met = left.repartition(table.tasks(), "user_id").join(F.broadcast(right), "item_id").where("user_id != neighbor_id")
        return met.groupBy("user_id", "neighbor_id").agg(F.count(F.lit(1)).alias("shared"))
    blocks = block_count(table.keys)
    return shared_counts(left, table.pairs, "item_id", "user_id", _left_blocks(left, users, blocks), blocks).toDF("user_id", "neighbor_id", "shared")


def co_like_neighbors(like_rows: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Ordered pairs of different users sharing a liked item, each pair once."""
    return _neighbors(LikeTable(like_rows), users)


def _neighbors(table: LikeTable, users: DataFrame | None) -> DataFrame:
    """Ordered neighbor pairs, without what they share."""
    if table.small:
        return _pairs(table, users).select("user_id", "neighbor_id")
    left, blocks = _of_users(table.pairs, users), block_count(table.keys)
    return sharing_pairs(left, table.pairs, "item_id", "user_id", _left_blocks(left, users, blocks), blocks).toDF("user_id", "neighbor_id")


def neighbor_overlap(like_rows: DataFrame) -> DataFrame:
    """Ordered neighbor pairs with the number of distinct items both like: user_id, neighbor_id, shared."""
    return _pairs(LikeTable(like_rows), None)


def _expanded(table: LikeTable, users: DataFrame | None) -> DataFrame:
    """Neighbor pairs joined to the neighbor's like counts: user_id, neighbor_id, item_id, likes."""
    pairs = _neighbors(table, users)
    right = table.counts.withColumnRenamed("user_id", "neighbor_id")
    if table.small:
        # The pairs (one row per neighbor pair) are re-shuffled by user so the pair
        # aggregate and the expansion run as separate stages, each with one hash map
        # per task instead of two.
        pairs = pairs.repartition(table.tasks(), "user_id")
        return pairs.join(F.broadcast(right), "neighbor_id")
    return grid_join(pairs, right, "neighbor_id", "user_id", "item_id")


def neighbor_candidates(like_rows: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Bag of (user_id, neighbor_id, item_id): each neighbor like line, own likes kept."""
    expanded = _expanded(LikeTable(like_rows), users)
    return expanded.select(
        "user_id", "neighbor_id", "item_id", F.explode(F.array_repeat(F.lit(0), F.col("likes").cast("int"))).alias("_k")
    ).drop("_k")


def _support_by_complement(table: LikeTable, users: DataFrame | None) -> DataFrame:
    """Neighbors' like lines per (user, item), own likes included, for a small like table.

    Each user meets the users of every item they like. If those are up to half of all users,
    their likes are added up. Otherwise the likes of all users are taken, and those of the
    strangers (users never met) and of the user are subtracted. So no user expands the likes of
    more than half of all users.
    """
    liking = table.counts.groupBy("item_id").agg(F.collect_list("user_id").alias("likers"))
    own = table.pairs if users is None else table.pairs.join(users.select("user_id").distinct(), "user_id", "left_semi")
    met = own.repartition(table.tasks(), "user_id").join(F.broadcast(liking), "item_id").groupBy("user_id").agg(F.array_distinct(F.flatten(F.collect_list("likers"))).alias("met"))
    # The table is small, and so is the list of its users. One text is planned faster than many numbers.
    ids = ",".join(str(r[0]) for r in table.counts.select("user_id").distinct().collect())
    everyone = F.split(F.lit(ids), ",").try_cast("array<long>")
    signed = lambda ids, sign: F.transform(ids, lambda v: F.struct(F.lit(False).alias("all_users"), v.alias("neighbor_id"), F.lit(sign).alias("sign")))
    myself = F.array("user_id")
    whole = F.array(F.struct(F.lit(True).alias("all_users"), F.lit(0).cast("long").alias("neighbor_id"), F.lit(1).alias("sign")))
    few = 2 * F.size("met") <= F.size(everyone)
    terms = F.when(few, signed(F.array_except("met", myself), 1)).otherwise(F.concat(whole, signed(F.concat(F.array_except(everyone, F.col("met")), myself), -1)))
    totals = table.counts.groupBy("item_id").agg(F.sum("likes").alias("likes")).select(F.lit(True).alias("all_users"), F.lit(0).cast("long").alias("neighbor_id"), "item_id", "likes")
    each = table.counts.select(F.lit(False).alias("all_users"), F.col("user_id").alias("neighbor_id"), "item_id", "likes")
    expanded = met.select("user_id", F.explode(terms).alias("t")).select("user_id", "t.*").join(F.broadcast(each.unionByName(totals)), ["all_users", "neighbor_id"])
    return expanded.groupBy("user_id", "item_id").agg(F.sum(F.col("sign") * F.col("likes")).alias("support")).where("support > 0")


def neighbor_support(table: LikeTable, users: DataFrame | None = None) -> DataFrame:
    """Per (user, item), whether the user likes it or not: support, the neighbors' like lines of the item."""
    return _support_by_complement(table, users) if table.small else _support_by_block(table, users, own=True)


def _support_by_block(table: LikeTable, users: DataFrame | None, own: bool = False, best: int | None = None) -> DataFrame:
    """Neighbors' like lines per (user, item), for a large like table."""
    left, blocks = _of_users(table.pairs, users), block_count(table.keys)
    found = partner_sums(left, table.counts, "item_id", "user_id", "likes", _left_blocks(left, users, blocks), blocks, block_count(table.others // 4), own, best)
    return found.toDF("user_id", "item_id", "support")


def support_changes(old: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """How support (see :func:`neighbor_support`) changes with some likes: user_id, item_id, change.

    ``old`` and ``new`` are the distinct likes before and after, and ``changes`` the likes that
    were added (``sign`` 1) or withdrawn (-1). Only users with changes, their neighbors and the
    likes of both are looked at: a user's new neighbor adds all their likes, a lost one takes them
    away, and a neighbor's own change counts for all who were neighbors before.
    """
    active = changes.select("user_id").distinct()

    def around(likes: DataFrame) -> DataFrame:
        mine = likes.join(active, "user_id", "left_semi")
        met = mine.join(likes.withColumnRenamed("user_id", "neighbor_id"), "item_id").where("user_id != neighbor_id")
        return met.select("user_id", "neighbor_id").distinct()

    before = save_and_reread(around(old), "neighbors-before")
    both = before.withColumn("sign", F.lit(-1)).unionByName(around(new).withColumn("sign", F.lit(1)))
    turned = save_and_reread(both.groupBy("user_id", "neighbor_id").agg(F.sum("sign").alias("sign")).where("sign != 0"), "neighbor-changes")
    # Neighbors without changes of their own see the same from the other side.
    mirrored = turned.join(active.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id", "left_anti")
    turned = turned.unionByName(mirrored.select(F.col("neighbor_id").alias("user_id"), F.col("user_id").alias("neighbor_id"), "sign"))
    gained = turned.join(new.withColumnRenamed("user_id", "neighbor_id"), "neighbor_id").select("user_id", "item_id", "sign")
    told = before.join(changes, "user_id").select(F.col("neighbor_id").alias("user_id"), "item_id", "sign")
    return gained.unionByName(told).groupBy("user_id", "item_id").agg(F.sum("sign").alias("change")).where("change != 0")


def recommendation_support(like_rows: DataFrame, users: DataFrame | None = None, best: int | None = None) -> DataFrame:
    """Per (user, item not liked by the user): support, the neighbors' like lines of the item.

    With ``best``, items that are not among a user's so many best-supported ones may be left out.
    """
    table = LikeTable(like_rows)
    if not table.small:
        return _support_by_block(table, users, best=best)
    summed = neighbor_support(table, users)
    # Own likes are removed after the sum. Written as an anti join, Catalyst would move
    # it below the aggregate (its keys are the grouping keys) and probe every expanded
    # row instead of every (user, item).
    own = F.broadcast(table.pairs.withColumn("_own", F.lit(True)))
    return summed.join(own, ["user_id", "item_id"], "left").where(F.col("_own").isNull()).drop("_own")


def repeated(support: DataFrame) -> DataFrame:
    """Bag of (user_id, item_id) from support: one row per supporting neighbor like line."""
    copies = F.explode(F.array_repeat(F.lit(0), F.col("support").cast("int")))
    return support.select("user_id", "item_id", copies.alias("_k")).drop("_k")


def recommend(like_rows: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Bag of (user_id, item_id): one row per supporting neighbor like line."""
    return repeated(recommendation_support(like_rows, users))


def top_recommendations(like_rows: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` best-supported items: user_id, item_id, support, rank."""
    support = recommendation_support(like_rows, best=k)
    return top_k_per_group(support, ["user_id"], k, [F.desc("support"), F.asc("item_id")])


def item_co_likes(like_rows: DataFrame) -> DataFrame:
    """Pairs of items a < b with the number of distinct users liking both: item_a, item_b, users."""
    return _item_pairs(LikeTable(like_rows, key="item_id", other="user_id"))


def _item_pairs(table: LikeTable) -> DataFrame:
    if not table.small:
        blocks = block_count(table.keys)
        return shared_counts(table.pairs, table.pairs, "user_id", "item_id", blocks, blocks, half=True).toDF("item_a", "item_b", "users")
    left = table.pairs.withColumnRenamed("item_id", "item_a")
    right = table.pairs.withColumnRenamed("item_id", "item_b")
    joined = left.repartition(table.tasks(), "item_a").join(F.broadcast(right), "user_id")
    return joined.where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("users"))


def similar_items(like_rows: DataFrame, k: int = 10) -> DataFrame:
    """For each liked item, the ``k`` items most often co-liked: item_id, similar_id, co, rank."""
    table = LikeTable(like_rows, key="item_id", other="user_id")
    if table.small:
        both = _both_directions(_item_pairs(table), "item_a", "item_b", "users")
    else:
        blocks = block_count(table.keys)
        both = shared_counts(table.pairs, table.pairs, "user_id", "item_id", blocks, blocks, best=k)
    return top_k_per_group(both.toDF("item_id", "similar_id", "co"), ["item_id"], k, [F.desc("co"), F.asc("similar_id")])


def like_graph_components(like_rows: DataFrame) -> DataFrame:
    """Connected components of users linked by shared liked items: user_id, component, size.

    Two users who like one item are linked. Every user is linked to the smallest user of
    each item they like, which gives the same components as linking all pairs, with one
    link per (user, item).
    """
    pairs = like_rows.select("user_id", "item_id").distinct()
    first = pairs.groupBy("item_id").agg(F.min("user_id").alias("first_user"))
    links = pairs.join(first, "item_id").select("user_id", "first_user")
    found = connected_components(links, "user_id", "first_user").withColumnRenamed("node", "user_id")
    labels = pairs.select("user_id").distinct().join(found, "user_id", "left")
    labels = labels.select("user_id", F.coalesce("component", "user_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("user_id", "component", "size")


def neighbor_hops(like_rows: DataFrame, start_user: int | None = None) -> DataFrame:
    """Fewest co-like links from a start user (default: the smallest user with a like).

    Breadth-first search over the user-item bipartite graph: each round moves from the
    frontier users to their not yet reached items and on to not yet reached users. The
    reached sets are checkpointed each round.
    """
    spark = like_rows.sparkSession
    shared_dir(spark)
    edges = like_rows.select("user_id", "item_id").distinct().checkpoint()
    if start_user is None:
        row = edges.agg(F.min("user_id").alias("u")).first()
        if row is None or row["u"] is None:
            return spark.createDataFrame([], "user_id long, hops long")
        start_user = row["u"]
    reached = edges.select("user_id").where(F.col("user_id") == F.lit(start_user)).distinct()
    reached = reached.withColumn("hops", F.lit(0).cast("long")).checkpoint()
    frontier = reached.select("user_id")
    seen_items = spark.createDataFrame([], "item_id long")
    hops = 0
    while True:
        items = edges.join(frontier, "user_id", "left_semi").select("item_id").distinct()
        items = items.join(seen_items, "item_id", "left_anti").checkpoint()
        hops += 1
        users = (
            edges.join(items, "item_id", "left_semi")
            .select("user_id")
            .distinct()
            .join(reached, "user_id", "left_anti")
            .checkpoint()
        )
        if users.limit(1).count() == 0:
            break
        reached = reached.unionByName(users.withColumn("hops", F.lit(hops).cast("long"))).checkpoint()
        seen_items = seen_items.unionByName(items).checkpoint()
        frontier = users
    return reached

