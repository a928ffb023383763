"""Connected components of a graph given as an edge table.

Alternates two steps until every node points straight at the smallest one of its component. The *large star* step links every
larger neighbor of a node to the smallest node around it; the *small star* step links a
node and its smaller neighbors to the smallest of them. Both keep the components as they
are, and together they halve path lengths, so a chain of n links needs about log2(n)
rounds rather than n. No round is spent on finding that nothing changes any more.

Minima are aggregated per task before the shuffle, and the joins that hand them back are
plain equi-joins, which adaptive execution can split when one node has very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node that has an edge to another node, with the smallest node it can reach: node, component.

    Edges are undirected; repeats, self-loops and edges with a null end are allowed and
    change nothing. Nodes without an edge to another node are not returned.
    """
    shared_dir(edges.sparkSession)
    ends = edges.where(F.col(a) != F.col(b))
    links = ends.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    while not _all_stars(links):
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Links (u > v) with every node's larger neighbors moved to its smallest neighbor or itself."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where(F.col("v") > F.col("u")).join(least, "u")
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links (u > v) with every node and its smaller neighbors moved to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    smaller = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether each node (u) has one link only, to a node (v) that points at no other."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up"))))
    nodes = links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("least") == 0))).agg(F.count(F.lit(1))).first()[0] == 0
