"""Sharding by sampled splitters.

Records go to a fixed number of shards of nearly equal bytes, and records with an equal
key stay together unless their key alone outweighs what one shard can balance.

1. Draw a sample in which a record's chance grows with its size, and take quantiles of the
   sampled keys as splitters. Between two splitters lies about the same number of bytes.
2. Sum the exact bytes and rows of every range. A range that is overfull, because one key
   holds a large part of the data, is subdivided by a hash of the record's id.
3. Give the ranges, heaviest first, to the shard that has the fewest bytes so far. Only
   the range sums come to the driver, and their number is fixed by ``ranges``.
4. Number the records of each shard without gaps: each range counts its own rows, and
   starts where the ranges before it in the shard end.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


RANGES = 1_024
# Expected sampled records for each range.
SAMPLES_PER_RANGE = 64
# A range heavier than this part of a shard is spread over several shards.
LARGEST_RANGE = 0.5
_GROUP = 32
_PREFIX = "_shard_"


def record_size(text: str | Column) -> Column:
    """UTF-8 bytes of the text, none if it is null, plus one for the record's end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", ranges: int = RANGES) -> DataFrame:
    """``docs`` with three more columns: size, shard (0 to ``shards`` - 1), slot.

    ``size`` is :func:`record_size`; ``slot`` numbers a shard's records from 0 without
    gaps. Equal texts share a key, and so does a null text with an empty one. Rows may
    repeat ids or lack them; each row gets a slot of its own. An empty table stays empty.
    Columns of ``docs`` named like a new one are replaced.
    """
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    key, salt = f"{_PREFIX}key", f"{_PREFIX}salt"
    keyed = docs.select(
        *own,
        record_size(text_col).alias("size"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias(key),
        F.xxhash64(F.lit(7), F.col(id_col)).alias(salt),
    )
    light = keyed.select("size", key, salt)
    total = light.agg(F.sum("size")).first()[0]
    if not total:
        return keyed.select(*own, "size", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    splitters = _splitters(light, total, ranges, key, salt)

    cell, part = f"{_PREFIX}range", f"{_PREFIX}part"
    ranged = light.select("size", salt, _range_of(F.col(key), splitters).alias(cell))
    heavy = math.ceil(total / ranges) * 2
    sums = ranged.groupBy(cell).agg(F.sum("size").alias("bytes")).where(F.col("bytes") > heavy)
    parts = {r[cell]: math.ceil(r["bytes"] * ranges / total) for r in sums.collect()}
    place = lambda cell_of: [cell_of.alias(cell), _part_of(cell_of, F.col(salt), parts).alias(part)]

    counted = light.select("size", *place(_range_of(F.col(key), splitters))).groupBy(cell, part)
    found = counted.agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).collect()
    placed = _assign([(r[cell], r[part], r["bytes"], r["rows"]) for r in found], shards, total)
    starts = docs.sparkSession.createDataFrame(placed, f"{cell} int, {part} int, shard int, {_PREFIX}start long")

    order = Window.partitionBy(cell, part).orderBy(key, salt)
    at = keyed.select(*own, "size", key, salt, *place(_range_of(F.col(key), splitters)))
    # One row for each range part, so its size is bounded by the number of ranges.
    numbered = at.withColumn(f"{_PREFIX}row", F.row_number().over(order)).join(F.broadcast(starts), [cell, part])
    slot = F.col(f"{_PREFIX}start") + F.col(f"{_PREFIX}row") - 1
    return numbered.select(*own, "size", "shard", slot.cast("long").alias("slot"))


def _splitters(light: DataFrame, total: int, ranges: int, key: str, salt: str) -> list[int]:
    """Ascending distinct keys; each one ends a range."""
    chance = F.col("size") * F.lit(float(SAMPLES_PER_RANGE * ranges)) / F.lit(float(total))
    draw = F.pmod(F.xxhash64(key, salt), F.lit(1 << 30)) / F.lit(float(1 << 30))
    quantiles = [i / ranges for i in range(1, ranges)]
    found = light.where(draw < chance).agg(F.percentile_approx(key, quantiles, 20 * ranges)).first()[0] or []
    # A key that fills a range is cut off from the keys below it, too.
    repeated = {x for x, y in zip(found, found[1:], strict=False) if x == y}
    return sorted({*found, *(x - 1 for x in repeated if x > -(2**63))})


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters below the key: found among every 32nd first, then between two of those."""
    if not splitters:
        return F.lit(0)
    every = F.lit(splitters)
    coarse = F.size(F.filter(F.lit(splitters[_GROUP - 1 :: _GROUP]), lambda s: s < key)) if len(splitters) >= _GROUP else F.lit(0)
    near = F.slice(every, coarse * _GROUP + 1, F.lit(_GROUP))
    return (coarse * _GROUP + F.size(F.filter(near, lambda s: s < key))).cast("int")


def _part_of(cell: Column, salt: Column, parts: dict[int, int]) -> Column:
    """Which part of an overfull range a record belongs to; 0 in all others."""
    if not parts:
        return F.lit(0)
    lookup = F.create_map(*[F.lit(x) for pair in sorted(parts.items()) for x in pair])
    return F.pmod(salt, F.coalesce(F.element_at(lookup, cell), F.lit(1))).cast("int")


def _assign(cells: list[tuple[int, int, int, int]], shards: int, total: int) -> list[tuple[int, int, int, int]]:
    """Shard and first slot of each (range, part), from their bytes and rows."""
    whole: dict[int, list] = {}
    for cell in cells:
        whole.setdefault(cell[0], []).append(cell)
    limit = LARGEST_RANGE * total / shards
    units = []
    for members in whole.values():
        together = sum(c[2] for c in members) <= limit
        units += [members] if together else [[c] for c in members]
    units.sort(key=lambda u: (-sum(c[2] for c in u), min(u)))
    filled = [(0, s) for s in range(shards)]
    shard_of = {}
    for unit in units:
        size, s = heapq.heappop(filled)
        heapq.heappush(filled, (size + sum(c[2] for c in unit), s))
        shard_of |= {c[:2]: s for c in unit}
    rows, out = [0] * shards, []
    for cell, part, _, count in sorted(cells):
        s = shard_of[cell, part]
        out.append((cell, part, s, rows[s]))
        rows[s] += count
    return out
