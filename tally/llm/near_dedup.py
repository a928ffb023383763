"""Near-duplicate documents by MinHash bands and odd sketches.

Two documents are linked when the Jaccard similarity of their word-shingle sets reaches
a threshold. Linked documents form groups, and each group keeps its smallest id.

1. *Sketches.* One pass over the texts hashes each document's shingles and writes a small
   row: the set's digest, MinHash bands, and an odd sketch. The sketch takes MinHash
   samples (the least hash in each of many equal hash ranges) and flips one bit of a
   bitmap for each. Samples that two documents share cancel out in the XOR of their
   bitmaps, so its population count measures how far the sets differ, and most exactly
   where they differ little.
2. *Copies.* Documents with equal sets become one class, however many there are; all
   later steps see one row for each class.
3. *Links to the first of each bucket.* Classes that agree in a band share a bucket. Each
   is compared with the bucket's first class only, so a bucket of n gives n - 1 pairs.
   Pairs whose sketches allow the threshold are confirmed on the full texts.
4. *The rest.* Where a bucket still holds classes of several groups, every member outside
   the first one's group is compared with all members of other groups, so that no link
   that could join two groups is missed. Sketches are compared as matrices, in cells of a
   bounded number of members, and again confirmed on the full texts.

With 40 bands of 6 hashes, a pair at similarity 0.8 shares a bucket with probability
0.999995, and the sketch test allows for five standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.shingles import WordHashes, shingle_set
from tally.operators.components import connected_components
from tally.session import save_and_reread

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 40
BAND_HASHES = 6
SAMPLE_BITS = 16  # 65,536 hash ranges, one MinHash sample from each
SKETCH_BITS = 4_096
# Members of a bucket that meet in one comparison cell.
CELL = 1_024
# Bits that tell which texts may be needed, in words of 64 that every task gets.
TEXT_BITS = 1 << 25
_DEVIATIONS = 5.0
_SEED = 20_240_229

_SKETCH_ROW = "uid long, digest long, n_shingles long, set_key binary, samples int, sketch binary, bands array<long>"


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document: its id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id among the documents that links lead to, itself
    included; ``kept`` is true for the document that carries this id. A null, empty or
    blank text has no shingles and is linked with nothing. A text shorter than a shingle
    counts as one shingle. Rows that repeat an id get a row each. A row without an id takes
    part in its group, has a null ``component_id`` if no member has an id, and is kept only
    if it has no shingles. An empty table gives an empty table; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = save_and_reread(_sketches(rows, shingle_words), "sketches")
    classes = save_and_reread(
        sketched.where("set_key is not null")
        .groupBy("set_key")
        # The text of one member stands for its class: that with the smallest id, missing ones last.
        .agg(F.min("uid").alias("node"), F.min(F.struct(F.col("id").isNull().alias("none"), "id", "digest")).alias("member"))
        .select("set_key", "node", "member.id", "member.digest"),
        "text-classes",
    )
    links = _links(rows, sketched, classes, shingle_words, threshold)
    groups = connected_components(links, "a", "b")
    labelled = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    of_class = labelled.join(least, "component").select("set_key", "component_id")
    out = sketched.select("id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    group = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("id").alias(id_col),
        "n_shingles",
        group.alias("component_id"),
        F.coalesce(F.col("id") == group, F.col("set_key").isNull()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The rows of ``docs`` without those whose group keeps another row.

    All columns stay, whatever their names. Each group keeps one row: one with its smallest id, or if no member has
    an id, any one. Texts without words are never duplicates and all stay. Rows that repeat an
    id are told apart by their texts.
    """
    # The text travels within the row only.
    text = F.col("row")[text_col].alias("text")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    # Ordered by id, with missing ids last.
    key = F.struct(F.col("id").isNull().alias("none"), "id", "digest")
    found = near_duplicates(rows.select(key.alias("key"), text), "key", "text", shingle_words, threshold)
    judged = found.where("n_shingles > 0").groupBy("key").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    # Only the few rows to drop or to reduce travel to the documents.
    marked = judged.where(~F.col("kept") | (F.col("copies") > 1)).select(F.col("key.id").alias("marked_id"), F.col("key.digest").alias("marked_digest"), "kept", "copies")
    joined = rows.join(marked, F.col("id").eqNullSafe(F.col("marked_id")) & (F.col("digest") == F.col("marked_digest")), "left")
    stays = joined.where(F.coalesce("kept", F.lit(True)))
    once = stays.where("copies is null").select("row.*")
    repeated = stays.where("copies is not null").withColumn("text", text).dropDuplicates(["id", "text"]).select("row.*")
    return once.unionByName(repeated)


def _sketches(rows: DataFrame, shingle_words: int) -> DataFrame:
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, minhash = WordHashes(), MinHasher()
        for batch in batches:
            out = []
            for uid, digest, text in zip(batch["uid"], batch["digest"], batch["text"], strict=True):
                found = shingle_set(text, shingle_words, hashes)
                if len(found):
                    key = xxhash.xxh3_128_digest(found.tobytes())
                    samples, sketch = odd_sketch(found)
                    out.append((uid, digest, len(found), key, samples, sketch, minhash.bands(found)))
                else:
                    out.append((uid, digest, 0, None, 0, None, None))
            made = pd.DataFrame(out, columns=["uid", "digest", "n_shingles", "set_key", "samples", "sketch", "bands"])
            made["id"] = batch["id"].array
            yield made

    numbered = rows.select("id", "text", F.monotonically_increasing_id().alias("uid"), F.xxhash64("text").alias("digest"))
    return numbered.mapInPandas(run, f"id {kind}, {_SKETCH_ROW}")


class MinHasher:
    """MinHash signatures folded into one hash per band."""

    def __init__(self, bands: int = BANDS, width: int = BAND_HASHES):
        rng = np.random.default_rng(_SEED)
        self.shape = (bands, width)
        self.xor = rng.integers(0, 2**32, bands * width, dtype=np.uint32)[:, None]
        self.mul = (rng.integers(0, 2**31, bands * width, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self.block = np.empty((bands * width, 256), np.uint32)

    def bands(self, found: np.ndarray) -> np.ndarray:
        small = (found >> np.uint64(16)).astype(np.uint32)
        least = np.full(len(self.xor), 2**32 - 1, np.uint32)
        for i in range(0, len(small), self.block.shape[1]):
            part = small[None, i : i + self.block.shape[1]]
            block = self.block[:, : part.shape[1]]
            np.bitwise_xor(part, self.xor, out=block)
            np.multiply(block, self.mul, out=block)
            np.minimum(least, block.min(axis=1), out=least)
        rows = least.reshape(self.shape)
        return np.array([xxhash.xxh3_64_intdigest(r.tobytes(), i) for i, r in enumerate(rows)], np.uint64).view(np.int64)


def odd_sketch(found: np.ndarray) -> tuple[int, bytes]:
    """Number of MinHash samples of a sorted hash set, and their parity bitmap."""
    ranges = found >> np.uint64(64 - SAMPLE_BITS)
    first = np.ones(len(found), bool)
    first[1:] = ranges[1:] != ranges[:-1]
    samples = found[first]
    odd = np.bincount((samples % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return len(samples), np.packbits(odd.astype(np.uint8)).tobytes()


def most_differing_bits(size_a, size_b, samples_a, samples_b, threshold: float):
    """The XOR population count that sets at the threshold stay under, all but surely.

    Sets of these sizes have a union of (a + b) / (1 + t) at similarity t. That gives the
    number of hash ranges in use, of samples shared, and so of samples that differ.
    """
    ranges, bits = float(1 << SAMPLE_BITS), float(SKETCH_BITS)
    union = (size_a + size_b) / (1.0 + threshold)
    used = ranges * -np.expm1(-union / ranges)
    differ = np.maximum(samples_a + samples_b - 2.0 * threshold * used, 0.0)
    crowded = 1.0 - used / union
    differ = differ + 2.0 * _DEVIATIONS * np.sqrt(used * threshold * (1.0 - threshold) * crowded) + 1.0
    expected = bits / 2.0 * -np.expm1(-2.0 * differ / bits)
    return expected + _DEVIATIONS * np.sqrt(np.minimum(2.0 * differ**2 / bits, bits / 4.0))


def _links(rows: DataFrame, sketched: DataFrame, classes: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Confirmed links (a, b) between classes, enough of them to join every group."""
    sketch = sketched.join(classes.select(F.col("node").alias("uid")), "uid", "left_semi").select(
        F.col("uid").alias("node"), F.col("n_shingles").cast("double").alias("size"), "samples", "sketch", "bands"
    )
    placed = sketch.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1")
    members = save_and_reread(placed.join(shared, "bucket"), "bucket-members")
    involved = members.select("node").distinct()
    sketch = save_and_reread(sketch.join(involved, "node", "left_semi"), "bucket-sketches")
    # Where several documents share the id, the digest tells their texts apart.
    chosen = save_and_reread(classes.join(involved, "node", "left_semi").select("node", F.col("id").alias("class_id"), F.col("digest").alias("class_digest")), "class-members")
    of_class = F.col("id").eqNullSafe(F.col("class_id")) & (F.xxhash64("text") == F.col("class_digest"))
    texts = save_and_reread(_maybe_chosen(rows, chosen).join(chosen, of_class).groupBy("node").agg(F.first("text").alias("text")), "class-texts")

    to_first = members.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()
    near = _confirmed(_allowed(to_first, sketch, threshold), texts, shingle_words, threshold).checkpoint()
    groups = connected_components(near, "a", "b")
    rest = _between_groups(members, groups, sketch, threshold)
    return near.unionByName(_confirmed(rest, texts, shingle_words, threshold))


def _maybe_chosen(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen`` and few others, told by a bit for each hash, so that most texts stay where they are."""
    bit = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(TEXT_BITS))
    word, place = F.floor(F.col("_bit") / 64), F.pmod(F.col("_bit"), F.lit(64)).cast("int")
    bits = chosen.select(bit("class_id", "class_digest").alias("_bit")).select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), place).alias("_mask"))
    words = F.broadcast(bits.groupBy("_word").agg(F.bit_or("_mask").alias("_mask")))
    placed = rows.withColumn("_bit", bit("id", F.xxhash64("text"))).withColumn("_word", word)
    return placed.join(words, "_word").where(F.getbit("_mask", place) == 1).select(*rows.columns)


def _allowed(pairs: DataFrame, sketch: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow the threshold."""

    @F.pandas_udf("boolean")
    def allows(size_a: pd.Series, size_b: pd.Series, n_a: pd.Series, n_b: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint64).reshape(-1, SKETCH_BITS // 64) for s in (a, b))
        differ = np.bitwise_count(x ^ y).sum(axis=1)
        sized = np.minimum(size_a, size_b) >= threshold * np.maximum(size_a, size_b) * (1 - 1e-9)
        return sized & (differ <= most_differing_bits(size_a, size_b, n_a, n_b, threshold))

    a, b = (sketch.select(*[F.col(c).alias(f"{c}_{s}") for c in ("node", "size", "samples", "sketch")]) for s in "ab")
    both = pairs.join(a, F.col("a") == F.col("node_a")).join(b, F.col("b") == F.col("node_b"))
    return both.where(allows("size_a", "size_b", "samples_a", "samples_b", "sketch_a", "sketch_b")).select("a", "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    percent = round(threshold * 100)

    @F.pandas_udf("boolean")
    def reaches(a: pd.Series, b: pd.Series) -> pd.Series:
        hashes, last, out = WordHashes(), (None, None), []
        for x, y in zip(a, b, strict=True):
            if last[0] != x:
                last = (x, shingle_set(x, shingle_words, hashes))
            other = shingle_set(y, shingle_words, hashes)
            shared = len(np.intersect1d(last[1], other, assume_unique=True))
            out.append(100 * shared >= percent * (len(last[1]) + len(other) - shared))
        return pd.Series(out, dtype=bool)

    left, right = (texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(right, "b").join(left, "a").where(reaches("text_a", "text_b")).select("a", "b")


def _between_groups(members: DataFrame, groups: DataFrame, sketch: DataFrame, threshold: float) -> DataFrame:
    """Pairs of one bucket but different groups whose sketches allow the threshold.

    A bucket's main group is that of its first member. Members outside it (the rest) meet
    all members; two of the main group never meet. Cells hold up to about CELL of the rest
    and CELL of all members.
    """
    group = groups.select("node", F.col("component").alias("grp"))
    held = members.join(group, "node", "left").withColumn("grp", F.coalesce("grp", "node"))
    main = held.where("node = first").select("bucket", F.col("grp").alias("main"))
    held = held.join(main, "bucket").withColumn("outside", (F.col("grp") != F.col("main")).cast("long"))
    mixed = held.groupBy("bucket").agg(F.sum("outside").alias("rest")).where("rest > 0")
    cells = lambda n: F.ceil(n / F.lit(CELL)).cast("int")
    held = (
        held.join(mixed, "bucket")
        .select("bucket", "node", "grp", "outside", cells(F.col("rest")).alias("across"), cells(F.col("members")).alias("down"))
        .join(sketch, "node")
    )
    at = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    every = F.transform(F.sequence(F.lit(0), F.col("across") - 1), lambda i: F.struct(i.alias("i"), at(F.col("down")).alias("j"), F.lit(False).alias("left")))
    rest = F.transform(F.sequence(F.lit(0), F.col("down") - 1), lambda j: F.struct(at(F.col("across")).alias("i"), j.alias("j"), F.lit(True).alias("left")))
    placed = held.withColumn("cell", F.explode(F.when(F.col("outside") == 1, F.concat(every, rest)).otherwise(every)))
    member = F.struct("cell.left", "node", "grp", (F.col("outside") == 0).alias("main"), "size", "samples", "sketch", "bands")
    gathered = placed.groupBy("bucket", "cell.i", "cell.j").agg(F.collect_list(member).alias("members"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_compare(b, m, threshold) for b, m in zip(batch["bucket"], batch["members"], strict=True)]
            yield pd.DataFrame(np.concatenate([np.empty((0, 2), np.int64), *found]), columns=["a", "b"])

    return gathered.select("bucket", "members").mapInPandas(run, "a long, b long").distinct()


def _compare(bucket: int, members, threshold: float) -> np.ndarray:
    """Pairs of a cell to confirm: different groups, sketches that allow it, and no earlier common band."""
    sides = []
    for side in (True, False):
        own = [m for m in members if m["left"] is side or m["left"] == side]
        if not own:
            return np.empty((0, 2), np.int64)
        columns = {k: np.array([m[k] for m in own]) for k in ("node", "grp", "main", "size", "samples")}
        columns["sketch"] = np.frombuffer(b"".join(m["sketch"] for m in own), np.uint64).reshape(len(own), -1)
        columns["bands"] = np.array([m["bands"] for m in own], np.int64)
        sides.append(columns)
    rest, every = sides
    out = [np.empty((0, 2), np.int64)]
    for k in range(len(rest["node"])):
        # Of two members outside the main group, only the larger asks about the smaller.
        at = np.flatnonzero((every["grp"] != rest["grp"][k]) & (every["main"] | (every["node"] < rest["node"][k])))
        small, large = np.minimum(every["size"][at], rest["size"][k]), np.maximum(every["size"][at], rest["size"][k])
        at = at[small >= threshold * large * (1 - 1e-9)]
        differ = np.bitwise_count(every["sketch"][at] ^ rest["sketch"][k]).sum(axis=1)
        most = most_differing_bits(every["size"][at], rest["size"][k], every["samples"][at], rest["samples"][k], threshold)
        at = at[differ <= most]
        same = every["bands"][at] == rest["bands"][k]
        # Every bucket that holds both would find the pair; the one of their first common band reports it.
        at = at[rest["bands"][k][same.argmax(axis=1)] == bucket] if len(at) else at
        out.append(np.stack([every["node"][at], np.full(len(at), rest["node"][k])], axis=1))
    return np.concatenate(out)
