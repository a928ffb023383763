"""Removing runs of lines that earlier documents already have, by winnowing.

Boilerplate and quoted passages repeat across documents that differ otherwise. A run of
lines counts as repeated when it has a minimum number of words and the same lines stand
earlier, in a document with a smaller id or further up in the same one.

1. *Winnow.* Each line is hashed. A window is the shortest run of lines that has the minimum
   number of words, from a given line on or up to a given line, and its fingerprint is the
   least line hash in it. Equal runs have equal windows, and so equal fingerprints: every
   repeat is found.
2. *Join positions.* Only windows whose fingerprint stands at several places can repeat.
   Their contents are compared, and each is joined to the first place of its content.
3. *Extend.* A repeat longer than a window is a row of overlapping windows, each matched.
   One begins at its first line and one ends at its last, so that together they reach as far
   to both sides as the lines agree.
4. *Delete* the lines of these runs, except at their first place.

Fingerprints and contents are counted per task before any shuffle, and a window is joined to
one other place only, so that a passage in a third of all documents costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.session import save_and_reread

MIN_WORDS = 50


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the repeated runs in ``text_col``, and with ``removed_runs`` and ``removed_lines``.

    ``removed_runs`` lists first and last line of each run, from 0. Lines end at line feeds
    and are equal if their words are, A-Z in either case. Null and empty texts stay as they
    are; a text may become empty. Rows that repeat both id and text count as one document
    and are treated alike; a null id comes before all others. An empty table stays empty,
    and columns of ``docs`` named like a new one are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("removed_runs", "removed_lines")]
    found = repeated_runs(docs, id_col, text_col, min_words).withColumnsRenamed({"id": "run_id", "digest": "run_digest"})
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    joined = rows.join(found, F.col("run_id").eqNullSafe(F.col("id")) & (F.col("run_digest") == F.col("digest")), "left")
    # The text travels within the row only.
    text = F.col("row")[text_col]
    held = F.filter(F.split(text, "\n"), lambda _, i: ~F.exists("runs", lambda r: (r["first"] <= i) & (i <= r["last"])))
    lines = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    text = F.when(F.col("runs").isNull(), text).otherwise(F.array_join(held, "\n"))
    return joined.select(
        *[(text if c == text_col else F.col("row")[c]).alias(c) for c in own],
        F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")).alias("removed_runs"),
        F.coalesce(lines, F.lit(0)).alias("removed_lines"),
    )


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The runs to delete, for each document that has any: id, digest of its text, runs."""
    kind = docs.schema[id_col].dataType.simpleString()

    def winnow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (i, digest, *window)
                for i, digest, text in zip(batch["id"].array, batch["digest"], batch["text"], strict=True)
                for window in text_windows(text, min_words)
            ]
            made = pd.DataFrame(rows, columns=["id", "digest", "first", "last", "at", "fingerprint", "content"])
            yield made.astype({"id": batch["id"].dtype}) if len(made) else made

    texts = docs.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    schema = f"id {kind}, digest long, first int, last int, at int, fingerprint long, content long"
    windows = save_and_reread(texts.mapInPandas(winnow, schema), "line-windows")

    place = F.struct("id", "digest", "at")
    places = windows.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    found = windows.join(places.select("fingerprint"), "fingerprint", "left_semi").select("id", "digest", "first", "last", "content")
    start = F.struct("id", "digest", "first", "last")
    earliest = found.groupBy("content").agg(F.min(start).alias("e"), F.max(start).alias("z")).where("e != z").select("content", "e")
    matched = found.join(earliest, "content")
    # Within one document, a repeat starts after the first place has ended.
    other = ~(F.col("id").eqNullSafe(F.col("e.id")) & (F.col("digest") == F.col("e.digest")))
    later = matched.where(other | (F.col("first") > F.col("e.last"))).select("id", "digest", "first", "last").distinct()

    in_order = Window.partitionBy("id", "digest").orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("first") > F.coalesce(reached, F.lit(-2)) + 1).cast("int")
    numbered = later.withColumn("begins", begins).withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("id", "digest", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("id", "digest").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def text_windows(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Each window's first and last line, its fingerprint's line and value, and its content's hash."""
    lines = [line.lower().split() for line in text.encode("utf-8", "replace").split(b"\n")]
    hashes = np.array([xxhash.xxh3_64_intdigest(b" ".join(words)) for words in lines], np.uint64).view(np.int64)
    counts = np.array([len(words) for words in lines])
    ends = counts.cumsum()
    starts = ends - counts
    filled = np.flatnonzero(counts)
    onward = np.searchsorted(ends, starts[filled] + min_words)
    back = np.searchsorted(starts, ends[filled] - min_words, "right") - 1
    spans = {x for x in zip(filled.tolist(), onward.tolist(), strict=True) if x[1] < len(lines)}
    spans.update(x for x in zip(back.tolist(), filled.tolist(), strict=True) if x[0] >= 0)
    for first, last in spans:
        inside = hashes[first : last + 1]
        at = first + int(inside.argmin())
        yield first, last, at, int(hashes[at]), int(np.uint64(xxhash.xxh3_64_intdigest(inside.tobytes())).view(np.int64))
