"""Stored files: raw bytes, text, and lines as a text reader sees them.

Two entry points exist for each reader:

* functions over a *files table* (``path``, ``content`` binary, one row per file), for
  file sets already landed in a table;
* functions over a *filesystem URI*, which use Spark's own file sources
  (``binaryFile`` and ``text``) so reads are split and parallel.

Text rules: names whose last path segment starts with '_' or '.' are skipped, '.gz'
content is decompressed, bytes are decoded as UTF-8 with each maximal invalid subpart
replaced by U+FFFD, and lines end at LF, CR or CRLF with no empty line after a final
terminator.
"""

from __future__ import annotations

import gzip
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_BREAK = r"\r\n|\r|\n"


def _last_segment(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_hidden(path: Column) -> Column:
    """True for marker files: the last path segment starts with '_' or '.'."""
    return _last_segment(path).rlike(r"^[_.]")


@F.pandas_udf(T.BooleanType())
def is_damaged_gzip(content: pd.Series) -> pd.Series:
    """True for bytes that do not decompress to their end."""
    def one(b):
        try:
            gzip.decompress(bytes(b))
        except (OSError, EOFError, zlib.error):
            return True
        return False

    return content.map(one).astype(bool)


def landed_rating_files(files: DataFrame) -> DataFrame:
    """The visible files that hold ratings, with their ``layout``, told from the name without ``.gz``."""
    name = F.regexp_replace(_last_segment(F.col("path")), r"\.gz\z", "")
    layout = F.when(name.endswith(".csv"), "comma").when(name.endswith(".data"), "tab").when(name.startswith("packed-") & name.endswith(".txt"), "packed")
    return files.where(~is_hidden(F.col("path"))).withColumn("layout", layout).where("layout is not null")


@F.pandas_udf(T.BinaryType())
def gunzip(content: pd.Series) -> pd.Series:
    """Decompress gzip members (a small per-file helper; the bytes stay in the task)."""
    def one(b):
        if b is None:
            return None
        try:
            return gzip.decompress(bytes(b))
        except (OSError, EOFError, zlib.error):
            return bytes(b)

    return content.map(one)


def decoded_text(content: Column) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def file_text(files: DataFrame) -> DataFrame:
    """Visible files with their text after decompression: path, length, text.

    Only ``.gz`` files pass through the Python helper.
    """
    visible = files.where(~is_hidden(F.col("path"))).select("path", F.octet_length("content").cast("long").alias("length"), "content")
    packed = F.col("path").endswith(".gz")
    opened = visible.where(packed).withColumn("content", gunzip("content"))
    both = visible.where(~packed).unionByName(opened)
    return both.select("path", "length", decoded_text(F.col("content")).alias("text"))


def _split_lines(text: Column) -> Column:
    """Lines of a text; a final terminator adds no empty line and '' has no lines."""
    parts = F.split(text, LINE_BREAK, -1)
    trimmed = F.when(text.rlike(r"[\r\n]\z"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(trimmed)


def lines_of_files(files: DataFrame) -> DataFrame:
    """One row per line of each visible stored file: source, line_no (1-based), line."""
    text = file_text(files)
    return text.select(F.col("path").alias("source"), F.posexplode(_split_lines(F.col("text"))).alias("pos", "line")).select(
        "source", (F.col("pos") + 1).cast("long").alias("line_no"), "line"
    )


def line_counts_of_files(files: DataFrame) -> DataFrame:
    """Per visible file: stored_bytes, lines and empty_lines, without exploding lines."""
    text = file_text(files)
    lines = _split_lines(F.col("text"))
    return text.select(
        "path",
        F.col("length").alias("stored_bytes"),
        F.size(lines).cast("long").alias("lines"),
        F.size(F.filter(lines, lambda x: x == "")).cast("long").alias("empty_lines"),
    )


def files_under(files: DataFrame, uri: str) -> DataFrame:
    """Unaltered bytes of every file whose path begins with ``uri``, each path once."""
    chosen = files.where(F.col("path").startswith(uri)).dropDuplicates(["path"])
    return chosen.select("path", F.octet_length("content").cast("long").alias("length"), "content")


def files_as_text(files: DataFrame) -> DataFrame:
    """Every file, whatever its name, decoded without decompression: path, length, text."""
    return files.select("path", F.octet_length("content").cast("long").alias("length"), decoded_text(F.col("content")).alias("text"))


def read_files(spark: SparkSession, uri: str) -> DataFrame:
    """Files under a filesystem URI through Spark's binary file source: path, length, content.

    Spark's file listing always leaves out names starting with '_' or '.'.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(uri)
    return df.select("path", F.col("length").cast("long").alias("length"), "content")


def read_lines(spark: SparkSession, uri: str) -> DataFrame:
    """Lines of the text files under ``uri``: source, line_no, line.

    Spark's text source splits large files across tasks, so line numbers are rebuilt
    without a per-file window: rows are counted per (file, split), the counts of earlier
    splits of the same file give each split's offset (a table with one row per split),
    and the row's position inside its split comes from ``monotonically_increasing_id``.
    """
    raw = spark.read.text(uri).select(
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"),
        F.make_valid_utf8(F.col("value")).alias("line"),
    )
    raw = raw.withColumn("part", F.shiftright("rid", 33))
    splits = raw.groupBy("source", "block", "part").agg(F.min("rid").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    out = raw.join(splits.select("source", "block", "part", "first", "offset"), ["source", "block", "part"])
    return out.select("source", (F.col("offset") + F.col("rid") - F.col("first") + 1).alias("line_no"), "line")
