"""Writers: key-TAB-value text folders and tables, published atomically.

A job writes into a staging folder beside its target and renames it into place only
after Spark has committed every task. A target that already exists is an error and is
left untouched; a run stopped part-way leaves only a staging folder that no reader
looks at, so a rerun produces one complete output.

Filesystem calls go through Hadoop's ``FileSystem`` API on the JVM so any URI scheme
the cluster supports works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.files import read_lines


class OutputExistsError(FileExistsError):
    """The output folder of a job already exists."""


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def _publish(spark: SparkSession, staging: str, target: str) -> None:
    fs, src = _fs_and_path(spark, staging)
    _, dst = _fs_and_path(spark, target)
    if fs.exists(dst):
        fs.delete(src, True)
        raise OutputExistsError(target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {target}")


def key_value_lines(df: DataFrame, key: str | Column, value: str | Column | None) -> Column:
    """'key TAB value' as text; a null value gives the key alone."""
    k = (F.col(key) if isinstance(key, str) else key).cast("string")
    if value is None:
        return k
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.when(v.isNull(), k).otherwise(F.concat(k, F.lit("\t"), v))


def write_text_lines(
    df: DataFrame, line: Column, path: str, order: list[str] | None = None, single_file: bool = False
) -> None:
    """Write one text line per row into a new folder, in ``order`` when given.

    Ordered output is range-partitioned and sorted, so part files hold consecutive key
    ranges in file-name order. ``single_file`` merges the sorted partitions, in order,
    into one part file (the final write then runs in one task).
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise OutputExistsError(path)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    out = df.select(line.alias("value"), *([c for c in order] if order else []))
    if order:
        out = out.orderBy(*order)
    out = out.select("value")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(staging)
    _publish(spark, staging, path)


def write_key_values(
    df: DataFrame,
    path: str,
    key: str,
    value: str | Column | None,
    order: list[str] | None = None,
    single_file: bool = False,
) -> None:
    """Write 'key TAB value' lines, ordered by ``order`` (default: the key)."""
    write_text_lines(df, key_value_lines(df, key, value), path, order if order is not None else [key], single_file)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table into a new folder; an existing folder is an error."""
    spark = df.sparkSession
    if path_exists(spark, path):
        raise OutputExistsError(path)
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    _publish(spark, staging, path)


def write_table_once(df: DataFrame, path: str) -> bool:
    """Write a Parquet table unless a complete one is already published at ``path``.

    Returns True when this call wrote the table. A rerun after a finished run changes
    nothing; a rerun after a stopped run (which left only a staging folder) writes it.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    write_table(df, path)
    return True


VERSION_PREFIX = "version="


def _versions(spark: SparkSession, table: str, prefix: str = VERSION_PREFIX) -> list[tuple[int, str]]:
    fs, hpath = _fs_and_path(spark, table)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            found.append((int(name[len(prefix):]), name))
    return sorted(found)


def read_latest_version(spark: SparkSession, table: str, prefix: str = VERSION_PREFIX) -> DataFrame | None:
    """The newest published version of a versioned table, or None when it has none."""
    versions = _versions(spark, table, prefix)
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/{versions[-1][1]}")


def latest_version(spark: SparkSession, table: str, prefix: str = VERSION_PREFIX) -> int | None:
    """The number of the newest published version, or None when there is none."""
    versions = _versions(spark, table, prefix)
    return versions[-1][0] if versions else None


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written text folder in written order: line_no (1-based), line.

    Part files are taken in name order and lines in file order: each file's lines start
    after those of all earlier files, from a table with one row per file.
    """
    lines = read_lines(spark, path)
    before = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    starts = files.select("source", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return lines.join(starts, "source").select((F.col("start") + F.col("line_no")).alias("line_no"), "line")
