"""Session construction and the shared working folder.

Jobs that write intermediate tables or outputs need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and never replaced. Only when it is unset (a local session, a test) do we make
one ourselves.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tally", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume: UTC, AQE on, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder: the session's checkpoint folder.

    A local session that names none gets a fresh local folder, registered as the
    checkpoint folder so that later calls agree. On a cluster a missing setting is an
    error: a folder on one machine is not visible to the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not is_single_machine(sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tally-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def is_single_machine(master: str) -> bool:
    """True for masters that run everything in one process (``local``, ``local[8]``)."""
    return master == "local" or master.startswith("local[")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def save_and_reread(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the table read back.

    Cuts the lineage at a point that survives lost executors, and lets several later
    steps read only the columns they need without computing ``df`` again. The table is
    removed when the program ends, or with :func:`temporary_tables` before that.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    remove_at_end(spark, path)
    if _inside:
        _inside[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)


# Tables written within each open temporary_tables(), the innermost last.
_inside: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the tables that :func:`save_and_reread` writes inside once the block ends.

    For steps whose result has been written elsewhere by then. Yields the list of their paths.
    """
    own: list[str] = []
    _inside.append(own)
    try:
        yield own
    finally:
        _inside.pop()
        for path in own:
            files, target = _file_system(spark, path)
            files.delete(target, True)


def remove_at_end(spark: SparkSession, path: str) -> None:
    """Remove a table of this program, if it is still there, when the program ends."""
    files, target = _file_system(spark, path)
    files.deleteOnExit(target)


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target
