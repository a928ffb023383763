"""Streaming queries over a folder of input tables.

Each function streams one table of ``folder`` (``<folder>/<name>.parquet``) through a
job of :mod:`tally.streaming.jobs` until all available input is processed, with its
checkpoint and outputs in fresh folders under the session's shared working folder,
and returns the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.session import fresh_path
