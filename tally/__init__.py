"""tally: batch and streaming jobs over text, station readings and movie ratings, on Spark.

The library is a set of DataFrame-in, DataFrame-out functions built from Spark's own
expressions. Parsers turn raw text lines into typed tables, operators count, rank, join
and carry state over those tables, and plans wire them into path-to-path jobs with
text and table outputs. Streaming variants keep the same results up to date as input
arrives.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# Functions run inside Python workers (pandas UDFs, mapInPandas) are shipped by value,
# so executors need no installed copy of this package.
import sys as _sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
