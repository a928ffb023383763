"""Every query with a DuckDB statement returns exactly the statement's rows.

Runs on the smallest scale and on the odd-rows tables (nulls, repeated rows, repeated
keys, malformed lines).
"""

import os

import pytest

from tally.plans import duckdb_sql, queries
from tally.streaming import queries as stream_queries
from tests.compare import diff

ALIASES = {"recommend": "recommend_bag"}


def query_function(name):
    attr = ALIASES.get(name, name)
    return getattr(queries, attr, None) or getattr(stream_queries, attr)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql.EXPECTED))
def test_query_matches_sql(spark, data_root, scratch, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    result = query_function(name)(spark, folder)
    problem = diff(result, folder, duckdb_sql.EXPECTED[name], scratch)
    assert problem is None, problem
