"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets.

The Spark result is written to Parquet and compared inside DuckDB with EXCEPT ALL in
both directions, so large results never pass through Python. Doubles are rounded to
nine decimals on both sides; list columns are compared element-wise.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import duckdb

TABLES = [
    "movies", "rating_lines", "packed_lines", "interaction_lines", "rating_log",
    "reading_lines", "text_lines", "raw_files", "documents",
]


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal_select(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    parts = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            parts.append(f"CASE WHEN isnan({q}) THEN 'NaN' ELSE CAST(round({q}, 9) AS VARCHAR) END AS {q}")
        elif typ.startswith("TIMESTAMP"):
            parts.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
        else:
            parts.append(q)
    return f"SELECT {', '.join(parts)} FROM {relation}"


def diff(spark_df, folder: str, sql: str, scratch: str | None = None, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset, else a short report."""
    scratch = scratch or tempfile.mkdtemp(prefix="tally-cmp-")
    out = os.path.join(scratch, f"result-{uuid.uuid4().hex}")
    spark_df.write.parquet(out)
    con = connect(folder)
    con.execute(f"CREATE TABLE want AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    want_cols = [r[0] for r in con.execute("DESCRIBE want").fetchall()]
    got_cols = list(spark_df.columns)
    if got_cols != want_cols:
        return f"columns differ: spark {got_cols} vs sql {want_cols}"
    if not any(f.endswith(".parquet") for f in os.listdir(out)):
        n = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
        return None if n == 0 else f"spark returned no rows, sql {n}"
    g, w = _normal_select(con, "got"), _normal_select(con, "want")
    extra = con.execute(f"SELECT * FROM (({g}) EXCEPT ALL ({w})) LIMIT {limit}").fetchall()
    missing = con.execute(f"SELECT * FROM (({w}) EXCEPT ALL ({g})) LIMIT {limit}").fetchall()
    if not extra and not missing:
        return None
    ng = con.execute("SELECT count(*) FROM got").fetchall()[0][0]
    nw = con.execute("SELECT count(*) FROM want").fetchall()[0][0]
    return f"rows spark={ng} sql={nw}; extra={extra}; missing={missing}"
