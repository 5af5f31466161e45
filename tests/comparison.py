"""Compare a Spark result with the DuckDB SQL stating the expected result.

Results are compared as multisets of rows: row order never matters, doubles
are compared with a relative tolerance, arrays element by element, and
times in local time, as Spark returns them.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

TABLES = ("od_main", "rac", "landed_lines", "deliveries")


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = f"{data_dir}/{t}.parquet"
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(r) for r in cur.fetchall()]
    finally:
        con.close()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime) and v.tzinfo:
        return v.astimezone().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple], digits: int = 12) -> bool:
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in ref_rows)
    return a == b


def compare(df: DataFrame, sql: str, data_dir: str) -> tuple[bool, str]:
    """True when ``df`` and the expected-result SQL return the same columns and rows."""
    cols, ref = duckdb_result(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: {df.columns} vs {cols}"
    if not same_rows(got, ref):
        extra = Counter(got) - Counter(ref)
        missing = Counter(ref) - Counter(got)
        return False, (f"rows differ: {len(got)} vs {len(ref)}; "
                       f"only in spark {list(extra)[:3]}; only in sql {list(missing)[:3]}")
    return True, f"{len(got)} rows"
