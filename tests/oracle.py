"""Compare a Spark result with DuckDB over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**52 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same_rows(spark_df, con, sql: str, check_names: bool = True) -> int:
    s_names, s_rows = rows_of_spark(spark_df)
    d_names, d_rows = rows_of_duckdb(con, sql)
    if check_names:
        assert s_names == d_names, (s_names, d_names)
    s_count, d_count = Counter(s_rows), Counter(d_rows)
    if s_count != d_count:
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows;\n"
                             f"only in spark: {only_s}\nonly in duckdb: {only_d}")
    return len(s_rows)
