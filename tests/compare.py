"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

CLAIM_TABLES = ("claims_history", "claims_current", "claims_incoming", "risk_scores")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CLAIM_TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # compare to ``digits + 4`` significant digits, and treat values this close to 0 as 0
        return 0.0 if abs(v) < 10.0 ** -(digits + 3) else float(f"{v:.{digits + 4}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "as_tuple"):  # decimals
        return round(float(v), digits)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), "" if x is None else x) for x in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    got = normalise(spark_rows(spark_df), digits)
    want = normalise(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from the reference SQL"
    for a, b in zip(got, want):
        assert a == b, f"Spark {a} != reference {b}"
