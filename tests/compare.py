"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["raw_readings", "sensor_messages", "market_prices", "route_distances", "alert_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    import os
    for t in TABLES:
        if not os.path.exists(f"{data_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (3, f"{v:.6g}")
    if isinstance(v, (int, Decimal)):
        return (3, f"{float(v):.9g}") if not isinstance(v, Decimal) else (3, f"{v.normalize():f}")
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None):
    cols = columns or spark_df.columns
    got = normalise(spark_df.select(*cols).collect())
    ref = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    want = normalise(ref)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got != want:
        diff = [(a, b) for a, b in zip(got, want) if a != b][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
    # Sorting used 6 significant digits; check doubles more tightly row by row.
    raw_got = sorted(spark_df.select(*cols).collect(), key=lambda r: tuple(_norm(v) for v in r))
    raw_want = sorted(ref, key=lambda r: tuple(_norm(v) for v in r))
    for a, b in zip(raw_got, raw_want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and not (math.isnan(x) and math.isnan(y)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
