"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("well_landing", "completion_designs", "well_readings")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` over views of the data folder's tables (NULL stays None)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, dt.datetime):
        ts = v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return int(ts.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            if math.isnan(v):
                out.append((1, "nan"))
            else:
                out.append((2, f"{v:.6g}"))
        else:
            out.append((3, str(v)))
    return out


def _same(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rtol, abs_tol=1e-9)
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], rtol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    if len(spark_rows) != len(duck_rows):
        return [f"row count {len(spark_rows)} != {len(duck_rows)}"]
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    problems = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y, rtol) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
