"""Compare a Spark result with a DuckDB reference as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("touchpoints", "ad_spend", "journey_lines", "campaign_catalog")


def duck_result(tables_dir: str, sql: str) -> pd.DataFrame:
    """Reference rows as Python objects (NULL stays None, NaN stays NaN)."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def spark_result(df) -> pd.DataFrame:
    """Spark rows as Python objects (NULL stays None, NaN stays NaN)."""
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns, dtype=object)


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return "NaN"
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_missing_as_none(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _missing_as_none(x, digits):
    if x is None or x is pd.NaT:
        return None
    if not isinstance(x, list | tuple | np.ndarray | float | np.floating) and pd.isna(x):
        return None
    return _norm(x, digits)


def _same(a: tuple, b: tuple, digits: int) -> bool:
    """Equal, or apart by one unit of the last digit, which the order of a sum may cause."""
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5 * 10**-digits) for x, y in zip(a, b))


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, digits: int = 6) -> None:
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(duck_df.columns), (columns, list(duck_df.columns))
    a, b = rows(spark_df, columns, digits), rows(duck_df, columns, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} reference {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if not _same(x, y, digits)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
