"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("user_behavior", "access_log", "marketing_events", "ad_click_log", "login_log", "csv_lines")


def duck(base: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each table of ``base`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows of ``df`` as sorted, normalised tuples (nulls, NaN and numpy scalars made comparable)."""
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def same_rows(spark_df, expected: pd.DataFrame) -> tuple[bool, str]:
    """True when the Spark DataFrame holds exactly the expected rows (as a multiset)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    if list(expected.columns) != cols:
        return False, f"columns differ: {cols} vs {list(expected.columns)}"
    a, b = rows(got, cols), rows(expected, cols)
    if a == b:
        return True, f"{len(a)} rows"
    set_a, set_b = set(a), set(b)
    missing = [r for r in b if r not in set_a][:3]
    extra = [r for r in a if r not in set_b][:3]
    return False, f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}"
