"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("sm_area", "sm_series", "sm_observations", "home_values", "county_crosswalk",
          "pop_estimates", "area_picks")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else x) for x in r))


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as messages; empty when they agree."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        return [f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}"]
    if len(spark_df) != len(duck_df):
        problems.append(f"row counts differ: {len(spark_df)} vs {len(duck_df)}")
    cols = list(spark_df.columns)
    a, b = _rows(spark_df, cols), _rows(duck_df, cols)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    for x, y in bad[:5]:
        problems.append(f"row differs: {x} vs {y}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems
