"""Compare a Spark job's rows with DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy" and hasattr(v, "dtype") and v.ndim == 0:
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except Exception:
            return v
    return v


def rows_of(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm(x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y, tol) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def compare(spark_df, sql: str, data_dir: str, digits: int = 4, tol: float = 1e-6) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows.

    Rows are sorted on values with doubles rounded to ``digits`` and then paired;
    paired doubles must agree within a relative ``tol``.
    """
    left = spark_df.toPandas()
    right = duckdb_frame(sql, data_dir)
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    full_a, full_b = rows_of(left, 12), rows_of(right, 12)
    if len(full_a) != len(full_b):
        return False, f"{len(full_a)} vs {len(full_b)} rows"
    key = lambda r: tuple((x is None, str(_norm(x, digits))) for x in r)
    a, b = sorted(full_a, key=key), sorted(full_b, key=key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, tol)]
    if not bad:
        return True, f"{len(a)} rows equal"
    return False, f"{len(bad)} of {len(a)} rows differ, e.g. spark {bad[0][0]} sql {bad[0][1]}"
