"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import duckdb
import pandas as pd

TABLES = ("video_catalog", "search_pages", "detail_pages", "bronze_items", "bronze_files", "bronze_line_files")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None  # pandas turns null integers into NaN, so NaN and null compare equal
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").isoformat() if v.tzinfo else v.tz_localize("UTC").isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat"):
        import datetime as dt
        if isinstance(v, dt.datetime) and v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return pd.Timestamp(v).tz_convert("UTC").isoformat()
    return v


def rows_of(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, duck_df):
    """Returns a list of problems (empty when equal)."""
    cols = list(spark_df.columns)
    problems = []
    if list(duck_df.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(duck_df.columns)}")
        return problems
    a, b = rows_of(spark_df, cols), rows_of(duck_df, cols)
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    diff_a = [r for r in a if r not in set(b)] if len(a) < 20000 else []
    if a != b:
        problems.append(f"values differ; first spark-only rows: {diff_a[:3]}")
    return problems
