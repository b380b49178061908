"""Compare a Spark result with the result of reference SQL run by DuckDB."""

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        # DuckDB dates reach pandas as midnight timestamps.
        return datetime.datetime.combine(v, datetime.time()).isoformat()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    return str(a) == str(b)


def assert_same(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame) -> None:
    assert list(spark_pdf.columns) == list(sql_pdf.columns)
    got, want = rows(spark_pdf), rows(sql_pdf)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), f"{g} != {w}"
