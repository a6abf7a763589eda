"""Compare a Spark DataFrame with the rows a DuckDB query gives over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("indicators", "areas", "responses", "map_responses", "observations", "panel", "rates")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if type(v) is datetime.date:
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return f"{float(x):.6e}"
        if isinstance(x, tuple):
            return "(" + ",".join(k(y) for y in x) + ")"
        return str(x)
    return tuple((x is None, k(x)) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(cols)].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-7, abs_: float = 1e-9,
                     key: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: tuple(str(r[i]) for i in idx))
        e.sort(key=lambda r: tuple(str(r[i]) for i in idx))
    else:
        g.sort(key=_sort_key)
        e.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
