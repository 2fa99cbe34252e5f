"""Order-insensitive comparison of query results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("specimens", "observations", "scoring_requests", "runs", "model_versions", "tree_nodes",
          "log_events", "log_targets")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        if abs(f) < 1e-12:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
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
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None) if len(pdf) else pdf
    return Counter(tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same(actual: Counter, expected: Counter, limit: int = 5) -> None:
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    raise AssertionError(
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected\n"
        f"missing: {missing}\nunexpected: {extra}"
    )


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return repr(v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_close(actual: Counter, expected: Counter) -> None:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    if actual == expected:
        return
    got = sorted(actual.elements(), key=_coarse)
    want = sorted(expected.elements(), key=_coarse)
    if len(got) == len(want) and all(_close(a, b) for a, b in zip(got, want)):
        return
    assert_same(actual, expected)
