"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb

TABLES = ("tweets_raw", "lexicon_lines", "model_lines", "model_runs", "region_slots", "capture_files",
          "market_shares")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _split(row):
    exact = tuple(_norm(v) for v in row if not isinstance(v, float))
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def _close(a: tuple, b: tuple, tol: float) -> bool:
    for x, y in zip(a, b):
        if math.isinf(x) or math.isinf(y) or math.isnan(x) or math.isnan(y):
            if not (x == y or (math.isnan(x) and math.isnan(y))):
                return False
        elif not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
            return False
    return len(a) == len(b)


def assert_same_rows(got, expected, tol: float = 1e-9) -> None:
    """Compares row collections as multisets; doubles within ``tol``."""
    g, e = defaultdict(list), defaultdict(list)
    for row in got:
        k, v = _split(row)
        g[k].append(v)
    for row in expected:
        k, v = _split(row)
        e[k].append(v)
    a = Counter({k: len(v) for k, v in g.items()})
    b = Counter({k: len(v) for k, v in e.items()})
    if a != b:
        only_got = list((a - b).items())[:5]
        only_exp = list((b - a).items())[:5]
        raise AssertionError(f"rows differ: {sum((a - b).values())} only in result, e.g. {only_got}; "
                             f"{sum((b - a).values())} only in reference, e.g. {only_exp}")
    for key, values in g.items():
        left = sorted(values)
        right = sorted(e[key])
        for x, y in zip(left, right):
            assert _close(x, y, tol), f"doubles differ for {key}: {x} vs {y}"


def rows(df):
    return [tuple(r) for r in df.collect()]
