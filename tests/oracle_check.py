"""Compare a Spark result with a DuckDB reference query over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["team_log", "player_log", "quotes", "home_flags", "teams", "matchups"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def compare(spark_df, expected: pd.DataFrame, tol: float = 1e-9, key: list[str] | None = None) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame, as readable lines (empty = equal)."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = _rows(expected, cols)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if key:
        idx = [cols.index(k) for k in key]
        gk = {tuple(r[i] for i in idx): r for r in got}
        wk = {tuple(r[i] for i in idx): r for r in want}
        for k in sorted(set(gk) | set(wk), key=repr)[:2000]:
            a, b = gk.get(k), wk.get(k)
            if a is None or b is None:
                problems.append(f"key {k}: spark={a} ref={b}")
            elif not all(_close(x, y, tol) for x, y in zip(a, b)):
                problems.append(f"key {k}: spark={a} ref={b}")
            if len(problems) > 10:
                break
        return problems
    got.sort(key=_key)
    want.sort(key=_key)
    for a, b in zip(got, want):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"spark={a} ref={b}")
            if len(problems) > 10:
                break
    return problems
