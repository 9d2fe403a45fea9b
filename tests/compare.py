"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("telco_customers", "customer_sessions", "score_requests", "campaign_results", "churn_trees")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if math.isinf(v):
            return (1, str(v))
        return (2, round(v, places))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if hasattr(v, "as_tuple"):
        return (2, round(float(v), places))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x, places) for x in v))
    return (5, str(v))


def assert_same_rows(spark_df, folder: str, sql: str, places: int = 6) -> int:
    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    a = sorted(got, key=lambda r: tuple(_norm(v, places) for v in r))
    b = sorted(expected, key=lambda r: tuple(_norm(v, places) for v in r))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            assert _close(u, w), (x, y)
    return len(got)


def _close(u, w) -> bool:
    if u is None or w is None:
        return u is None and w is None
    if isinstance(u, (list, tuple)) or isinstance(w, (list, tuple)):
        return len(u) == len(w) and all(_close(a, b) for a, b in zip(u, w))
    if isinstance(u, bool) or isinstance(w, bool):
        return bool(u) == bool(w)
    if isinstance(u, (int, float)) or hasattr(u, "as_tuple"):
        fu, fw = float(u), float(w)
        if math.isnan(fu) or math.isnan(fw):
            return math.isnan(fu) and math.isnan(fw)
        return math.isclose(fu, fw, rel_tol=1e-9, abs_tol=1e-9)
    return u == w
