"""Compare a Spark result with reference SQL run by DuckDB over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ["rate_locks", "lock_status_history", "lock_events", "funded_loans", "warehouse_draws", "loan_sales",
         "execution_quotes", "loan_eligibility", "hedge_trades", "tba_marks", "macro_observations",
         "credit_line_terms"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 4) if isinstance(x, float) else x) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(spark_df, sql: str, base: str, columns=None, key=None):
    """Row multisets equal (floats to 1e-9 relative); ``key`` columns pair rows for clearer diffs."""
    columns = columns or spark_df.columns
    a = rows_of_spark(spark_df, columns)
    b = rows_of_duck(duck(base), sql, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if key:
        ki = [columns.index(k) for k in key]
        da = {tuple(r[i] for i in ki): r for r in a}
        db = {tuple(r[i] for i in ki): r for r in b}
        assert da.keys() == db.keys(), f"keys differ: {list(set(da) ^ set(db))[:5]}"
        for k in da:
            for c, x, y in zip(columns, da[k], db[k]):
                assert _close(x, y), f"{k} {c}: spark={x!r} sql={y!r}"
        return
    a.sort(key=_key)
    b.sort(key=_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            assert _close(x, y), f"{c}: spark={x!r} sql={y!r} rows {ra} / {rb}"
