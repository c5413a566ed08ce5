"""Frame comparison helpers: DuckDB views over input tables and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = [
    "staff_rows", "extract_files", "company_rules", "column_aliases", "market_pay",
    "risk_scores", "workforce_plan", "offer_candidates",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        if v != v:
            return None
    except Exception:
        pass
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.hour == v.minute == v.second == v.microsecond == 0:
            return ("d", v.date().isoformat())
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return ("b", bool(v))
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        f = float(v)
        if math.isnan(f):
            return None
        return ("n", round(f, 6) + 0.0)
    if type(v).__name__ == "Decimal":
        return ("n", round(float(v), 6) + 0.0)
    return ("s", str(v))


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, duck_df, columns=None, tol=1e-6):
    """Compare a Spark result with a DuckDB result as multisets of rows."""
    columns = columns or list(spark_df.columns)
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    exp = rows_of(duck_df.to_dict("records"), columns)
    assert len(got) == len(exp), f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for g, e in zip(got, exp):
        if g != e:
            for a, b in zip(g, e):
                if a is not None and b is not None and a[0] == b[0] == "n" and abs(a[1] - b[1]) <= tol * max(1.0, abs(b[1])):
                    continue
                assert a == b, f"first differing row:\n spark {g}\n sql   {e}"
