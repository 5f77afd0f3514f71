"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["feed_log", "app_events", "new_users", "test_members", "visits", "purchases", "ad_costs",
          "subscribers", "usage_log", "plans", "gym_members", "listings", "part", "lineitem", "supplier", "nation",
          "pages", "borrowers", "lexicon", "game_sales", "venues"]


# Spark SQL type names and the DuckDB type of the same values.
SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
                   "date": "DATE", "timestamp": "TIMESTAMP", "boolean": "BOOLEAN",
                   "decimal(12,2)": "DECIMAL(12,2)", "array<bigint>": "BIGINT[]"}


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), [str(t) for t in rel.types], rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def _sort_key(t):
    exact = tuple(repr(x) for x in t if not isinstance(x, float))
    approx = tuple(round(x, 3) for x in t if isinstance(x, float))
    return exact, approx


def _rows(values, columns):
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6):
    """The Spark result and the DuckDB result hold the same rows (columns by name)."""
    exp_cols, exp_types, exp_rows = duckdb_result(sql, data_dir)
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(exp_cols), (cols, exp_cols)
    types = dict(zip(exp_cols, exp_types))
    for f in spark_df.schema.fields:
        spark_type = f.dataType.simpleString()
        assert SPARK_TO_DUCKDB.get(spark_type, spark_type) == types[f.name], (f.name, spark_type, types[f.name])
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    idx = [exp_cols.index(c) for c in cols]
    exp = [tuple(row[i] for i in idx) for row in exp_rows]
    assert len(got) == len(exp), f"rows: spark {len(got)} vs duckdb {len(exp)}"
    g, e = _rows(got, cols), _rows(exp, cols)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
