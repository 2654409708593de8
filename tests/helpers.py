"""Comparison helpers: Spark results against DuckDB SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["order_messages", "historical_orders", "reviews", "customers", "restaurants",
          "menu_items", "menu_prices", "customer_cdc", "invoices", "flow_events"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        try:
            return json.dumps(json.loads(v, parse_int=float), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bin", bytes(v).hex())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def normalize(rows, json_cols: set[int] = frozenset()) -> Counter:
    return Counter(tuple(_norm(v, i in json_cols) for i, v in enumerate(r)) for r in rows)


def assert_same(spark_df, con, sql: str, json_columns: tuple[str, ...] = ()) -> None:
    """Spark result equals the SQL result as a multiset, column by column in order."""
    cols = spark_df.columns
    got_rows = spark_df.collect()
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want_rows = res.fetchall()
    assert [c.lower() for c in cols] == [c.lower() for c in want_cols], (cols, want_cols)
    jc = {i for i, c in enumerate(cols) if c in json_columns}
    got, want = normalize(got_rows, jc), normalize(want_rows, jc)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"{len(got_rows)} rows vs {len(want_rows)} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
