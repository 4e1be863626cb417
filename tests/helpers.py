"""Comparing Spark results with DuckDB statements over the same feeds."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

FEED_NAMES = ("ft_posting_f", "ft_balance_f", "md_account_d", "md_currency_d",
              "md_exchange_rate_d", "md_ledger_account_s")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw feed registered as a view."""
    con = duckdb.connect()
    for name in FEED_NAMES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date()
    return v


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with numbers and midnights normalised."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows) -> None:
    got, exp = canonical(spark_rows), canonical(duck_rows)
    if got != exp:
        only_got = set(got) - set(exp)
        only_exp = set(exp) - set(got)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)}; only in Spark: {sorted(only_got, key=str)[:3]}; "
            f"only in DuckDB: {sorted(only_exp, key=str)[:3]}")
