"""Raw feed tables and the typed detail tables derived from them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kassa.operators.cleanse import clean_feed
from kassa.tables import (
    ACCOUNTS,
    BALANCES,
    CURRENCIES,
    EXCHANGE_RATES,
    FEEDS,
    LEDGER_ACCOUNTS,
    POSTINGS,
    FeedSpec,
)


def read_raw(spark: SparkSession, source_dir: str, spec: FeedSpec) -> DataFrame:
    """A raw feed with its staging columns in table order.

    The schema is given, not inferred, so opening a feed starts no job to
    read file footers.
    """
    path = f"{source_dir.rstrip('/')}/{spec.name}.parquet"
    return spark.read.schema(spec.staging_schema).parquet(path)


class Detail:
    """The six typed detail tables, each built on first use.

    Building a DataFrame runs analysis on the driver, so a query that needs
    three of the tables does not pay for the other three.
    """

    _ATTRS = {"postings": POSTINGS.name, "balances": BALANCES.name,
              "accounts": ACCOUNTS.name, "currencies": CURRENCIES.name,
              "rates": EXCHANGE_RATES.name, "ledgers": LEDGER_ACCOUNTS.name}

    def __init__(self, build: Callable[[str], DataFrame]):
        self._build = build
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def __getattr__(self, attr: str) -> DataFrame:
        if attr.startswith("_") or attr not in self._ATTRS:
            raise AttributeError(attr)
        return self.table(self._ATTRS[attr])

    def by_name(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in FEEDS}


def detail_from_raw(spark: SparkSession, source_dir: str) -> Detail:
    """Detail tables as one load of each whole raw feed into empty targets.

    Each table is cleansed lazily, when a query first uses it.
    """
    return Detail(lambda name: clean_feed(read_raw(spark, source_dir, FEEDS[name]), FEEDS[name]))


def detail_from_tables(tables: dict[str, DataFrame]) -> Detail:
    """Detail tables from DataFrames keyed by feed name (for example a warehouse's)."""
    return Detail(lambda name: tables[name])
