"""Turnover marts and Form 101 over a folder of raw feeds.

The detail tables are derived lazily from the raw feeds exactly as the load
jobs build them. Marts are appended to the tables of a new warehouse, and the
queries return what those hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kassa.config import configure
from kassa.operators.report import CORRECTED, DEFAULT, account_lines
from kassa.operators.report import trial_balance as group_report
from kassa.operators.turnover import account_turnover as turnover_of
from kassa.operators.turnover import sorted_turnover
from kassa.plans.loading import open_warehouse
from kassa.sources.feeds import Detail, detail_from_raw

TURNOVER_TABLE = "dm_account_turnover_f"
REPORT_TABLE = "dm_f101_round_f"
JANUARY = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))
HALF_YEAR = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))
REPORT_DATE = dt.date(2024, 1, 31)
MONTH_ENDS = (dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31),
              dt.date(2024, 4, 30), dt.date(2024, 5, 31), dt.date(2024, 6, 30))


def detail(spark: SparkSession, source_dir: str) -> Detail:
    configure(spark)
    return detail_from_raw(spark, source_dir)


def turnover_for(d: Detail, period: tuple[dt.date, dt.date]) -> DataFrame:
    return turnover_of(d.postings, d.accounts, d.rates, *period)


def stored_mart(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append ``rows`` by column name to the empty mart of a new warehouse; returns what it holds."""
    wh = open_warehouse(spark, name, (("dm", name),))
    wh.append("dm", name, rows)
    return wh.table("dm", name).select(*rows.columns)


def account_turnover(spark: SparkSession, source_dir: str,
                     period: tuple[dt.date, dt.date] = JANUARY) -> DataFrame:
    """Daily account turnover in roubles for a period, stored as the turnover mart."""
    return stored_mart(spark, TURNOVER_TABLE, turnover_for(detail(spark, source_dir), period))


def turnover_half_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily account turnover in roubles over the half-year of postings, stored as the mart."""
    return account_turnover(spark, source_dir, HALF_YEAR)


def turnover_for_period(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2024, 2, 10),
                        last: dt.date = dt.date(2024, 4, 5)) -> DataFrame:
    """Daily account turnover in roubles from ``first`` to ``last``, by day and account; stores nothing."""
    return sorted_turnover(turnover_for(detail(spark, source_dir), (first, last))).select(
        "on_date", "account_rk", "credit_amount_rub_ths", "credit_amount_rub",
        "debet_amount_rub_ths", "debet_amount_rub")


def lines_for(d: Detail, mart: DataFrame, report_dates) -> DataFrame:
    return account_lines(d.accounts, d.currencies, d.ledgers, d.rates, d.balances,
                         mart, list(report_dates))


def report_for(spark: SparkSession, source_dir: str, period: tuple[dt.date, dt.date],
               report_dates, mode: str = DEFAULT) -> DataFrame:
    """Form 101 for the given dates from the mart of a period, stored in the report table."""
    d = detail(spark, source_dir)
    mart = stored_mart(spark, TURNOVER_TABLE, turnover_for(d, period))
    return stored_mart(spark, REPORT_TABLE, group_report(lines_for(d, mart, report_dates), mode))


def trial_balance_account_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-account lines behind Form 101 for 2024-01-31, in both countings."""
    d = detail(spark, source_dir)
    return lines_for(d, turnover_for(d, JANUARY), [REPORT_DATE]).drop("report_day")


def trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for 2024-01-31, counting opening balances as the published reports do."""
    return report_for(spark, source_dir, JANUARY, [REPORT_DATE])


def trial_balance_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for 2024-01-31 with the opening balance counted once."""
    return report_for(spark, source_dir, JANUARY, [REPORT_DATE], CORRECTED)


def trial_balance_mid_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for 2024-03-15: that day's versions and rates, the whole month's turnover."""
    return report_for(spark, source_dir, HALF_YEAR, [dt.date(2024, 3, 15)])


def trial_balance_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for each month end of the half-year, from the half-year mart."""
    return report_for(spark, source_dir, HALF_YEAR, MONTH_ENDS)
