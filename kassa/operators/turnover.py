"""Daily debit and credit turnover per account, in roubles.

Each posting in the period gives a credit leg and a debit leg. A leg counts
once for every version of its account valid on the posting date (none: the
leg is dropped, the other leg unaffected), and once for every rate of that
version's currency valid on the date, at rate 1 when there is none. Values
are summed per day and account, with a side that has no legs giving 0.

Plan shape. Legs are first summed per day and account, straight off the
posting scan; this partial sum is exact in decimal arithmetic, because every
leg of a day and account meets the same versions and rates. It collapses a
busy correspondent account, which carries a tenth of all legs, to one row per
day before any join, so the joins see no hot key. Account versions then join
on ``account_rk`` with the date inside the interval, and rates on
``(currency_rk, day)`` after expanding the small rate table to days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions import fx_convert, thousands, valid_on
from kassa.operators.temporal import daily_rates, ts_literal

def posting_legs(postings: DataFrame, first: dt.date | None = None,
                 last: dt.date | None = None, keep_key: bool = False) -> DataFrame:
    """Split postings into legs: ``on_date, account_rk, side, amount``.

    ``side`` is ``'credit'`` or ``'debit'``. One scan yields both legs. With
    ``keep_key`` each leg also carries its posting's key columns.
    """
    key = [F.col(c).alias(c) for c in ("oper_date", "credit_account_rk",
                                       "debet_account_rk")] if keep_key else []
    if first is not None:
        postings = postings.where(
            F.col("oper_date").between(ts_literal(first), ts_literal(last)))
    legs = F.array(
        F.struct(F.col("oper_date").alias("on_date"),
                 F.col("credit_account_rk").alias("account_rk"),
                 F.lit("credit").alias("side"),
                 F.col("credit_amount").alias("amount"), *key),
        F.struct(F.col("oper_date").alias("on_date"),
                 F.col("debet_account_rk").alias("account_rk"),
                 F.lit("debit").alias("side"),
                 F.col("debet_amount").alias("amount"), *key),
    )
    return postings.select(F.inline(legs))


def daily_leg_sums(postings: DataFrame, first: dt.date | None = None,
                   last: dt.date | None = None) -> DataFrame:
    """Own-currency leg sums and leg counts per posting day and account.

    ``credit_units``/``debit_units`` are NULL for a side without legs.
    """
    legs = posting_legs(postings, first, last)
    credit, debit = F.col("side") == "credit", F.col("side") == "debit"
    return legs.groupBy("on_date", "account_rk").agg(
        F.sum(F.when(credit, F.col("amount"))).alias("credit_units"),
        F.sum(F.when(debit, F.col("amount"))).alias("debit_units"),
        F.count_if(credit).alias("credit_legs"),
        F.count_if(debit).alias("debit_legs"),
    )


def version_matched_sums(postings: DataFrame, accounts: DataFrame,
                         first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Day-and-account leg sums joined to every account version valid that day.

    One row per day, account and matching version, with the version's
    ``currency_rk`` and start; a day and account with no valid version drops.
    """
    sums = daily_leg_sums(postings, first, last)
    versions = accounts.select(
        "account_rk", "currency_rk",
        F.col("data_actual_date").alias("v_start"),
        F.col("data_actual_end_date").alias("v_end"))
    return sums.join(
        versions,
        (sums["account_rk"] == versions["account_rk"])
        & valid_on(sums["on_date"], versions["v_start"], versions["v_end"]),
        "inner",
    ).select(sums["on_date"], sums["account_rk"], versions["currency_rk"],
             versions["v_start"], "credit_units", "debit_units",
             "credit_legs", "debit_legs")


def matched_leg_sums(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Day-and-account leg sums joined to valid account versions and rates.

    One row per day, account, matching version and matching rate (or none),
    with the version's ``currency_rk`` and the ``rate`` (NULL when none).
    """
    matched = version_matched_sums(postings, accounts, first, last)
    day_rates = (
        daily_rates(rates, first, last).withColumnRenamed("reduced_cource", "rate"))
    return matched.join(day_rates, ["currency_rk", "on_date"], "left")


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     first: dt.date, last: dt.date) -> DataFrame:
    """Turnover mart rows for ``first`` to ``last`` inclusive.

    Columns: ``on_date, account_rk, credit_amount_rub, credit_amount_rub_ths,
    debet_amount_rub, debet_amount_rub_ths``; one row per day and account
    with at least one matched leg.
    """
    matched = matched_leg_sums(postings, accounts, rates, first, last)
    zero = F.lit(0).cast("decimal(38,12)")
    sums = matched.groupBy("on_date", "account_rk").agg(
        F.coalesce(F.sum(fx_convert("credit_units", "rate")), zero)
        .cast("decimal(38,12)").alias("credit_amount_rub"),
        F.coalesce(F.sum(fx_convert("debit_units", "rate")), zero)
        .cast("decimal(38,12)").alias("debet_amount_rub"),
    )
    return sums.select(
        "on_date", "account_rk",
        "credit_amount_rub",
        thousands("credit_amount_rub").alias("credit_amount_rub_ths"),
        "debet_amount_rub",
        thousands("debet_amount_rub").alias("debet_amount_rub_ths"),
    )


def sorted_turnover(turnover: DataFrame) -> DataFrame:
    """Presentation order of the mart: by day, then account."""
    return turnover.orderBy("on_date", "account_rk")
