"""Form 101: the monthly trial balance per chapter, ledger prefix and account type.

For a report date R the report takes every account whose account, currency
and ledger versions are valid on R. Each such combination is an *account
line* (:func:`account_lines`) with

* ``b``: the balance dated the last day of the month before R, in roubles at
  R's rate unless the currency is local; NULL when the balance or a needed
  rate is missing;
* ``n``, ``d``, ``c``: the number of the account's turnover-mart rows in R's
  month and their debit and credit sums;
* opening and closing balances in two countings. The *default* counting
  repeats the opening balance once per day with turnover and leaves an
  account without turnover, or without an opening balance, out of the closing
  balance. The *corrected* counting takes the opening balance once and treats
  a missing balance as 0. The default is kept because it is what the
  published reports were built with; it is not a correct trial balance.

The lines are then grouped (:func:`trial_balance`) and rounded: local and
foreign parts to whole thousands, ties to even; totals to four places of
thousands, ties away from zero.

Plan shape. Turnover is summed per account before the join, so the join sees
one row per account and month and never fans out. Balances, turnover and the
account snapshot all join on ``account_rk``; currency, ledger and rate slices
are a few hundred rows, which adaptive execution broadcasts once measured. Several
report dates share one plan: versions are tagged with the report dates they
cover, and every join carries the report date in its key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions import (
    REPORT_PRIZ,
    REPORT_REGN,
    account_prefix,
    account_side,
    is_foreign,
    is_local,
    round_four_places,
    round_thousands,
)
from kassa.operators.temporal import ts_literal, versions_on
from kassa.tables import REPORT_SCHEMA

DEFAULT = "default"
CORRECTED = "corrected"


def _month_bounds(day: dt.date) -> tuple[dt.date, dt.date, dt.date]:
    """(first day of the month, its last day, last day of the month before)."""
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1), first - dt.timedelta(days=1)


def account_snapshot(accounts: DataFrame, currencies: DataFrame, ledgers: DataFrame,
                     report_dates: Sequence[dt.date]) -> DataFrame:
    """Account, currency and ledger versions valid together on each report date.

    One row per report date and matching combination: ``report_day,
    account_rk, account_number, num_sc, char_type, currency_rk,
    currency_code, chapter`` and the ledger columns used by roll-ups.
    """
    acc = versions_on(accounts, report_dates, "data_actual_date", "data_actual_end_date")
    acc = acc.select("report_day", "account_rk", "account_number", "char_type",
                     "currency_rk", account_prefix("account_number").alias("num_sc"))
    cur = (
        versions_on(currencies, report_dates, "data_actual_date", "data_actual_end_date")
        .select("report_day", "currency_rk", "currency_code"))
    led = (
        versions_on(ledgers, report_dates, "start_date", "end_date")
        .select("report_day", F.col("ledger_account").cast("string").alias("num_sc"),
                "ledger_account", "chapter", "characteristic",
                "section_number", "ledger1_account"))
    return (acc.join(cur, ["report_day", "currency_rk"], "inner")
               .join(led, ["report_day", "num_sc"], "inner"))


def month_turnover_by_account(mart: DataFrame, report_dates: Sequence[dt.date]) -> DataFrame:
    """Per report date and account: mart rows in the report month and their sums."""
    months = [(_month_bounds(d)[0], d) for d in report_dates]
    month_of = F.trunc(F.to_date("on_date"), "month")
    tag = None
    for first, r in months:
        cond = month_of == F.lit(first)
        tag = F.when(cond, ts_literal(r)) if tag is None else tag.when(cond, ts_literal(r))
    lo = min(m[0] for m in months)
    hi = max(_month_bounds(d)[1] for d in report_dates)
    return (
        mart.where(F.col("on_date").between(ts_literal(lo), ts_literal(hi)))
        .select(tag.alias("report_day"), "account_rk",
                "debet_amount_rub", "credit_amount_rub")
        .where(F.col("report_day").isNotNull())
        .groupBy("report_day", "account_rk")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum("debet_amount_rub").alias("d"),
             F.sum("credit_amount_rub").alias("c"))
    )


def opening_balances(balances: DataFrame, report_dates: Sequence[dt.date]) -> DataFrame:
    """Balances dated exactly the month end before each report date."""
    pairs = [(_month_bounds(d)[2], d) for d in report_dates]
    tag = None
    for prev, r in pairs:
        cond = F.col("on_date") == ts_literal(prev)
        tag = F.when(cond, ts_literal(r)) if tag is None else tag.when(cond, ts_literal(r))
    return (
        balances.where(F.col("on_date").isin(*[ts_literal(p) for p, _ in pairs]))
        .select(tag.alias("report_day"), "account_rk", "balance_out")
    )


def account_lines(accounts: DataFrame, currencies: DataFrame, ledgers: DataFrame,
                  rates: DataFrame, balances: DataFrame, mart: DataFrame,
                  report_dates: Sequence[dt.date]) -> DataFrame:
    """The per-account lines behind Form 101 for each report date.

    Columns: ``report_day, account_rk, plan, num_sc, char_type,
    currency_code, b, n, d, c, open_default, close_default, open_corrected,
    close_corrected``. Overlapping versions and rates repeat lines.
    """
    snap = account_snapshot(accounts, currencies, ledgers, report_dates)
    day_rates = (
        versions_on(rates, report_dates, "data_actual_date", "data_actual_end_date")
        .select("report_day", "currency_rk", F.col("reduced_cource").alias("rate")))
    turn = month_turnover_by_account(mart, report_dates)
    bal = opening_balances(balances, report_dates)

    lines = (snap.join(day_rates, ["report_day", "currency_rk"], "left")
                 .join(bal, ["report_day", "account_rk"], "left")
                 .join(turn, ["report_day", "account_rk"], "left"))

    b = F.when(is_local("currency_code"), F.col("balance_out").cast("decimal(38,12)")) \
        .otherwise((F.col("balance_out") * F.col("rate")).cast("decimal(38,12)"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    zero = F.lit(Decimal(0)).cast("decimal(38,12)")
    d = F.coalesce(F.col("d"), zero).cast("decimal(38,12)")
    c = F.coalesce(F.col("c"), zero).cast("decimal(38,12)")
    lines = lines.select("report_day", "account_rk", F.col("chapter").alias("plan"),
                         "num_sc", "char_type", "currency_code",
                         b.alias("b"), n.alias("n"), d.alias("d"), c.alias("c"))

    def narrow(col, precision=36):
        return F.col(col).cast(f"decimal({precision},12)") if isinstance(col, str) \
            else col.cast(f"decimal({precision},12)")

    n_dec = F.col("n").cast("decimal(3,0)")
    nb = (narrow("b", 34) * n_dec).cast("decimal(36,12)")
    open_default = (narrow("b", 34) * F.greatest(n_dec, F.lit(Decimal(1))))
    asset, liability = F.col("char_type") == "A", F.col("char_type") == "P"
    close_default = (F.when((F.col("n") == 0), None)
                     .when(asset, nb + narrow("d") - narrow("c"))
                     .when(liability, nb - narrow("d") + narrow("c")))
    b0 = narrow(F.coalesce(F.col("b"), zero))
    close_corrected = (F.when(asset, b0 + narrow("d") - narrow("c"))
                       .when(liability, b0 - narrow("d") + narrow("c")))
    return lines.select(
        "report_day", "account_rk", "plan", "num_sc", "char_type", "currency_code",
        "b", "n", "d", "c",
        open_default.cast("decimal(38,12)").alias("open_default"),
        close_default.cast("decimal(38,12)").alias("close_default"),
        F.col("b").alias("open_corrected"),
        close_corrected.cast("decimal(38,12)").alias("close_corrected"),
    )


def trial_balance(lines: DataFrame, mode: str = DEFAULT) -> DataFrame:
    """Group account lines into Form 101 rows, one per report date, chapter,
    prefix and ``char_type`` (two types sharing ``a_p = '2'`` stay apart)."""
    if mode not in (DEFAULT, CORRECTED):
        raise ValueError(f"mode must be {DEFAULT!r} or {CORRECTED!r}")
    opening, closing = f"open_{mode}", f"close_{mode}"
    local, foreign = is_local("currency_code"), is_foreign("currency_code")
    zero = F.lit(Decimal(0))

    def split(col: str, cond):
        return F.sum(F.when(cond, F.col(col)).otherwise(zero))

    g = lines.groupBy("report_day", "plan", "num_sc", "char_type").agg(
        split(opening, local).alias("vr"), split(opening, foreign).alias("vv"),
        F.sum(opening).alias("vitg"),
        split("d", local).alias("ora"), split("d", foreign).alias("ova"),
        F.sum("d").alias("oitga"),
        split("c", local).alias("orp"), split("c", foreign).alias("ovp"),
        F.sum("c").alias("oitgp"),
        split(closing, local).alias("ir"), split(closing, foreign).alias("iv"),
    )
    zero_units = F.lit(Decimal(0)).cast("decimal(16,0)")
    zero_total = F.lit(Decimal(0)).cast("decimal(33,4)")

    def units(col: str, default_zero: bool):
        r = round_thousands(col)
        return F.coalesce(r, zero_units) if default_zero else r

    def total(col: str, default_zero: bool):
        r = round_four_places(col)
        return F.coalesce(r, zero_total) if default_zero else r

    ir, iv = units("ir", True), units("iv", True)
    out = g.select(
        F.lit(Decimal(REPORT_REGN)).cast("decimal(4,0)").alias("regn"),
        "plan", "num_sc", account_side("char_type").alias("a_p"),
        units("vr", False).alias("vr"), units("vv", False).alias("vv"),
        total("vitg", False).alias("vitg"),
        units("ora", True).alias("ora"), units("ova", True).alias("ova"),
        total("oitga", True).alias("oitga"),
        units("orp", True).alias("orp"), units("ovp", True).alias("ovp"),
        total("oitgp", True).alias("oitgp"),
        ir.alias("ir"), iv.alias("iv"),
        (ir + iv).cast("decimal(33,4)").alias("iitg"),
        F.to_date("report_day").alias("dt"),
        F.lit(Decimal(REPORT_PRIZ)).cast("decimal(1,0)").alias("priz"),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])
