"""Dashboard figures at full scale: sketches, quantiles, an audit sample, revaluation.

Distinct counts use mergeable HLL sketches and quantiles a mergeable
percentile sketch, so both aggregate map-side and never gather a group's
values in one task. The audit sample decides per posting from a hash of its
key and a seed, so it does not depend on how the data is partitioned.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions import account_prefix, fx_convert, is_foreign, valid_on
from kassa.operators.temporal import ts_literal
from kassa.operators.turnover import matched_leg_sums, posting_legs
from kassa.operators.versions import first_valid_intervals
from kassa.plans.analysis import month_of, monthly_turnover
from kassa.plans.marts import HALF_YEAR, MONTH_ENDS, detail, turnover_for
from kassa.plans.quality import YEAR_END

# HLL sketch size: 2^12 buckets; small counts are held as exact coupon lists,
# large ones estimated with about 1.6% standard error.
HLL_LG_K = 12
# Rank accuracy of the percentile sketch: rank error about N / 10000.
QUANTILE_ACCURACY = 10000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct accounts with turnover per month and ledger prefix."""
    d = detail(spark, source_dir)
    m = monthly_turnover(turnover_for(d, HALF_YEAR)).select(
        "month", "account_rk", F.last_day("month").cast("timestamp_ntz").alias("month_last"))
    v = d.accounts.select(F.col("account_rk").alias("v_acc"),
                          F.col("account_number").alias("v_number"),
                          F.col("data_actual_date").alias("v_start"),
                          F.col("data_actual_end_date").alias("v_end"))
    j = m.join(v, (m["account_rk"] == v["v_acc"])
               & valid_on(m["month_last"], v["v_start"], v["v_end"]))
    g = j.groupBy("month", account_prefix("v_number").alias("num_sc")).agg(
        F.hll_sketch_agg("account_rk", HLL_LG_K).alias("sketch"))
    return g.select("month", "num_sc",
                    F.hll_sketch_estimate("sketch").cast("double").alias("est_accounts"))


def valued_legs(d, first: dt.date, last: dt.date) -> DataFrame:
    """Posting legs in roubles: every valid account version and rate repeats a leg.

    Versions and rates are matched once per account and day, and legs join on both.
    """
    rates = matched_leg_sums(d.postings, d.accounts, d.rates, first, last).select(
        "on_date", "account_rk", "rate")
    return (posting_legs(d.postings, first, last).join(rates, ["on_date", "account_rk"])
            .select("on_date", "account_rk", "side", fx_convert("amount", "rate").alias("value_rub")))


def posting_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rouble leg values per month and side."""
    d = detail(spark, source_dir)
    legs = valued_legs(d, *HALF_YEAR)
    g = legs.groupBy(month_of("on_date").alias("month"), "side").agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.percentile_approx(F.col("value_rub").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY).alias("q"))
    return g.select("month", "side", "n_legs", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def audit_posting_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of loaded postings, tagged by month.

    A posting is drawn when a 64-bit hash of the seed and its key falls in
    the lowest 1% of the hash range: independent per posting, the same for
    the same seed and data, whatever the partitioning.
    """
    d = detail(spark, source_dir)
    key = [F.col("oper_date").cast("string"), F.col("credit_account_rk"),
           F.col("debet_account_rk")]
    h = F.xxhash64(F.lit(SAMPLE_SEED), *key)
    # Map the signed hash to [0, 1) and keep those below the fraction.
    u = (h.cast("decimal(20,0)") + F.lit(Decimal(2) ** 63)) / F.lit(Decimal(2) ** 64)
    return (d.postings.where(u < F.lit(Decimal(str(SAMPLE_FRACTION))))
             .select(month_of("oper_date").alias("sample_month"), "oper_date",
                     "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"))


def fx_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end revaluation of foreign-currency balances, posted to income or expense.

    For each month end E of the half-year and each account whose currency is
    foreign on E, the balance held in own units on the previous month end P is
    revalued from the rate of P to the rate of E: ``units * (rate_E - rate_P)``.
    A rise is a gain on an asset and a loss on a liability, so
    ``gain = difference`` for side 'A' and ``-difference`` for 'P'; gains go
    to income, losses to expense. Rates are the first valid on each day
    (lowest start); a balance without both rates, or with no change, posts
    nothing.
    """
    d = detail(spark, source_dir)
    ends = [YEAR_END, *MONTH_ENDS]
    prev = {ends[i + 1]: ends[i] for i in range(len(ends) - 1)}
    e_lit = {e: ts_literal(e) for e in ends}
    acc = first_valid_intervals(d.accounts).select(
        F.col("account_rk").alias("a_acc"), "currency_rk", "char_type",
        F.col("eff_start").alias("a_s"), F.col("eff_end").alias("a_e"))
    cur = first_valid_intervals(d.currencies, key="currency_rk").select(
        F.col("currency_rk").alias("c_cur"), "currency_code",
        F.col("eff_start").alias("c_s"), F.col("eff_end").alias("c_e"))
    rate = first_valid_intervals(d.rates, key="currency_rk").select(
        F.col("currency_rk").alias("r_cur"), F.col("reduced_cource").alias("rate"),
        F.col("eff_start").alias("r_s"), F.col("eff_end").alias("r_e"))
    end_of = F.coalesce(*[F.when(F.col("on_date") == e_lit[p], e_lit[e]) for e, p in prev.items()])
    bal = (d.balances.where(F.col("on_date").isin(*[e_lit[p] for p in prev.values()])
                            & F.col("balance_out").isNotNull())
           .select(end_of.alias("on_date"), "account_rk", "balance_out", F.col("on_date").alias("prev_date")))
    j = bal.join(acc, (bal["account_rk"] == acc["a_acc"])
                 & bal["on_date"].between(acc["a_s"], acc["a_e"]))
    j = j.join(cur, (j["currency_rk"] == cur["c_cur"])
               & j["on_date"].between(cur["c_s"], cur["c_e"]))
    j = j.where(F.coalesce(is_foreign("currency_code"), F.lit(False)))
    now_rate = rate.select(F.col("r_cur").alias("n_cur"), F.col("rate").alias("rate_now"),
                           F.col("r_s").alias("n_s"), F.col("r_e").alias("n_e"))
    old_rate = rate.select(F.col("r_cur").alias("o_cur"), F.col("rate").alias("rate_prev"),
                           F.col("r_s").alias("o_s"), F.col("r_e").alias("o_e"))
    j = j.join(now_rate, (j["currency_rk"] == now_rate["n_cur"])
               & j["on_date"].between(now_rate["n_s"], now_rate["n_e"]))
    j = j.join(old_rate, (j["currency_rk"] == old_rate["o_cur"])
               & j["prev_date"].between(old_rate["o_s"], old_rate["o_e"]))
    diff = (F.col("balance_out") * (F.col("rate_now") - F.col("rate_prev"))).cast("decimal(38,12)")
    gain = F.when(F.col("char_type") == "A", diff).when(F.col("char_type") == "P", -diff)
    out = j.select(F.col("on_date").alias("month_end"), "account_rk", "currency_rk",
                   "char_type", F.col("balance_out").alias("balance_units"), "rate_prev",
                   "rate_now", gain.cast("decimal(38,12)").alias("revaluation_rub"))
    return (out.where(F.col("revaluation_rub").isNotNull() & (F.col("revaluation_rub") != 0))
               .withColumn("target", F.when(F.col("revaluation_rub") > 0, "income")
                           .otherwise("expense")))
