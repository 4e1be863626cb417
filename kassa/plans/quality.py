"""Data-quality checks on the detail tables: what the marts silently drop or repeat.

Each function takes ``(spark, source_dir)`` and returns a lazy DataFrame of
findings. Checks that touch postings pre-aggregate them per account and day
before meeting a dimension, so a hot account never reaches a join as a hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions import account_prefix, fx_convert, is_local, valid_on
from kassa.operators.overlaps import overlapping_pairs
from kassa.operators.report import trial_balance as group_report
from kassa.operators.temporal import daily_rates, side_by_side, ts_literal, versions_on
from kassa.operators.turnover import daily_leg_sums, posting_legs, version_matched_sums
from kassa.operators.versions import first_valid_intervals, first_version_by_day
from kassa.plans.marts import HALF_YEAR, JANUARY, MONTH_ENDS, REPORT_DATE, detail, \
    lines_for, turnover_for

YEAR_END = dt.date(2023, 12, 31)
ALL_MONTH_ENDS = (YEAR_END, *MONTH_ENDS)
# Ledger characteristic letters (Cyrillic) and the account side they mean.
CHARACTERISTIC_SIDES = {"А": "A", "П": "P"}
# Largest rouble difference between the legs of a posting that still balances.
LEG_TOLERANCE = "0.01"


def account_version_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps between consecutive account versions, with the posting legs inside."""
    d = detail(spark, source_dir)
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    v = d.accounts.select(
        "account_rk", "data_actual_end_date",
        F.lead("data_actual_date").over(w).alias("next_start"))
    gaps = (v.where(F.col("next_start") > F.col("data_actual_end_date") + F.expr("INTERVAL 1 DAY"))
             .select("account_rk",
                     (F.col("data_actual_end_date") + F.expr("INTERVAL 1 DAY")).alias("gap_start"),
                     (F.col("next_start") - F.expr("INTERVAL 1 DAY")).alias("gap_end")))
    legs = daily_leg_sums(d.postings).select(
        "account_rk", "on_date", (F.col("credit_legs") + F.col("debit_legs")).alias("n"))
    j = gaps.join(legs, (gaps["account_rk"] == legs["account_rk"])
                  & legs["on_date"].between(gaps["gap_start"], gaps["gap_end"]), "left")
    return j.groupBy(gaps["account_rk"], "gap_start", "gap_end").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("legs_in_gap"))


def currency_code_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions whose currency code differs from their currency's code."""
    d = detail(spark, source_dir)
    a = d.accounts.select("account_rk", "data_actual_date", "currency_rk",
                          F.col("currency_code").alias("account_code"))
    c = d.currencies.select(F.col("currency_rk").alias("c_rk"),
                            F.col("data_actual_date").alias("c_start"),
                            F.col("data_actual_end_date").alias("c_end"), "currency_code")
    j = a.join(c, (a["currency_rk"] == c["c_rk"])
               & valid_on(a["data_actual_date"], c["c_start"], c["c_end"]))
    local_a = F.coalesce(is_local("account_code"), F.lit(False))
    local_c = F.coalesce(is_local("currency_code"), F.lit(False))
    return (j.where(~F.col("account_code").eqNullSafe(F.col("currency_code")))
             .select("account_rk", "data_actual_date", "currency_rk", "account_code",
                     "currency_code", (local_a != local_c).alias("class_changes")))


def balance_currency_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance rows whose currency differs from their valid account version's."""
    d = detail(spark, source_dir)
    b = d.balances
    a = d.accounts.select(F.col("account_rk").alias("a_rk"), "data_actual_date",
                          "data_actual_end_date", F.col("currency_rk").alias("account_currency_rk"))
    j = b.join(a, (b["account_rk"] == a["a_rk"])
               & valid_on(b["on_date"], a["data_actual_date"], a["data_actual_end_date"]))
    return (j.where(~F.col("currency_rk").eqNullSafe(F.col("account_currency_rk")))
             .select("on_date", "account_rk", F.col("currency_rk").alias("balance_currency_rk"),
                     "account_currency_rk", "balance_out"))


def account_side_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions with an odd side, or one contradicting their ledger account."""
    d = detail(spark, source_dir)
    a = d.accounts.select("account_rk", "data_actual_date", "char_type",
                          account_prefix("account_number").alias("num_sc"))
    bad = (a.where(~F.coalesce(F.col("char_type").isin("A", "P"), F.lit(False)))
            .select("account_rk", "data_actual_date", "char_type",
                    F.lit(None).cast("int").alias("ledger_account"),
                    F.lit(None).cast("string").alias("characteristic"),
                    F.lit("bad_type").alias("reason")))
    meaning = F.lit(None).cast("string")
    for letter, side in CHARACTERISTIC_SIDES.items():
        meaning = F.when(F.col("characteristic") == letter, side).otherwise(meaning)
    led = d.ledgers.select(F.col("ledger_account").cast("string").alias("led_text"),
                           "ledger_account", "characteristic", "start_date", "end_date")
    good = a.where(F.col("char_type").isin("A", "P"))
    j = good.join(led, (good["num_sc"] == led["led_text"])
                  & valid_on(good["data_actual_date"], led["start_date"], led["end_date"]))
    differs = (j.where(~F.col("char_type").eqNullSafe(meaning))
                .select("account_rk", "data_actual_date", "char_type", "ledger_account",
                        "characteristic", F.lit("ledger_differs").alias("reason")))
    return bad.unionByName(differs)


def posting_leg_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings whose two legs differ by more than a kopeck in roubles.

    Each leg takes its first valid account version and that currency's first
    valid rate. Both are found once per account and day; postings then join on
    the account and the day, at most one row per leg, and are never regrouped.
    """
    d = detail(spark, source_dir)
    versions = first_version_by_day(d.postings, d.accounts)
    rates = first_valid_intervals(d.rates, key="currency_rk").select(
        F.col("currency_rk").alias("r_cur"), F.col("reduced_cource").alias("rate"),
        "eff_start", "eff_end")
    valued = versions.join(rates, (versions["currency_rk"] == rates["r_cur"])
                           & versions["on_date"].between(rates["eff_start"], rates["eff_end"]), "left")

    def leg_rates(side: str) -> DataFrame:
        return valued.select(F.col("on_date").alias("oper_date"),
                             F.col("account_rk").alias(f"{side}_account_rk"),
                             F.col("rate").alias(f"{side}_rate"), F.lit(True).alias(f"{side}_valid"))

    j = (d.postings.join(leg_rates("credit"), ["oper_date", "credit_account_rk"], "left")
          .join(leg_rates("debet"), ["oper_date", "debet_account_rk"], "left"))
    credit_rub = F.when(F.col("credit_valid"), fx_convert("credit_amount", "credit_rate"))
    debet_rub = F.when(F.col("debet_valid"), fx_convert("debet_amount", "debet_rate"))
    out = j.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount",
                   "debet_amount", credit_rub.cast("decimal(38,12)").alias("credit_rub"),
                   debet_rub.cast("decimal(38,12)").alias("debet_rub"))
    diff = (F.col("debet_rub") - F.col("credit_rub")).cast("decimal(38,12)")
    out = out.withColumn("difference", diff)
    return out.where((F.abs("difference") > F.lit(LEG_TOLERANCE).cast("decimal(3,2)"))
                     | (F.col("credit_rub").isNull() != F.col("debet_rub").isNull()))


def orphan_posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting legs whose account has no version valid on the posting date.

    The check runs on distinct (account, day) pairs first; only legs on the
    few orphan pairs are then picked out of the posting scan by an equality
    semi join.
    """
    d = detail(spark, source_dir)
    days = daily_leg_sums(d.postings).select("account_rk", "on_date")
    v = d.accounts.select(F.col("account_rk").alias("v_acc"), "data_actual_date",
                          "data_actual_end_date")
    orphan = days.join(v, (days["account_rk"] == v["v_acc"])
                       & valid_on(days["on_date"], v["data_actual_date"],
                                  v["data_actual_end_date"]), "left_anti")
    known = d.accounts.select(F.col("account_rk").alias("k_acc")).distinct()
    orphan = (orphan.join(known, orphan["account_rk"] == known["k_acc"], "left")
                    .select("account_rk", "on_date",
                            F.when(F.col("k_acc").isNull(), "unknown").otherwise("outside")
                            .alias("reason")))
    legs = posting_legs(d.postings, keep_key=True)
    return (legs.join(orphan, ["account_rk", "on_date"])
                .select("oper_date", "credit_account_rk", "debet_account_rk", "side",
                        "amount", "reason"))


def rate_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a foreign currency has no valid rate, with the legs affected."""
    d = detail(spark, source_dir)
    first, last = HALF_YEAR
    lo, hi = ts_literal(first), ts_literal(last)
    cur = d.currencies.where(
        F.col("data_actual_end_date").isNotNull()
        & (F.col("data_actual_date") <= hi) & (F.col("data_actual_end_date") >= lo))
    cur_days = (cur.select(
        "currency_rk", F.coalesce(is_local("currency_code"), F.lit(False)).alias("local"),
        F.explode(F.sequence(F.greatest("data_actual_date", lo),
                             F.least("data_actual_end_date", hi),
                             F.expr("INTERVAL 1 DAY"))).alias("on_date"))
        .where(~F.col("local")).select("currency_rk", "on_date").distinct())
    rated = daily_rates(d.rates, first, last).select("currency_rk", "on_date").distinct()
    gaps = cur_days.join(rated, ["currency_rk", "on_date"], "left_anti")
    legs = (version_matched_sums(d.postings, d.accounts, first, last)
            .groupBy("currency_rk", "on_date")
            .agg(F.sum(F.col("credit_legs") + F.col("debit_legs")).alias("n")))
    return (gaps.join(legs, ["currency_rk", "on_date"], "left")
                .select(F.to_date("on_date").alias("on_date"), "currency_rk",
                        F.coalesce("n", F.lit(0)).cast("bigint").alias("legs_affected")))


DIMENSIONS = (
    ("account", "accounts", "account_rk", "data_actual_date", "data_actual_end_date"),
    ("currency", "currencies", "currency_rk", "data_actual_date", "data_actual_end_date"),
    ("rate", "rates", "currency_rk", "data_actual_date", "data_actual_end_date"),
    ("ledger", "ledgers", "ledger_account", "start_date", "end_date"),
)


def overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of versions of one entity whose validity intervals share a day."""
    d = detail(spark, source_dir)
    out = None
    for name, attr, entity, start, end in DIMENSIONS:
        pairs = overlapping_pairs(getattr(d, attr), entity, start, end).select(
            F.lit(name).alias("dimension"), F.col("entity").cast("bigint").alias("entity"),
            "first_start", "second_start", "overlap_days")
        out = pairs if out is None else out.unionByName(pairs)
    return out


def open_ended_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions with a NULL end date, and whether a later version follows them."""
    d = detail(spark, source_dir)
    out = None
    for name, attr, entity, start, end in DIMENSIONS[1:]:
        dim = getattr(d, attr)
        latest = dim.groupBy(F.col(entity).alias("e")).agg(F.max(start).alias("latest"))
        rows = (dim.where(F.col(end).isNull())
                   .join(latest, F.col(entity) == F.col("e"))
                   .select(F.lit(name).alias("dimension"),
                           F.col(entity).cast("bigint").alias("entity"),
                           F.col(start).alias("start_date"),
                           (F.col("latest") > F.col(start)).alias("later_version")))
        out = rows if out is None else out.unionByName(rows)
    return out


def unmatched_ledger_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions valid on 2024-01-31 that Form 101 leaves out, and why."""
    d = detail(spark, source_dir)
    r = [REPORT_DATE]
    acc = versions_on(d.accounts, r, "data_actual_date", "data_actual_end_date").select(
        "account_rk", "data_actual_date", "currency_rk", "account_number",
        account_prefix("account_number").alias("num_sc"))
    led = (versions_on(d.ledgers, r, "start_date", "end_date")
           .select(F.col("ledger_account").cast("string").alias("num_sc"))
           .distinct().withColumn("has_ledger", F.lit(True)))
    cur = (versions_on(d.currencies, r, "data_actual_date", "data_actual_end_date")
           .select("currency_rk").distinct().withColumn("has_currency", F.lit(True)))
    # A version is in the snapshot exactly when it has a number, a ledger and
    # a currency valid on the date; the first missing one is the reason.
    j = acc.join(led, "num_sc", "left").join(cur, "currency_rk", "left")
    reason = (F.when(F.col("account_number").isNull(), "no_number")
               .when(F.col("has_ledger").isNull(), "no_ledger")
               .when(F.col("has_currency").isNull(), "no_currency"))
    return (j.select("account_rk", "data_actual_date", "num_sc", reason.alias("reason"))
             .where(F.col("reason").isNotNull()))


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts in the January Form 101 lines without turnover in the month."""
    d = detail(spark, source_dir)
    lines = lines_for(d, turnover_for(d, JANUARY), [REPORT_DATE])
    return (lines.where(F.col("n") == 0)
                 .groupBy("account_rk", "num_sc", "char_type")
                 .agg(F.bool_and(F.col("b").isNull()).alias("b_missing"),
                      F.sum("b").cast("decimal(38,12)").alias("opening")))


def missing_month_end_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts valid at a month end without a balance row dated that day."""
    d = detail(spark, source_dir)
    valid = (versions_on(d.accounts, ALL_MONTH_ENDS, "data_actual_date",
                         "data_actual_end_date", day_col="month_end")
             .select("month_end", "account_rk").distinct())
    bal = d.balances.select(F.col("on_date").alias("month_end"), "account_rk")
    return valid.join(bal, ["month_end", "account_rk"], "left_anti")


def trial_balance_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each Form 101 line's closing and opening totals."""
    d = detail(spark, source_dir)
    series = group_report(lines_for(d, turnover_for(d, HALF_YEAR), MONTH_ENDS))
    lines = series.groupBy("dt", "plan", "num_sc", "a_p").agg(
        F.sum("iitg").cast("decimal(33,4)").alias("iitg"),
        F.sum("vitg").cast("decimal(33,4)").alias("vitg"))
    prev = lines.select(F.last_day(F.add_months("dt", 1)).alias("p_dt"),
                        F.col("plan").alias("p_plan"), F.col("num_sc").alias("p_num_sc"),
                        F.col("a_p").alias("p_a_p"), F.col("iitg").alias("prev_iitg"),
                        F.col("vitg").alias("prev_vitg"))
    cond = ((lines["dt"] == prev["p_dt"]) & lines["plan"].eqNullSafe(prev["p_plan"])
            & lines["num_sc"].eqNullSafe(prev["p_num_sc"]) & lines["a_p"].eqNullSafe(prev["p_a_p"]))
    j = lines.where(F.col("dt") >= F.lit(MONTH_ENDS[1])).join(prev, cond, "left")
    return j.select("dt", "plan", "num_sc", "a_p", "iitg", "prev_iitg", "vitg", "prev_vitg",
                    (F.col("iitg") - F.col("prev_iitg")).cast("decimal(33,4)").alias("d_iitg"))


def report_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of January's turnover reaches the Form 101 account lines.

    Per side: the mart total, the total over account lines (a repeated line
    counts again), and the mart total of accounts that have no line at all,
    with their number.
    """
    d = detail(spark, source_dir)
    mart = turnover_for(d, JANUARY)
    lines = lines_for(d, mart, [REPORT_DATE])
    covered = lines.select("account_rk").distinct().withColumn("__line", F.lit(True))
    m = mart.join(covered, "account_rk", "left")
    missing = F.col("__line").isNull()
    mart_sums = m.agg(
        F.sum("debet_amount_rub").alias("mart_d"), F.sum("credit_amount_rub").alias("mart_c"),
        F.sum(F.when(missing, F.col("debet_amount_rub"))).alias("miss_d"),
        F.sum(F.when(missing, F.col("credit_amount_rub"))).alias("miss_c"),
        F.countDistinct(F.when(missing, F.col("account_rk"))).alias("n_missing"))
    line_sums = lines.agg(F.sum("d").alias("rep_d"), F.sum("c").alias("rep_c"))
    j = side_by_side(mart_sums, line_sums)
    zero = F.lit(0).cast("decimal(38,12)")

    def side(name: str, s: str) -> F.Column:
        return F.struct(F.lit(name).alias("side"),
                        F.coalesce(F.col(f"mart_{s}"), zero).cast("decimal(38,12)").alias("mart_rub"),
                        F.coalesce(F.col(f"rep_{s}"), zero).cast("decimal(38,12)").alias("report_rub"),
                        F.coalesce(F.col(f"miss_{s}"), zero).cast("decimal(38,12)")
                        .alias("missing_rub"),
                        F.col("n_missing").cast("bigint").alias("n_missing_accounts"))

    return j.select(F.inline(F.array(side("debet", "d"), side("credit", "c"))))
