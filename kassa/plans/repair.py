"""Version histories without gaps and overlaps, and what they would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.temporal import ts_literal
from kassa.operators.turnover import account_turnover
from kassa.operators.versions import repaired_versions
from kassa.plans.loading import open_warehouse
from kassa.plans.marts import HALF_YEAR, detail
from kassa.tables import ACCOUNTS, EXCHANGE_RATES

SUMS = ("debet", "credit")


def accounts_with_changes(accounts: tuple[DataFrame, DataFrame], rates: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``account_rk`` of the accounts whose turnover a repair can change; ids may repeat.

    Each pair is a history as stored and as repaired. An account is listed if the end
    of one of its versions, or of a rate of one of its currencies, was changed.
    """
    def changed(stored: DataFrame, repaired: DataFrame, key: str) -> DataFrame:
        # A stored NULL end equals none, so it counts as changed: it never matches a day.
        return stored.join(repaired, [key, "data_actual_date", "data_actual_end_date"], "left_anti").select(key)

    revalued = accounts[0].join(changed(*rates, "currency_rk"), "currency_rk", "left_semi").select("account_rk")
    return changed(*accounts, "account_rk").union(revalued)


def version_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose monthly turnover changes with repaired histories of accounts and rates.

    The repaired histories are stored as tables of their own, in which a NULL end means no end.
    """
    d = detail(spark, source_dir)
    wh = open_warehouse(spark, "repair", ())

    def repaired(rows: DataFrame, name: str, key: str) -> DataFrame:
        table = f"{wh.database('ds')}.{name}_repaired"
        repaired_versions(rows, key).write.option("path", f"{wh.root}/ds/{name}_repaired").saveAsTable(table)
        return spark.table(table).withColumn("data_actual_end_date", F.coalesce("data_actual_end_date", ts_literal(HALF_YEAR[1])))

    accounts, rates = repaired(d.accounts, ACCOUNTS.name, "account_rk"), repaired(d.rates, EXCHANGE_RATES.name, "currency_rk")
    changed = accounts_with_changes((d.accounts, accounts), (d.rates, rates))
    histories = {"stored": (d.accounts, d.rates), "repaired": (accounts, rates)}
    marts = [account_turnover(d.postings, versions.join(changed, "account_rk", "left_semi"), valued, *HALF_YEAR).withColumn("held", F.lit(held))
             for held, (versions, valued) in histories.items()]
    zero = F.lit(0).cast("decimal(38,12)")
    sums = marts[0].unionAll(marts[1]).groupBy(F.trunc("on_date", "month").alias("month"), "account_rk").agg(*[
        F.coalesce(F.sum(F.when(F.col("held") == held, F.col(f"{side}_amount_rub"))), zero).cast("decimal(38,12)").alias(f"{held}_{side}_rub")
        for side in SUMS for held in histories])
    return sums.where(" OR ".join(f"stored_{side}_rub != repaired_{side}_rub" for side in SUMS))
