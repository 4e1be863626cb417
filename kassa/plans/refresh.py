"""Refreshing the turnover mart after a new delivery, one day at a time.

The mart is kept partitioned by day. After a posting load, the days whose
detail rows were inserted or changed are found by comparing the new detail
version with the one it replaced; only those days are recomputed, and they
are published together. Untouched days keep their stored files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.temporal import ts_literal
from kassa.operators.turnover import account_turnover
from kassa.plans.loading import open_warehouse, run_detail_load, stage_rows
from kassa.plans.marts import HALF_YEAR
from kassa.sources.feeds import read_raw
from kassa.sources.periods import PeriodTable
from kassa.sources.warehouse import Warehouse
from kassa.streaming.postings import DAY, TURNOVER_STATE_SCHEMA
from kassa.tables import FEEDS, LOAD_ORDER, POSTINGS

# Deliveries loaded before the refresh; the rest arrive as the new delivery.
INITIAL_BATCHES = 150


def days_of(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every day from ``first`` to ``last``."""
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def changed_days(old: DataFrame, new: DataFrame) -> list:
    """Posting days whose rows in ``new`` are not those in ``old``.

    Each day is compared by its number of rows and two sums of 64-bit hashes of
    them, so no posting is shuffled. Columns of postings are never NULL.
    """
    def by_day(rows: DataFrame) -> DataFrame:
        hashes = [F.xxhash64(F.lit(seed), *POSTINGS.column_names).cast("decimal(38,0)") for seed in (1, 2)]
        return rows.groupBy(F.to_date("oper_date").alias("day")).agg(F.count("*"), *[F.sum(h) for h in hashes])

    return [r["day"] for r in by_day(new).subtract(by_day(old)).collect()]


def refresh_days(wh: Warehouse, mart: PeriodTable, days: list, period=HALF_YEAR) -> None:
    """Recompute the mart's rows for ``days`` from the stored detail tables."""
    first, last = period
    days = [d for d in days if first <= d <= last]
    if not days:
        return
    # Compared with midnights, not as dates, so that the scan can skip other days.
    postings = wh.table("ds", POSTINGS.name).where(F.col("oper_date").isin([ts_literal(d) for d in days]))
    rows = account_turnover(postings, wh.table("ds", "md_account_d"),
                            wh.table("ds", "md_exchange_rate_d"), min(days), max(days))
    mart.replace(rows.withColumn(DAY, F.to_date("on_date")), days)


def turnover_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load 150 deliveries and build the mart, then load the rest and refresh it."""
    wh = open_warehouse(spark, "refresh")
    mart = PeriodTable(spark, f"{wh.root}/dm/turnover_by_day", TURNOVER_STATE_SCHEMA, DAY)
    for name in LOAD_ORDER:
        raw = read_raw(spark, source_dir, FEEDS[name])
        if name == POSTINGS.name:
            raw = raw.where(F.col("batch_no") <= INITIAL_BATCHES)
        stage_rows(wh, FEEDS[name], raw)
        run_detail_load(wh, FEEDS[name])
    d = {n: wh.table("ds", n) for n in FEEDS}
    first = account_turnover(d[POSTINGS.name], d["md_account_d"], d["md_exchange_rate_d"],
                             *HALF_YEAR)
    mart.replace(first.withColumn(DAY, F.to_date("on_date")), days_of(*HALF_YEAR))
    old = spark.read.parquet(wh.location("ds", POSTINGS.name))
    late = read_raw(spark, source_dir, POSTINGS).where(F.col("batch_no") > INITIAL_BATCHES)
    stage_rows(wh, POSTINGS, late)
    entry = run_detail_load(wh, POSTINGS)
    if entry.status != "Update finished":
        raise RuntimeError(f"posting load failed: {entry.error_message}")
    refresh_days(wh, mart, changed_days(old, wh.table("ds", POSTINGS.name)))
    return mart.rows().drop(DAY)
