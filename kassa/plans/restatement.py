"""How deliveries changed what the warehouse held: posting revisions and restated reports."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.config import configure, new_warehouse_root
from kassa.operators.history import held_after, held_rows
from kassa.operators.report import DEFAULT
from kassa.operators.report import trial_balance as group_report
from kassa.plans.close import month_bounds
from kassa.plans.loading import open_warehouse
from kassa.plans.marts import MONTH_ENDS, TURNOVER_TABLE, lines_for, turnover_for
from kassa.plans.staging import FIRST_BATCH_DAY
from kassa.sources.feeds import Detail, read_raw
from kassa.tables import FEEDS, POSTINGS

LINE = ("dt", "plan", "num_sc", "a_p")
TOTALS = ("vitg", "oitga", "oitgp", "iitg")


def delivery_of(day: dt.date) -> int:
    """The delivery that carries a business date."""
    return (day - FIRST_BATCH_DAY).days + 1


def posting_revision_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of amounts that each posting has had, with the deliveries between which it held."""
    configure(spark)
    history = held_rows(read_raw(spark, source_dir, POSTINGS), POSTINGS)
    return history.select(*POSTINGS.key, "from_batch", "to_batch", *POSTINGS.non_key)


def stored_history(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The histories of all detail tables, written once so that any past state is a filter away."""
    root = new_warehouse_root(spark, "history")

    def write(name: str) -> DataFrame:
        rows = held_rows(read_raw(spark, source_dir, FEEDS[name]), FEEDS[name])
        if name == POSTINGS.name:
            # Scans can skip rows by a date, but not by a timestamp without a time zone.
            rows = rows.withColumn("day", F.to_date("oper_date"))
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        return dict(zip(FEEDS, pool.map(write, FEEDS)))


def month_of(history: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The stored histories, with only the postings of a day's month."""
    return history | {POSTINGS.name: history[POSTINGS.name].where(F.col("day").between(*month_bounds(day))).drop("day")}


def held_now(history: dict[str, DataFrame]) -> Detail:
    """The detail tables as all deliveries left them."""
    return Detail(lambda name: history[name].where("to_batch IS NULL").drop("from_batch", "to_batch"))


def latest_turnover(spark: SparkSession, history: dict[str, DataFrame]) -> DataFrame:
    """The half-year's turnover from all deliveries, stored as the mart.

    Each month is summed on its own, so that a task holds the accounts of one month's days, not of all.
    """
    wh = open_warehouse(spark, "restatement", (("dm", TURNOVER_TABLE),))
    for day in MONTH_ENDS:
        wh.append("dm", TURNOVER_TABLE, turnover_for(held_now(month_of(history, day)), month_bounds(day)))
    return wh.table("dm", TURNOVER_TABLE)


def report_after(history: dict[str, DataFrame], delivery: int, report_dates: list[dt.date],
                 period: tuple[dt.date, dt.date]) -> DataFrame:
    """Form 101 for the given dates, as computed after a delivery."""
    d = Detail(lambda name: held_after(history[name], delivery))
    return group_report(lines_for(d, turnover_for(d, period), report_dates), DEFAULT)


def compare_reports(first: DataFrame, now: DataFrame) -> DataFrame:
    """Each line of either report with its totals in both, and how it changed.

    Lines with the same date, chapter, account and side are summed. ``status`` is
    'added', 'removed', 'changed' or 'same'.
    """
    both = first.withColumn("held", F.lit("first")).unionByName(now.withColumn("held", F.lit("now")))
    kept = {name: F.col("held") == name for name in ("first", "now")}
    lines = both.groupBy(*LINE).agg(
        *[F.count_if(is_in).alias(f"in_{name}") for name, is_in in kept.items()],
        *[F.sum(F.when(is_in, F.col(total))).cast("decimal(33,4)").alias(f"{name}_{total}") for total in TOTALS for name, is_in in kept.items()])
    same = reduce(lambda a, b: a & b, [F.col(f"first_{total}").eqNullSafe(F.col(f"now_{total}")) for total in TOTALS])
    status = F.when(F.col("in_first") == 0, "added").when(F.col("in_now") == 0, "removed").when(same, "same").otherwise("changed")
    return lines.select(*LINE, status.alias("status"), *[f"{name}_{total}" for total in TOTALS for name in kept])


def report_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's Form 101 as closed on the day after the month, against the one from all deliveries."""
    configure(spark)
    history = stored_history(spark, source_dir)
    first = [report_after(month_of(history, day), delivery_of(day) + 1, [day], month_bounds(day)) for day in MONTH_ENDS]
    now = group_report(lines_for(held_now(history), latest_turnover(spark, history), MONTH_ENDS), DEFAULT)
    return compare_reports(reduce(DataFrame.unionByName, first), now)
