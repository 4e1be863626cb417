"""Point-in-time matching against type-2 dimensions.

A dimension version is valid from its start to its end date, both inclusive;
a NULL end date never matches. Overlapping versions match together and so
repeat the joined row, as the detail tables store intervals as given.

Join strategy is left to the optimizer. The slices joined here (rates by
day, versions on a few report dates) are bounded by currencies and days, not
by posting volume. Spark broadcasts a side whose file size is under
``spark.sql.autoBroadcastJoinThreshold`` when planning, or whose measured size
is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` when running, else
keeps the shuffle join. No side is forced into a broadcast by a hint.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time())


def ts_literal(day: dt.date):
    return F.lit(midnight(day)).cast("timestamp_ntz")


def daily_rates(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rates expanded to one row per currency, day and valid rate row.

    Days run from ``first`` to ``last`` inclusive. The result is bounded by
    rate rows times days in the period, independent of the posting volume,
    and lets the posting side join on an equality key ``(currency_rk, day)``
    instead of a range on a low-cardinality currency key.
    """
    lo, hi = ts_literal(first), ts_literal(last)
    start = F.greatest(F.col("data_actual_date"), lo)
    end = F.least(F.col("data_actual_end_date"), hi)
    return (
        rates
        .where(F.col("data_actual_end_date").isNotNull()
               & (F.col("data_actual_date") <= hi)
               & (F.col("data_actual_end_date") >= lo))
        .select("currency_rk", "reduced_cource",
                F.explode(F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).alias("on_date"))
    )


def versions_on(dim: DataFrame, days: Sequence[dt.date], start: str, end: str,
                day_col: str = "report_day") -> DataFrame:
    """Each version valid on each of a few given days, with the day as ``day_col``.

    Built by exploding the list of days the version covers, so no row pairs
    are formed beyond the valid ones.
    """
    day_array = F.array(*[ts_literal(d) for d in days])
    covered = F.filter(day_array, lambda d: d.between(F.col(start), F.col(end)))
    return dim.select("*", F.explode(covered).alias(day_col))


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row DataFrames.

    The rows are stacked with the other parts' columns NULL and collapsed by
    one aggregation, so no join (and no cross product) is planned.
    """
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r, allowMissingColumns=True)
    cols = []
    for r in rows:
        cols += r.columns
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
