"""Date parsing and calendar arithmetic on business dates.

Business dates are midnight ``timestamp_ntz`` values. Parsing runs in ANSI
mode, so text that is not a real date (``2024-02-31``) fails the query rather
than turning into NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.functions.util import as_column


def parse_date_iso(col: Column | str) -> Column:
    """Year-month-day text to a midnight timestamp; zero padding optional."""
    return F.to_timestamp_ntz(as_column(col), F.lit("yyyy-M-d"))


def parse_date_dmy(col: Column | str) -> Column:
    """Day.month.year text to a midnight timestamp; zero padding optional."""
    return F.to_timestamp_ntz(as_column(col), F.lit("d.M.yyyy"))


def month_start(col: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(as_column(col)), "month")


def previous_month_end(col: Column | str) -> Column:
    """Last day of the month before, as a date."""
    return F.date_sub(month_start(col), 1)


def month_end(col: Column | str) -> Column:
    """Last day of the month, as a date."""
    return F.last_day(F.to_date(as_column(col)))


def valid_on(day: Column | dt.date, start: Column | str, end: Column | str) -> Column:
    """``start <= day <= end``, both ends inclusive.

    A NULL end makes the test NULL, so an open-ended version never matches.
    """
    if isinstance(day, dt.date):
        day = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    return day.between(as_column(start), as_column(end))
