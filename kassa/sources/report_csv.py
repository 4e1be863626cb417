"""Form 101 as comma-separated text: export for hand-off, import into the copy table.

A report has a line per ledger account at most, so it is written as one file with
one header. Otherwise the rules are those of every table's text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources.table_csv import READ_OPTIONS, import_table, logged, write_csv
from kassa.sources.warehouse import LogEntry, Warehouse, count_while_writing
from kassa.tables import REPORT_SCHEMA, REPORT_TEXT_LIMITS

REPORT_TABLE = "dm_f101_round_f"
COPY_TABLE = "dm_f101_round_f_v2"


def write_report_csv(rows: DataFrame, path: str) -> None:
    """Write report rows as one text file with a header into the folder ``path``."""
    write_csv(rows.select(*REPORT_SCHEMA.names).coalesce(1), path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """The exported file read back as text, one string column per report column."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in REPORT_SCHEMA.names])
    return spark.read.schema(schema).options(mode="FAILFAST", **READ_OPTIONS).csv(path)


def export_report(wh: Warehouse, path: str, table: str = REPORT_TABLE) -> LogEntry:
    """Export a report table to ``path`` and log the attempt with its row count."""
    def step() -> int:
        rows, counted = count_while_writing(wh.table("dm", table))
        write_report_csv(rows, path)
        return int(counted.get["rows"])

    return logged(wh, f"dm.{table}", "Export to csv", path, step)


def import_report(wh: Warehouse, path: str, table: str = COPY_TABLE, append: bool = False) -> LogEntry:
    """Load a report file into the copy table, all or nothing; with ``append`` its rows stay."""
    return import_table(wh, "dm", table, path, append, REPORT_TEXT_LIMITS)


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, ``rows``: rows of ``left`` not matched in ``right``.

    Repeats count (a row twice on the left and once on the right counts
    once); NULLs compare equal.
    """
    cols = left.columns
    a = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    b = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    cond = reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in cols])
    j = a.join(b, cond, "left")
    excess = F.greatest(F.col("__n") - F.coalesce("__m", F.lit(0)), F.lit(0))
    return j.agg(F.coalesce(F.sum(excess), F.lit(0)).cast("bigint").alias("rows"))
