"""Warehouse jobs: all-or-nothing publishing, audit rows, CSV hand-off, file staging."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from kassa.plans.loading import open_warehouse, run_detail_load, stage_rows
from kassa.plans.refresh import changed_days
from kassa.sources.feeds import read_raw
from kassa.sources.report_csv import (
    COPY_TABLE,
    import_report,
)
from kassa.tables import  POSTINGS


def test_failed_load_leaves_table_and_logs(spark, small_dir):
    wh = open_warehouse(spark, "test")
    raw = read_raw(spark, small_dir, POSTINGS)
    stage_rows(wh, POSTINGS, raw.where(F.col("batch_no") <= 10))
    assert run_detail_load(wh, POSTINGS).status == "Update finished"
    before = wh.table("ds", POSTINGS.name).count()
    # Made up for the test: a row whose date does not exist.
    bad = spark.createDataFrame([("1", "2024-02-31", "1", "2", "1", "1", 11)],
                                POSTINGS.staging_schema)
    stage_rows(wh, POSTINGS, bad)
    entry = run_detail_load(wh, POSTINGS)
    assert entry.status == "Update failed" and entry.rows_count is None
    assert entry.error_message
    assert wh.table("ds", POSTINGS.name).count() == before
    logs = wh.logs().orderBy("id").collect()
    assert [r.status for r in logs] == ["Loading finished", "Update finished",
                                        "Loading finished", "Update failed"]


def test_bad_report_file_keeps_copy(spark, small_dir):
    wh = open_warehouse(spark, "test")
    folder = tempfile.mkdtemp(prefix="report-")
    path = os.path.join(folder, "f101.csv")
    header = ",".join(["regn", "plan", "num_sc", "a_p", "vr", "vv", "vitg", "ora", "ova",
                       "oitga", "orp", "ovp", "oitgp", "ir", "iv", "iitg", "dt", "priz"])
    good = "1481,А,30102,1,1,2,3.0000,4,5,9.0000,6,7,13.0000,8,9,17.0000,2024-01-31,1"
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + good + "\n")
    assert import_report(wh, path).rows_count == 1
    # Made up for the test: num_sc longer than five characters.
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + good.replace("30102", "301020") + "\n")
    entry = import_report(wh, path)
    assert entry.rows_count is None
    assert wh.table("dm", COPY_TABLE).collect()[0].num_sc == "30102"


NAMES = ["my feed.csv", "100% done.csv", "лист [1].csv", "a+b.csv", "{x}*.csv"]


def test_changed_days_are_those_whose_postings_differ(spark):
    def held(*rows):
        days = [(dt.datetime(2024, 1, day), account, 2, amount, amount) for day, account, amount in rows]
        return spark.createDataFrame([(*r[:3], Decimal(r[3]), Decimal(r[4])) for r in days], POSTINGS.detail_schema)

    old = held((1, 5, 10), (1, 6, 20), (2, 5, 10), (3, 5, 10), (4, 5, 10), (4, 6, 20))
    new = held((1, 6, 20), (1, 5, 10), (2, 5, 11), (3, 5, 10), (3, 6, 10), (4, 5, 10), (5, 5, 10))
    assert sorted(changed_days(old, new)) == [dt.date(2024, 1, day) for day in (2, 3, 4, 5)]
