"""Warehouse upkeep: log ids, old versions, unchanged feeds and checks before publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kassa.plans.loading import fingerprint, load_changed_feeds, open_warehouse, raw_feeds
from kassa.plans.staging import publish_if_valid
from kassa.sources import warehouse
from kassa.sources.warehouse import LogEntry, Warehouse, now
from kassa.tables import CURRENCIES, EXCHANGE_RATES


@pytest.fixture
def wh(spark) -> Warehouse:
    return open_warehouse(spark, "upkeep")


def currencies(spark, *rows):
    return spark.createDataFrame([(key, None, None, code, None) for key, code in rows], CURRENCIES.detail_schema)


def test_writers_never_share_log_ids(spark, wh, monkeypatch):
    monkeypatch.setattr(warehouse, "LOG_IDS", 3)
    other = Warehouse(spark, wh.root, wh.namespace)
    for writer in (wh, other, wh, other, other):
        writer.log([LogEntry("ds.x", now(), now(), "Update finished")] * 2)
    ids = [row.id for row in wh.logs().collect()]
    assert len(ids) == 10 == len(set(ids))


def test_disk_use_stays_level(spark, wh):
    def versions() -> int:
        return len([name for name in os.listdir(f"{wh.root}/ds/{CURRENCIES.name}".removeprefix("file:")) if name.startswith("v")])

    sizes = []
    for i in range(6):
        wh.publish("ds", CURRENCIES.name, currencies(spark, (i, "840")))
        wh.remove_old_versions("ds", CURRENCIES.name)
        sizes.append(versions())
    assert sizes[-1] == sizes[-2] == sizes[-3] and [row.currency_rk for row in wh.table("ds", CURRENCIES.name).collect()] == [5]
    assert Warehouse(spark, wh.root, wh.namespace).remove_old_versions("ds", CURRENCIES.name, 0) == 0


def test_unchanged_feeds_are_skipped(spark, wh, small_dir):
    raw = {name: rows for name, rows in raw_feeds(spark, small_dir).items() if name in (CURRENCIES.name, EXCHANGE_RATES.name)}
    # Made up for the test: a rate that does not type stops one of the two feeds.
    broken = raw[EXCHANGE_RATES.name].withColumn("reduced_cource", F.lit("x"))
    steps = load_changed_feeds(wh, raw | {EXCHANGE_RATES.name: broken})
    assert sorted(step.status for step in steps) == ["Loading finished", "Loading finished", "Update failed", "Update finished"]
    stored = wh.location("ds", CURRENCIES.name)
    shuffled = {name: rows.orderBy(F.rand(1)) for name, rows in raw.items()}
    assert {step.table_name for step in load_changed_feeds(wh, shuffled)} == {f"source.{EXCHANGE_RATES.name}", f"ds.{EXCHANGE_RATES.name}"}
    assert load_changed_feeds(wh, raw) == [] and wh.location("ds", CURRENCIES.name) == stored
    assert fingerprint(raw[CURRENCIES.name].unionAll(raw[CURRENCIES.name].limit(1))) != fingerprint(raw[CURRENCIES.name])


def test_broken_rules_block_publication(spark, wh):
    assert {rule: n for _, rule, n in publish_if_valid(wh, CURRENCIES, currencies(spark, (1, "840")).fillna("", ["code_iso_char"])
                                                       .withColumn("data_actual_date", F.lit("2024-01-01").cast("timestamp_ntz")))} == {
        "key_null": 0, "key_duplicate": 0, "not_null": 0, "too_long": 0}
    # Made up for the test: a repeated key without its date, and a code that is too long.
    found = publish_if_valid(wh, CURRENCIES, currencies(spark, (2, "840"), (2, "8400")))
    assert {rule: n for _, rule, n in found} == {"key_null": 2, "key_duplicate": 2, "not_null": 0, "too_long": 1}
    assert [row.currency_rk for row in wh.table("ds", CURRENCIES.name).collect()] == [1]
