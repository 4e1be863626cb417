"""The per-key choice, typing and upsert on small staging rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from kassa.operators.cleanse import choose_latest, clean_feed, constraint_violations, raw_key_text, upsert_by_key
from kassa.tables import BALANCES, CURRENCIES, LEDGER_ACCOUNTS, POSTINGS


def staged(spark, spec, rows):
    return spark.createDataFrame(rows, spec.staging_schema)


def test_id_compared_as_text(spark):
    rows = [("10", "2024-01-05", "1", "2", "5", "5", 1),
            ("9", "2024-01-05", "1", "2", "7", "7", 1),
            ("11", "2024-1-5", "1", "3", "1", "1", 2),
            (None, "2024-01-05", "1", "2", "100", "100", 9)]   # dropped: id required
    got = clean_feed(staged(spark, POSTINGS, rows), POSTINGS).orderBy("debet_account_rk").collect()
    assert [(r.debet_account_rk, r.credit_amount) for r in got] == [(2, Decimal("7")),
                                                                      (3, Decimal("1"))]
    assert got[0].oper_date == dt.datetime(2024, 1, 5)


def test_null_id_wins_in_dimensions(spark):
    rows = [("5", "7", "2020-01-01", "2050-12-31", "840", "USD", 1),
            (None, "7", "2020-01-01", "2050-12-31", "978", "EUR", 1),
            ("5", "8", "2020-01-01", None, "0840", "US", 3)]
    got = {r.currency_rk: r for r in clean_feed(staged(spark, CURRENCIES, rows),
                                                CURRENCIES).collect()}
    assert got[7].currency_code == "978"
    assert got[8].currency_code == "084" and got[8].data_actual_end_date is None


def test_batch_breaks_id_ties_then_values(spark):
    rows = [("1", "31.1.2024", "5", "1", "10", 1),
            ("1", "31.01.2024", "6", "1", "11", 2),
            ("1", "31.1.2024", "5", "2", "30", 2),
            ("1", "31.1.2024", "5", None, "20", 2)]            # NULL sorts highest
    got = {r.account_rk: r for r in clean_feed(staged(spark, BALANCES, rows), BALANCES).collect()}
    assert got[5].currency_rk is None and got[5].balance_out == Decimal("20")
    assert got[6].balance_out == Decimal("11")


def test_typed_key_collision_fails(spark):
    rows = [("1", "2024-01-05", "1", "2", "5", "5", 1),
            ("2", "2024-01-05", "1.0", "2", "6", "6", 1)]
    with pytest.raises(Exception):
        clean_feed(staged(spark, POSTINGS, rows), POSTINGS).collect()


def test_key_collision_fails_whatever_is_read(spark):
    rows = [("1", "31.01.2024", "1", "2", "5", 1), ("2", "31.01.2024", "1.0", "2", "6", 1)]
    balances = clean_feed(staged(spark, BALANCES, rows), BALANCES)
    for columns in (["account_rk"], ["balance_out"]):
        with pytest.raises(Exception, match="share the typed key"):
            balances.select(*columns).collect()


def test_usual_raw_keys_are_not_carried(spark):
    rows = [("1", "31.01.2024", "5", "1", "10", 1), ("1", "31.1.2024", "6.0", "1", "11", 2)]
    chosen = choose_latest(staged(spark, BALANCES, rows), BALANCES, keep_order=True)
    got = {r.account_rk: (r["__raw_key"], r.text) for r in chosen.select("*", raw_key_text(BALANCES, "__raw_key").alias("text")).collect()}
    unusual = '{"on_date":"31.1.2024","account_rk":"6.0"}'
    assert got == {5: ("", '{"on_date":"31.01.2024","account_rk":"5"}'), 6: (unusual, unusual)}


def test_untypeable_kept_value_fails(spark):
    rows = [("1", "2024-01-05", "1", "2", "8736,00", "5", 1)]
    with pytest.raises(Exception):
        clean_feed(staged(spark, POSTINGS, rows), POSTINGS).collect()


def test_upsert_keeps_insert_only_columns(spark):
    def ledger(name, chapter, batch):
        values = {c.name: None for c in LEDGER_ACCOUNTS.columns}
        values.update(ledger_account="30102", start_date="2020-01-01",
                      ledger_account_name=name, chapter=chapter)
        return Row(id="1", **values, batch_no=batch)

    old = clean_feed(staged(spark, LEDGER_ACCOUNTS, [ledger("first", "А", 1)]), LEDGER_ACCOUNTS)
    new = clean_feed(staged(spark, LEDGER_ACCOUNTS, [ledger("second", "Б", 2)]), LEDGER_ACCOUNTS)
    merged = upsert_by_key(old, new, LEDGER_ACCOUNTS).collect()
    assert len(merged) == 1
    assert merged[0].ledger_account_name == "first" and merged[0].chapter == "Б"


def test_constraint_counts_report_every_rule(spark):
    rows = [("1", "2024-01-05", "1", "2", "5", "5", 1)]
    detail = clean_feed(staged(spark, POSTINGS, rows), POSTINGS)
    doubled = detail.unionByName(detail)
    got = {r.rule: r.violations for r in constraint_violations(doubled, POSTINGS).collect()}
    assert got == {"key_null": 0, "not_null": 0, "too_long": 0, "key_duplicate": 2}
