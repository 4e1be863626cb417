"""Turnover and Form 101 on a small ledger whose results were worked out by hand.

The ledger is made up. Currency 840 has rate 50 in the first half of January and 60 in the second; the others have
no rate. All versions are valid throughout the month.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kassa.operators.cleanse import clean_feed
from kassa.operators.report import CORRECTED, DEFAULT, account_lines, trial_balance
from kassa.operators.turnover import account_turnover
from kassa.tables import ACCOUNTS, BALANCES, CURRENCIES, EXCHANGE_RATES, LEDGER_ACCOUNTS, POSTINGS

FIRST, LAST = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
VALID = {"data_actual_date": "2018-01-01", "data_actual_end_date": "2050-12-31"}
# Account, ledger account, side, currency, balance at the year's end.
BOOK = [(1, "30110", "A", "643", "10000"), (2, "30110", "A", "840", "100"), (3, "30111", "P", "643", "2500"),
        (4, "30220", "P", "978", "700"), (5, "30109", "P", "643", "50000")]
# Date, credited and debited account, both amounts.
MOVES = [("2018-01-09", "5", "1", "3000", "3000"), ("2018-01-15", "1", "2", "1000", "20"), ("2018-01-15", "4", "5", "30", "2100")]

TURNOVER = {(9, 1): (0, 3000), (9, 5): (3000, 0), (15, 1): (1000, 0), (15, 2): (0, 1000), (15, 4): (30, 0), (15, 5): (0, 2100)}
REPORT = {
    DEFAULT: """30109 2 100 0 100 2 0 2.1 3 0 3 101 0 101
                30110 1 20 6 26 3 1 4 1 0 1 22 7 29
                30111 2 2 0 2.5 0 0 0 0 0 0 0 0 0
                30220 2 0 - - 0 0 0 0 0 0.03 0 0 0""",
    CORRECTED: """30109 2 50 0 50 2 0 2.1 3 0 3 51 0 51
                  30110 1 10 6 16 3 1 4 1 0 1 12 7 19
                  30111 2 2 0 2.5 0 0 0 0 0 0 2 0 2
                  30220 2 0 - - 0 0 0 0 0 0.03 0 0 0""",
}


@pytest.fixture(scope="module")
def ledger(spark) -> dict:
    def feed(spec, rows: list[dict]):
        names = spec.staging_schema.names
        return clean_feed(spark.createDataFrame([tuple({"id": "1", "batch_no": 1, **row}.get(n) for n in names) for row in rows],
                                                spec.staging_schema), spec)

    rates = [("2018-01-01", "2018-01-15", "50"), ("2018-01-16", "2018-01-31", "60")]
    return {
        "accounts": feed(ACCOUNTS, [VALID | {"account_rk": str(a), "account_number": f"{prefix}{currency}0{a:011d}", "char_type": side,
                                             "currency_rk": currency, "currency_code": currency} for a, prefix, side, currency, _ in BOOK]),
        "currencies": feed(CURRENCIES, [VALID | {"currency_rk": code, "currency_code": code} for code in ("643", "840", "978")]),
        "ledgers": feed(LEDGER_ACCOUNTS, [{"chapter": "А", "ledger_account": prefix, "start_date": "2018-01-01", "end_date": "2050-12-31"}
                                          for prefix in sorted({row[1] for row in BOOK})]),
        "rates": feed(EXCHANGE_RATES, [{"data_actual_date": a, "data_actual_end_date": b, "currency_rk": "840", "reduced_cource": rate}
                                       for a, b, rate in rates]),
        "balances": feed(BALANCES, [{"on_date": "31.12.2017", "account_rk": str(a), "currency_rk": currency, "balance_out": balance}
                                    for a, _, _, currency, balance in BOOK]),
        "postings": feed(POSTINGS, [dict(zip(POSTINGS.column_names, row)) for row in MOVES]),
    }


@pytest.fixture(scope="module")
def turnover(ledger):
    return account_turnover(ledger["postings"], ledger["accounts"], ledger["rates"], FIRST, LAST)


def test_turnover(turnover):
    rows = turnover.collect()
    assert {(r.on_date.day, r.account_rk): (r.credit_amount_rub, r.debet_amount_rub) for r in rows} == TURNOVER
    assert all(r.credit_amount_rub_ths * 1000 == r.credit_amount_rub and r.debet_amount_rub_ths * 1000 == r.debet_amount_rub for r in rows)


@pytest.mark.parametrize("mode", [DEFAULT, CORRECTED])
def test_report(ledger, turnover, mode):
    lines = account_lines(*[ledger[name] for name in ("accounts", "currencies", "ledgers", "rates", "balances")], turnover, [LAST])
    got = [tuple(row) for row in trial_balance(lines, mode).orderBy("num_sc").collect()]
    expected = [(1481, "А", number, side, *[None if x == "-" else Decimal(x) for x in values], LAST, 1)
                for number, side, *values in (line.split() for line in REPORT[mode].splitlines())]
    assert got == expected
