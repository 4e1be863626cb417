"""The main queries against independent, row-by-row DuckDB statements."""

from __future__ import annotations

import os

import pytest

from kassa.plans import loading, marts
from kassa.plans import reference_sql as sql

from helpers import assert_same_rows, duck

CASES = {
    "postings": (loading.load_postings, sql.POSTINGS_DETAIL_SQL),
    "balances": (loading.load_balances, sql.BALANCES_DETAIL_SQL),
    "accounts": (loading.load_accounts, sql.ACCOUNTS_DETAIL_SQL),
    "currencies": (loading.load_currencies, sql.CURRENCIES_DETAIL_SQL),
    "rates": (loading.load_exchange_rates, sql.RATES_DETAIL_SQL),
    "ledgers": (loading.load_ledger_accounts, sql.LEDGERS_DETAIL_SQL),
    "january_turnover": (marts.account_turnover, sql.ACCOUNT_TURNOVER_SQL),
    "half_year_turnover": (marts.turnover_half_year, sql.TURNOVER_HALF_YEAR_SQL),
    "report_lines": (marts.trial_balance_account_lines, sql.TRIAL_BALANCE_ACCOUNT_LINES_SQL),
    "report": (marts.trial_balance, sql.TRIAL_BALANCE_SQL),
    "report_corrected": (marts.trial_balance_corrected, sql.TRIAL_BALANCE_CORRECTED_SQL),
    "period_turnover": (marts.turnover_for_period, sql.TURNOVER_FOR_PERIOD_SQL),
    "report_mid_month": (marts.trial_balance_mid_month, sql.TRIAL_BALANCE_MID_MONTH_SQL),
    "report_series": (marts.trial_balance_series, sql.TRIAL_BALANCE_SERIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_sql(spark, data_root, folder, case):
    source = os.path.join(data_root, folder)
    query, statement = CASES[case]
    got = query(spark, source).collect()
    expected = duck(source).sql(statement).fetchall()
    assert_same_rows(got, expected)
