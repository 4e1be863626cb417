"""Statements, balance ages, restated reports and posting revisions against plain computations over the loaded rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from helpers import canonical, duck
from kassa.operators.history import held_after, held_rows
from kassa.plans import reference_sql as sql
from kassa.plans import repair, restatement
from kassa.tables import CURRENCIES, FEEDS, POSTINGS

ZERO = Decimal(0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("this copy of the feeds is not there")
    return path


class Loaded:
    """The detail rows as tuples, and lookups written as loops."""

    def __init__(self, folder: str):
        con = duck(folder)
        self.postings = con.sql(f"SELECT oper_date::DATE, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ({sql.POSTINGS_DETAIL_SQL})").fetchall()
        versions = con.sql("SELECT account_rk, data_actual_date::DATE, data_actual_end_date::DATE, account_number, char_type, currency_rk "
                           f"FROM ({sql.ACCOUNTS_DETAIL_SQL}) ORDER BY 1, 2").fetchall()
        self.versions = defaultdict(list)
        for account, *version in versions:
            self.versions[account].append(version)
        self.start = dict(con.sql(f"SELECT account_rk, balance_out FROM ({sql.BALANCES_DETAIL_SQL}) WHERE on_date::DATE = '2023-12-31'").fetchall())
        self.rates = con.sql("SELECT data_actual_date::DATE, data_actual_end_date::DATE, currency_rk, reduced_cource "
                             f"FROM ({sql.RATES_DETAIL_SQL}) ORDER BY 1").fetchall()

    def version(self, account, day):
        return next((v for v in self.versions[account] if v[0] <= day and v[1] is not None and day <= v[1]), None)

    def legs(self):
        for day, credit, debet, credited, debited in self.postings:
            yield day, debet, "debet", credit, debited
            yield day, credit, "credit", debet, credited

    def sign(self, account, side):
        char_type = self.versions[account][-1][3] if self.versions[account] else None
        return {("A", "debet"): 1, ("A", "credit"): -1, ("P", "debet"): -1, ("P", "credit"): 1}.get((char_type, side))


@pytest.fixture(scope="module")
def loaded(folder) -> Loaded:
    return Loaded(folder)


def test_version_history_repair(spark, folder, loaded):
    def repaired(versions: list[tuple]) -> list[tuple]:
        """Versions as (start, end, value): each ends the day before the next."""
        ends = [later[0] - dt.timedelta(days=1) for later in versions[1:]] + [versions[-1][1] or dt.date.max]
        return [(start, end, value) for (start, _, value), end in zip(versions, ends)]

    accounts = {account: [(v[0], v[1], v[4]) for v in versions] for account, versions in loaded.versions.items() if versions}
    rates = defaultdict(list)
    for start, end, currency, rate in loaded.rates:
        rates[currency].append((start, end, rate))
    sums = defaultdict(lambda: [ZERO] * 4)
    for i, (by_account, by_currency) in enumerate((
            (accounts, rates), *[({k: repaired(v) for k, v in accounts.items()}, {k: repaired(v) for k, v in rates.items()})])):
        for day, account, side, _, amount in loaded.legs():
            for a, b, currency in by_account.get(account, []):
                if a <= day and b is not None and day <= b:
                    valid = [rate for start, end, rate in by_currency.get(currency, []) if start <= day and end is not None and day <= end]
                    for rate in valid or [None]:
                        sums[day.replace(day=1), account][i + 2 * (side == "credit")] += amount * (1 if rate is None else rate)
    expected = [(*key, *row) for key, row in sums.items() if row[0] != row[1] or row[2] != row[3]]
    assert canonical(repair.version_history_repair(spark, folder).collect()) == canonical(expected)


def test_only_accounts_with_changed_histories_are_compared(spark):
    def held(key: str, *rows) -> DataFrame:
        dated = [(*row[:1], *(day and dt.datetime(2024, 1, day) for day in row[1:3]), *row[3:]) for row in rows]
        columns = f"{key} bigint, data_actual_date timestamp_ntz, data_actual_end_date timestamp_ntz"
        return spark.createDataFrame(dated, columns + (", currency_rk bigint" if key == "account_rk" else ""))

    # Account 1 has a gap, 2 no end, 3 a currency whose rates have a gap, 4 nothing to repair, 5 no currency.
    accounts = [held("account_rk", (1, 1, first_end, 7), (1, 9, 31, 7), (2, 1, last_end, 7), (3, 1, 31, 8), (4, 1, 9, 7), (4, 10, 31, 7), (5, 1, 31, None))
                for first_end, last_end in ((5, None), (8, 31))]
    rates = [held("currency_rk", (7, 1, 31), (8, 1, end), (8, 9, 31)) for end in (5, 8)]
    changed = repair.accounts_with_changes(tuple(accounts), tuple(rates))
    assert {row.account_rk for row in changed.collect()} == {1, 2, 3}


def loaded_up_to(folder: str, batch: int):
    con = duck(folder)
    for name in FEEDS:
        con.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet' WHERE batch_no <= {batch}")
    return con


def test_posting_revisions_give_every_past_table(spark, folder):
    history = restatement.posting_revision_history(spark, folder).cache()
    for batch in (1, 45, 120, 183):
        held = held_after(history, batch).select(*POSTINGS.column_names).collect()
        assert canonical(held) == canonical(loaded_up_to(folder, batch).sql(sql.POSTINGS_DETAIL_SQL).fetchall())
    runs = defaultdict(list)
    for row in history.collect():
        runs[row[:3]].append(tuple(row)[3:])
    assert max(map(len, runs.values())) > 1
    for held in runs.values():
        held.sort()
        assert held[-1][1] is None
        for earlier, later in zip(held, held[1:]):
            assert earlier[1] == later[0] - 1 and earlier[2:] != later[2:]


def test_history_of_returning_and_resent_values(spark):
    # Made up for the test: a rate code that changes, returns, and is sent again; one row never wins.
    rows = [("5", "7", "2024-01-01", None, "840", None, 1), ("6", "7", "2024-01-01", None, "841", None, 2), ("7", "7", "2024-01-01", None, "840", None, 4),
            ("8", "7", "2024-01-01", None, "840", None, 6), ("1", "7", "2024-01-01", "no date", "842", None, 8)]
    history = held_rows(spark.createDataFrame(rows, CURRENCIES.staging_schema), CURRENCIES)
    assert sorted((r.from_batch, r.to_batch, r.currency_code) for r in history.collect()) == [(1, 1, "840"), (2, 3, "841"), (4, None, "840")]
    clash = [("1", "7", "2024-01-01", None, "840", None, 1), ("1", "7.0", "2024-01-01", None, "840", None, 2)]
    with pytest.raises(Exception, match="share the typed key"):
        held_rows(spark.createDataFrame(clash, CURRENCIES.staging_schema), CURRENCIES).collect()


def test_report_restatement(spark, folder):
    def totals(rows) -> dict:
        found = defaultdict(lambda: [None] * 4)
        for row in rows:
            line = found[row["dt"], row["plan"], row["num_sc"], row["a_p"]]
            for i, name in enumerate(restatement.TOTALS):
                if row[name] is not None:
                    line[i] = (line[i] or ZERO) + row[name]
        return found

    def report(con) -> list[dict]:
        result = con.sql(sql.TRIAL_BALANCE_SERIES_SQL)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    now = totals(report(duck(folder)))
    first = {}
    for day in restatement.MONTH_ENDS:
        first |= totals([row for row in report(loaded_up_to(folder, (day - dt.date(2024, 1, 1)).days + 2)) if row["dt"] == day])
    expected = []
    for line in first.keys() | now.keys():
        a, b = first.get(line), now.get(line)
        status = "added" if a is None else "removed" if b is None else "same" if a == b else "changed"
        expected.append((*line, status, *[x for pair in zip(a or [None] * 4, b or [None] * 4) for x in pair]))
    assert Counter(row[4] for row in expected)["changed"] > 0
    assert canonical(restatement.report_restatement(spark, folder).collect()) == canonical(expected)
