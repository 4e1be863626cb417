"""Sketch, quantile, sample and full-load results against brute force."""

from __future__ import annotations

import math

from kassa.plans import loading, monitoring
from kassa.plans import reference_sql as ref
from kassa.plans.analysis_sql import DETAIL_CTES, turnover_body

from helpers import duck

HALF = f"WITH {DETAIL_CTES}, {turnover_body('2024-01-01', '2024-06-30')}"


def test_active_account_estimates(spark, small_dir):
    exact = dict(((m, p), n) for m, p, n in duck(small_dir).sql(HALF + """
        SELECT CAST(date_trunc('month', t.on_date) AS DATE) AS month,
               substr(CAST(a.account_number AS VARCHAR), 1, 5) AS num_sc,
               COUNT(DISTINCT t.account_rk)
        FROM turnover t JOIN accounts a ON a.account_rk = t.account_rk
         AND CAST(last_day(t.on_date) AS TIMESTAMP) BETWEEN a.data_actual_date AND a.data_actual_end_date
        GROUP BY 1, 2""").fetchall())
    got = {(r.month, r.num_sc): r.est_accounts
           for r in monitoring.approx_active_accounts(spark, small_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_leg_quantiles_rank_within_one_percent(spark, small_dir):
    legs = duck(small_dir).sql(HALF.replace("turnover AS (", "unused AS (") + """
        SELECT CAST(date_trunc('month', l.on_date) AS DATE), CASE WHEN l.credit_amount IS NULL
               THEN 'debit' ELSE 'credit' END,
               CAST(COALESCE(l.credit_amount, l.debet_amount) * COALESCE(r.reduced_cource, 1) AS DOUBLE)
        FROM legs l JOIN accounts a ON a.account_rk = l.account_rk
         AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
        LEFT JOIN rates r ON r.currency_rk = a.currency_rk
         AND l.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date""").fetchall()
    groups: dict = {}
    for m, side, v in legs:
        groups.setdefault((m, side), []).append(v)
    rows = monitoring.posting_amount_quantiles(spark, small_dir).collect()
    assert {(r.month, r.side) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r.month, r.side)])
        n = len(values)
        assert r.n_legs == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert values[0] <= v <= values[-1]
            below = sum(1 for x in values if x < v)
            assert abs(below - q * n) <= 0.01 * n + 1


def test_audit_sample_is_reproducible_and_sized(spark, small_dir):
    first = monitoring.audit_posting_sample(spark, small_dir).collect()
    again = monitoring.audit_posting_sample(spark, small_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    keys = [(r.oper_date, r.credit_account_rk, r.debet_account_rk) for r in first]
    assert len(keys) == len(set(keys))
    loaded = {tuple(r[:5]): r for r in duck(small_dir).sql(ref.POSTINGS_DETAIL_SQL).fetchall()}
    for r in first:
        assert tuple(r[1:]) in loaded
    per_month: dict = {}
    for k in loaded:
        m = k[0].date().replace(day=1)
        per_month[m] = per_month.get(m, 0) + 1
    drawn: dict = {}
    for r in first:
        drawn[r.sample_month] = drawn.get(r.sample_month, 0) + 1
    for m, n in per_month.items():
        expected = 0.01 * n
        assert abs(drawn.get(m, 0) - expected) <= 4 * math.sqrt(expected) + 2


def test_full_load_logs_every_step(spark, small_dir):
    rows = {r.table_name: r for r in loading.warehouse_load(spark, small_dir).collect()}
    con = duck(small_dir)
    detail = {"ft_posting_f": ref.POSTINGS_DETAIL_SQL, "ft_balance_f": ref.BALANCES_DETAIL_SQL,
              "md_account_d": ref.ACCOUNTS_DETAIL_SQL, "md_currency_d": ref.CURRENCIES_DETAIL_SQL,
              "md_exchange_rate_d": ref.RATES_DETAIL_SQL,
              "md_ledger_account_s": ref.LEDGERS_DETAIL_SQL}
    assert len(rows) == 12
    for name, statement in detail.items():
        staged, loaded = rows[f"source.{name}"], rows[f"ds.{name}"]
        assert staged.status == "Loading finished" and staged.error_message is None
        assert staged.rows_count == con.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
        assert loaded.status == "Update finished"
        assert loaded.rows_count == con.sql(f"SELECT COUNT(*) FROM ({statement})").fetchall()[0][0]
