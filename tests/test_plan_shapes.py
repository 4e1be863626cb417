"""Plan shapes the design relies on, read from ``explain`` output."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from kassa.operators.cleanse import clean_feed, upsert_by_key
from kassa.plans import loading, marts, monitoring, quality, repair, restatement, staging
from kassa.sources.feeds import read_raw
from kassa.tables import POSTINGS


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LAZY_QUERIES = [
    marts.turnover_for_period, marts.trial_balance_account_lines,
    
    
    
    quality.account_version_gaps, quality.posting_leg_imbalance, quality.orphan_posting_legs,
    quality.rate_gap_days, quality.overlapping_versions, quality.report_coverage,
    quality.trial_balance_changes,
    
    staging.staging_quality_report, staging.superseded_staging_rows,
    monitoring.approx_active_accounts, monitoring.posting_amount_quantiles,
    monitoring.fx_revaluation,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_cross_products(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_required_columns_filter_reaches_the_posting_scan(spark, small_dir):
    plan = plan_of(marts.turnover_for_period(spark, small_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("IsNotNull(oper_date)" in line and "IsNotNull(debet_amount)" in line
               for line in pushed)


def test_reloaded_tables_are_compared_without_joins(spark, small_dir):
    compared = loading.load_rerun_idempotent(spark, small_dir)
    assert "Join" not in plan_of(compared)
    assert all(row.rows_equal and row.row_count for row in compared.collect())


def test_an_upsert_reads_the_new_rows_once(spark, small_dir):
    new = clean_feed(read_raw(spark, small_dir, POSTINGS), POSTINGS)
    old = spark.createDataFrame(new.limit(1).collect(), POSTINGS.detail_schema)
    plan = plan_of(upsert_by_key(old, new, POSTINGS, flag="is_new"))
    assert sum(line.startswith("ReadSchema") for line in plan.splitlines()) == 1


def test_posting_revisions_are_shuffled_once(spark, small_dir):
    plan = plan_of(restatement.posting_revision_history(spark, small_dir))
    assert sum(line.startswith("Arguments: hashpartitioning") for line in plan.splitlines()) == 1


def test_repaired_turnover_leaves_out_unchanged_accounts(spark, small_dir):
    # Once for the stored and once for the repaired versions, besides the lookup of revalued accounts.
    plan = plan_of(repair.version_history_repair(spark, small_dir))
    assert sum(line.startswith("Join type: LeftSemi") for line in plan.splitlines()) >= 2


def test_latest_turnover_is_summed_month_by_month(spark, small_dir):
    history = restatement.stored_history(spark, small_dir)
    february = plan_of(restatement.month_of(history, dt.date(2024, 2, 29))[POSTINGS.name])
    assert "GreaterThanOrEqual(day,2024-02-01), LessThanOrEqual(day,2024-02-29)" in february
    by_month = restatement.latest_turnover(spark, history)
    at_once = marts.turnover_for(restatement.held_now(history), marts.HALF_YEAR)
    assert by_month.exceptAll(at_once).isEmpty() and at_once.exceptAll(by_month).isEmpty()
