"""Raw feed profiles against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from kassa.plans import staging
from kassa.plans import staging_sql as sql

from helpers import assert_same_rows, duck

CASES = {
    "quality": (staging.staging_quality_report, sql.STAGING_QUALITY_REPORT_SQL),
    "id_order": (staging.id_order_disagreements, sql.ID_ORDER_DISAGREEMENTS_SQL),
    "superseded": (staging.superseded_staging_rows, sql.SUPERSEDED_STAGING_ROWS_SQL),
    "collisions": (staging.posting_key_collisions, sql.POSTING_KEY_COLLISIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_matches_sql(spark, data_root, folder, case):
    source = os.path.join(data_root, folder)
    query, statement = CASES[case]
    assert_same_rows(query(spark, source).collect(), duck(source).sql(statement).fetchall())
