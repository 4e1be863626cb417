"""Interval helpers against brute force on generated versions."""

from __future__ import annotations

import datetime as dt
import random

from kassa.operators.overlaps import overlapping_pairs

BASE = dt.datetime(2024, 1, 1)


def random_versions(seed: int, entities: int = 6, per_entity: int = 7):
    rng = random.Random(seed)
    rows = []
    for e in range(entities):
        starts = rng.sample(range(0, 60), per_entity)
        for s in starts:
            end = None if rng.random() < 0.1 else s + rng.randint(-2, 15)
            rows.append((e, BASE + dt.timedelta(days=s),
                         None if end is None else BASE + dt.timedelta(days=end),
                         rng.choice(["A", "P", "x"])))
    return rows


SCHEMA = "account_rk bigint, data_actual_date timestamp_ntz, " \
         "data_actual_end_date timestamp_ntz, char_type string"


def test_overlapping_pairs_match_brute_force(spark):
    for seed in range(3):
        rows = random_versions(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = sorted(tuple(r) for r in overlapping_pairs(
            df, "account_rk", "data_actual_date", "data_actual_end_date").collect())
        expected = []
        for a in rows:
            for b in rows:
                if a[0] != b[0] or a[1] >= b[1] or a[2] is None or b[2] is None:
                    continue
                lo, hi = max(a[1], b[1]), min(a[2], b[2])
                if lo <= hi and a[1] <= a[2] and b[1] <= b[2]:
                    expected.append((a[0], a[1], b[1], (hi - lo).days + 1))
        assert got == sorted(expected)
