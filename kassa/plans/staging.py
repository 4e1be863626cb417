"""Profiles of the raw staging feeds: what the per-key choice keeps and drops.

The loads keep one row per raw key and silently absorb repeats, corrections
and NULL-keyed rows. These queries make that visible. Grouping is by the raw
key texts, exactly as the load groups them; group sizes are bounded by the
re-sends of one key, not by the feed size.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.operators.cleanse import (
    choice_order,
    clean_feed,
    constraint_violations,
    require_not_null,
    types_ok,
)
from kassa.operators.temporal import side_by_side
from kassa.plans.loading import open_warehouse
from kassa.sources.feeds import read_raw
from kassa.sources.warehouse import Warehouse
from kassa.tables import FEEDS, LOAD_ORDER, POSTINGS, FeedSpec

# Business date of batch 1; batch k carries the day FIRST_BATCH_DAY + k - 1.
FIRST_BATCH_DAY = dt.date(2024, 1, 1)


def _desc_order(spec: FeedSpec) -> list[Column]:
    """The load's per-key preference as a window ordering, best row first."""
    order = [F.col("id").desc_nulls_first(), F.col("batch_no").desc()]
    order += [F.col(c).desc_nulls_first() for c in spec.non_key]
    return order


def posting_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw posting keys with several distinct amount pairs, and the debit amount lost.

    Amount pairs are first collapsed per key (with the best row of each pair),
    then per key, so both aggregations combine map-side.
    """
    spec = POSTINGS
    f = require_not_null(read_raw(spark, source_dir, spec), spec)
    key = list(spec.key)
    pairs = f.groupBy(*key, "credit_amount", "debet_amount").agg(
        F.count(F.lit(1)).alias("n"), F.max(choice_order(spec)).alias("best"))
    groups = pairs.groupBy(*key).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.col("debet_amount").try_cast("decimal(19,4)")).alias("all_debet"),
        F.max("best").alias("kept"))
    lost = (F.col("all_debet")
            - F.col("kept.debet_amount").try_cast("decimal(19,4)")).cast("decimal(38,4)")
    return (groups.where(F.col("n_distinct") >= 2)
                  .select(*key, "n_rows", "n_distinct", lost.alias("lost_debet")))


def late_posting_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw posting rows per month and delivery lag in batches after their date."""
    raw = read_raw(spark, source_dir, POSTINGS)
    day = F.to_date(F.try_to_timestamp(F.col("oper_date"), F.lit("yyyy-M-d")))
    lag = F.col("batch_no") - 1 - F.datediff(F.col("day"), F.lit(FIRST_BATCH_DAY))
    return (raw.select(day.alias("day"), "batch_no")
               .where(F.col("day").isNotNull())
               .groupBy(F.trunc("day", "month").alias("month"), lag.cast("int").alias("lag_days"))
               .agg(F.count(F.lit(1)).alias("n_rows")))


def superseded_staging_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every filtered raw posting row that lost the per-key choice, beside the winner."""
    spec = POSTINGS
    f = require_not_null(read_raw(spark, source_dir, spec), spec)
    key = list(spec.key)
    ranked = Window.partitionBy(*key).orderBy(*_desc_order(spec))
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w = f.select(
        "*", F.row_number().over(ranked).alias("rn"),
        F.first("id").over(whole).alias("win_id"),
        F.first("batch_no").over(whole).alias("win_batch_no"),
        F.first("credit_amount").over(whole).alias("win_credit_amount"),
        F.first("debet_amount").over(whole).alias("win_debet_amount"))
    same = ((F.col("credit_amount") == F.col("win_credit_amount"))
            & (F.col("debet_amount") == F.col("win_debet_amount")))
    return (w.where(F.col("rn") > 1)
             .select(*key, "id", "batch_no", "credit_amount", "debet_amount", "win_id",
                     "win_batch_no", "win_credit_amount", "win_debet_amount",
                     same.alias("same_values")))


def _numeric_choice(spec: FeedSpec) -> Column:
    fields = [F.col("id").cast("decimal(38,0)").alias("id_num"),
              F.col("batch_no").alias("batch_no")]
    for name in spec.non_key:
        fields += [F.col(name).isNull().alias(f"{name}__null"), F.col(name).alias(name)]
    return F.struct(*fields, F.col("id").alias("id"))


def id_disagreements_of(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw keys of one feed whose winner differs between text and numeric id order."""
    f = require_not_null(raw, spec).where(F.col("id").rlike("^[0-9]+$"))
    g = f.groupBy(*spec.key).agg(F.max(choice_order(spec)).alias("t"),
                                 F.max(_numeric_choice(spec)).alias("n"))
    same = reduce(lambda a, b: a & b, [
        F.col(f"t.{c}").eqNullSafe(F.col(f"n.{c}")) for c in ["id", "batch_no", *spec.non_key]])
    return (g.where(~same)
             .select(F.lit(spec.name).alias("table_name"),
                     F.concat_ws("|", *[F.col(k) for k in spec.key]).alias("key_text"),
                     F.col("t.id").alias("text_win_id"), F.col("n.id").alias("numeric_win_id")))


def id_order_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys, per feed, whose winner depends on comparing ids as text."""
    parts = [id_disagreements_of(read_raw(spark, source_dir, FEEDS[n]), FEEDS[n])
             for n in LOAD_ORDER]
    return reduce(DataFrame.unionByName, parts)


def quality_of(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One profile row for a raw feed (see :func:`staging_quality_report`)."""
    passes = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.required])
    rows = raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(~passes).alias("dropped_null"),
        F.count_if(F.col("id").isNull()).alias("null_id"))
    cols = raw.columns
    repeats = (raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                  .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_repeats")))
    groups = require_not_null(raw, spec).groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(choice_order(spec)).alias("win"))
    typed_ok = reduce(lambda a, b: a & b, [
        types_ok(spec.column(c), F.col(c) if c in spec.key else F.col(f"win.{c}"))
        for c in spec.column_names])
    kept = groups.agg(
        F.count(F.lit(1)).alias("kept"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("superseded"),
        F.count_if(~typed_ok).alias("unparseable_kept"),
        F.count_if(F.col("n") > 1).alias("key_groups_multi"))
    out = side_by_side(rows, repeats, kept)
    return out.select(F.lit(spec.name).alias("table_name"), *[F.col(c).cast("bigint").alias(c) for c in (
        "total_rows", "dropped_null", "exact_repeats", "superseded", "kept",
        "unparseable_kept", "key_groups_multi", "null_id")])


def staging_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw feed: rows dropped, repeated, superseded, kept and kept-but-untypeable."""
    parts = [quality_of(read_raw(spark, source_dir, FEEDS[n]), FEEDS[n]) for n in LOAD_ORDER]
    return reduce(DataFrame.unionByName, parts)


class BrokenRules(Exception):
    """A written table breaks its rules and is not published."""


def publish_if_valid(wh: Warehouse, spec: FeedSpec, rows: DataFrame) -> list[tuple[str, str, int]]:
    """Write a detail table and publish it only if no written row breaks a rule; returns each rule's violations."""
    found = []

    def check(location: str) -> None:
        found.extend(map(tuple, constraint_violations(wh.spark.read.parquet(location), spec).collect()))
        if any(violations for _, _, violations in found):
            raise BrokenRules(f"{spec.name}: {found}")

    try:
        wh.publish("ds", spec.name, rows, check)
    except BrokenRules:
        pass
    return found


def detail_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, not-null and length rule violations of the six detail tables, counted before each is published."""
    wh = open_warehouse(spark, "checked", tuple(("ds", name) for name in LOAD_ORDER))

    def load(name: str) -> list[tuple[str, str, int]]:
        return publish_if_valid(wh, FEEDS[name], clean_feed(read_raw(spark, source_dir, FEEDS[name]), FEEDS[name]))

    with ThreadPoolExecutor(max_workers=len(LOAD_ORDER)) as pool:
        rows = [row for found in pool.map(load, LOAD_ORDER) for row in found]
    return spark.createDataFrame(rows, "table_name string, rule string, violations bigint")
