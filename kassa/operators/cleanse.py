"""Cleansing a staged feed into its typed detail table.

Every load has the same shape: drop rows missing a required column, keep one
row per raw key, type the kept row, then upsert it by key. The rules:

* The per-key choice takes the greatest ``id`` compared as *text* (so ``'9'``
  beats ``'10'``); in the dimension feeds a NULL ``id`` is greatest of all.
  Ties go to the greater ``batch_no``, then to the greater remaining columns
  as text in table order, NULL highest. The choice is total, so a retried
  task always picks the same row.
* Only the kept row is typed. Text that does not type fails the load, as do
  two kept rows whose keys type to the same value (``'1'`` and ``'1.0'``).

The choice runs as one aggregation keyed on the *typed* key, taking
``max`` of an ordering struct. That shuffles once, combines map-side (so a
hot key never lands whole in one task) and detects typed-key collisions in
the same pass: a typed key whose raw key texts differ fails the load. Typing
the key columns before the choice is safe, because every row of a raw key
group carries the same key texts as the row that group keeps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions import (
    char_fixed,
    parse_date_dmy,
    parse_date_iso,
    parse_key,
    varchar_truncate,
)
from kassa.tables import Column as Spec
from kassa.tables import FeedSpec


def type_value(spec: Spec, text: Column) -> Column:
    """Type one text value by its column rule (ANSI: bad text raises)."""
    kind = spec.kind
    if kind == "date_iso":
        return parse_date_iso(text)
    if kind == "date_dmy":
        return parse_date_dmy(text)
    if kind == "key":
        return parse_key(text)
    if kind == "int":
        return text.cast("int")
    if kind in ("money", "rate", "number"):
        return text.cast(spec.data_type)
    if kind == "text":
        return varchar_truncate(text, spec.length)
    if kind == "char":
        return char_fixed(text, spec.length)
    raise ValueError(f"unknown column kind {kind!r}")


def types_ok(spec: Spec, text: Column) -> Column:
    """True when ``text`` is NULL or types by its column rule without error."""
    kind = spec.kind
    if kind in ("text", "char"):
        return F.lit(True)
    if kind == "date_iso":
        parsed = F.try_to_timestamp(text, F.lit("yyyy-M-d"))
    elif kind == "date_dmy":
        parsed = F.try_to_timestamp(text, F.lit("d.M.yyyy"))
    elif kind == "key":
        number = text.try_cast("decimal(38,10)")
        return text.isNull() | (number.isNotNull() & (number == F.floor(number))
                                & number.between(-(2 ** 63), 2 ** 63 - 1))
    elif kind == "int":
        parsed = text.try_cast("int")
    else:
        parsed = text.try_cast(spec.data_type)
    return text.isNull() | parsed.isNotNull()


def require_not_null(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Drop rows lacking any required column (checked on the raw text).

    Written as plain ``IS NOT NULL`` tests, which reach the Parquet scan as
    pushed filters (``dropna`` would not).
    """
    return raw.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.required]))


def choice_order(spec: FeedSpec) -> Column:
    """Struct whose maximum is the row a raw key group keeps.

    Each text field that may be NULL is preceded by its NULL flag, so NULL
    compares highest; rows must have passed ``require_not_null``. The remaining columns come last, so the struct also carries the kept
    row's values. The struct is written as one SQL expression: with wide
    feeds, building it field by field costs the driver hundreds of calls.
    """
    fields = []
    for name in ("id", "batch_no", *spec.non_key):
        if name != "batch_no" and name not in spec.required:
            fields.append(f"'{name}__null', `{name}` IS NULL")
        fields.append(f"'{name}', `{name}`")
    return F.expr(f"named_struct({', '.join(fields)})")


def _plain_text(spec: Spec, typed: Column) -> Column:
    """The usual way to write a typed key value."""
    if spec.kind == "date_iso":
        return typed.cast("date").cast("string")
    if spec.kind == "date_dmy":
        return F.date_format(typed, "dd.MM.yyyy")
    return typed.cast("string")


def _raw_key(spec: FeedSpec) -> Column:
    """The raw key as JSON text, or '' when it is written in the usual way.

    Typed keys are equal and so are these texts exactly when the raw keys are
    equal. Nearly all are empty, which keeps the sorted and shuffled rows short.
    """
    usual = [F.col(k) == _plain_text(spec.column(k), type_value(spec.column(k), F.col(k))) for k in spec.key]
    return F.when(reduce(lambda a, b: a & b, usual), F.lit("")).otherwise(F.to_json(F.struct(*spec.key)))


def raw_key_text(spec: FeedSpec, raw_key: str) -> Column:
    """The raw key as JSON, from the typed key columns and what ``choose_latest`` keeps of it."""
    usual = F.to_json(F.struct(*[_plain_text(spec.column(k), F.col(k)).alias(k) for k in spec.key]))
    return F.when(F.col(raw_key) == "", usual).otherwise(F.col(raw_key))


def choose_latest(filtered: DataFrame, spec: FeedSpec, by: tuple[str, ...] = (), keep_order: bool = False,
                  key_together: bool = False) -> DataFrame:
    """One row per typed key: the kept row's raw non-key texts.

    Output: the typed key columns plus every non-key column as raw text.
    Fails at run time if two raw key groups type to the same key. With
    ``by``, the choice is made separately within each value of those columns
    (for example per delivery batch), which are kept in the output. With
    ``keep_order`` the output has the kept row's ordering struct ``__win`` and
    its ``__raw_key`` (see ``raw_key_text``) instead of the non-key texts.
    With ``key_together`` all rows of a key are shuffled to one task, whatever
    their ``by``, so that a window over the key needs no second shuffle or sort.
    """
    typed_key = [type_value(spec.column(k), F.col(k)).alias(k) for k in spec.key]
    rows = filtered.select(*by, *typed_key, choice_order(spec).alias("__win"), _raw_key(spec).alias("__raw_key"))
    chosen = (
        (rows.repartition(*spec.key) if key_together else rows)
        .groupBy(*spec.key, *by)
        .agg(F.max("__win").alias("__win"),
             F.min("__raw_key").alias("__key_lo"),
             F.max("__raw_key").alias("__key_hi"))
    )
    # The check is a filter, so it runs whichever columns are read later, while
    # filters on key columns (a posting period, a report date) still move below
    # the aggregation. The projection is one list of SQL expressions: one driver
    # call, however wide the feed.
    collision = F.raise_error(F.concat(F.lit(f"{spec.name}: two kept rows share the typed key "), raw_key_text(spec, "__key_lo"),
                                       F.lit(" and "), raw_key_text(spec, "__key_hi")))
    # Typed keys are never NULL. Saying so gives every use of the choice the same
    # filters, whichever columns it is joined on, so that Spark can share one shuffle.
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec.key])
    return chosen.where(present & F.when(F.col("__key_lo") != F.col("__key_hi"), collision).otherwise(F.lit(True))).selectExpr(
        *[f"`{c}`" for c in (*by, *spec.key)],
        *(["`__win`", "`__key_lo` AS `__raw_key`"] if keep_order else [f"`__win`.`{n}` AS `{n}`" for n in spec.non_key]),
    )


def type_detail(chosen: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the kept rows' non-key columns; order columns as the table.

    Columns named in ``keep`` are passed through first, untouched.
    """
    cols = [F.col(k) for k in keep]
    for c in spec.columns:
        if c.name in spec.key:
            cols.append(F.col(c.name))
        else:
            cols.append(type_value(c, F.col(c.name)).alias(c.name))
    return chosen.select(*cols)


def clean_feed(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw staging rows to the deduplicated, typed batch of one load."""
    return type_detail(choose_latest(require_not_null(raw, spec), spec), spec)


def clean_feed_with_origin(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """The rows of ``clean_feed``, each with the ``id`` and ``batch_no`` of the raw row it was kept from."""
    chosen = choose_latest(require_not_null(raw, spec), spec, keep_order=True)
    values = [F.col(f"__win.{c}").alias(c) for c in ("id", "batch_no", *spec.non_key)]
    return type_detail(chosen.select(*spec.key, *values), spec, keep=("id", "batch_no"))


def upsert_by_key(old: DataFrame, new: DataFrame, spec: FeedSpec,
                  flag: str | None = None) -> DataFrame:
    """Insert new keys, overwrite existing ones, keep all other rows.

    Overwritten columns take the new value even when it is NULL. A column in
    ``spec.insert_only`` keeps its stored value for an existing key. With
    ``flag``, a boolean column of that name marks the rows taken from
    ``new`` (inserted or updated keys).
    """
    # One full join, so that the new rows, chosen from a whole feed, are computed once.
    key = list(spec.key)
    out = list(spec.column_names) + ([flag] if flag else [])
    o = old.withColumn("__old", F.lit(True))
    n = new.withColumn("__in", F.lit(True))
    merged = o.alias("o").join(n.alias("n"), key, "full")
    cols = []
    for name in spec.column_names:
        if name in spec.key:
            cols.append(F.col(name))
        elif name in spec.insert_only:
            cols.append(F.when(F.col("o.__old"), F.col(f"o.{name}"))
                        .otherwise(F.col(f"n.{name}")).alias(name))
        else:
            cols.append(F.when(F.col("n.__in"), F.col(f"n.{name}"))
                        .otherwise(F.col(f"o.{name}")).alias(name))
    if flag:
        cols.append(F.coalesce(F.col("n.__in"), F.lit(False)).alias(flag))
    return merged.select(*cols)


CONSTRAINT_RULES = ("key_null", "key_duplicate", "not_null", "too_long")


def constraint_violations(detail: DataFrame, spec: FeedSpec) -> DataFrame:
    """Violations of a detail table's declared rules, one row per rule.

    ``key_null``: rows with a NULL key column. ``key_duplicate``: rows whose
    key occurs more than once. ``not_null``: rows with a NULL in a declared
    not-null column. ``too_long``: rows with a text value over its limit.
    """
    def any_of(conds: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)

    key_null = any_of([F.col(k).isNull() for k in spec.key])
    not_null = any_of([F.col(c).isNull() for c in spec.not_null])
    too_long = any_of([F.coalesce(F.length(c) > n, F.lit(False))
                       for c, n in spec.length_limits.items()])
    row_rules = detail.agg(
        F.count_if(key_null).alias("key_null"),
        F.count_if(not_null).alias("not_null"),
        F.count_if(too_long).alias("too_long"),
    ).select(F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
        for r in ("key_null", "not_null", "too_long")])))
    duplicates = (
        detail.groupBy(*spec.key).count().where(F.col("count") > 1)
        .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("key_duplicate").alias("rule"), "violations")
    )
    return (row_rules.unionByName(duplicates)
            .select(F.lit(spec.name).alias("table_name"), "rule", "violations"))
