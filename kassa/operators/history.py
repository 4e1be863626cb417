"""What a detail table held after each delivery, from one pass over its feed.

A load keeps, for each key, the greatest of the rows delivered so far. So the row
held after any delivery is a running maximum over the deliveries, and a row was
held from the delivery that brought it until a later one brought a greater row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.operators.cleanse import choose_latest, choice_order, raw_key_text, require_not_null, type_detail
from kassa.tables import FeedSpec


def held_rows(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each row that the detail table held, with the deliveries ``from_batch`` to ``to_batch``.

    ``to_batch`` is NULL for the row held now. A re-sent or corrected row whose
    columns all stay equal, typed and NULL equalling NULL, prolongs the earlier
    one. Fails if a row held after any delivery does not type, or if two raw keys
    type to the same key.
    """
    # One row per key and delivery, so a window holds no more rows than there are deliveries.
    filtered = require_not_null(raw, spec)
    typed_key = choose_latest(filtered, spec, by=("batch_no",), keep_order=True, key_together=True)
    deliveries = Window.partitionBy(*spec.key).orderBy("batch_no")
    so_far = deliveries.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    collision = F.raise_error(F.concat(F.lit(f"{spec.name}: two kept rows share the typed key "), raw_key_text(spec, "__raw_key")))
    held = typed_key.withColumn("__held", F.max("__win").over(so_far)).withColumn(
        "__first", F.first("__raw_key").over(so_far)).where(
        F.when(F.col("__first") != F.col("__raw_key"), collision).otherwise(F.lit(True)))
    typed = type_detail(held.select("batch_no", *spec.key, *[F.col(f"__held.{c}").alias(c) for c in spec.non_key]), spec, keep=("batch_no",))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(deliveries)) for c in spec.non_key])
    starts = typed.withColumn("__same", same & F.lag("batch_no").over(deliveries).isNotNull()).where("NOT __same")
    return starts.select(*spec.column_names, F.col("batch_no").alias("from_batch"),
                         (F.lead("batch_no").over(deliveries) - 1).alias("to_batch"))


def held_after(history: DataFrame, batch: int) -> DataFrame:
    """The detail table as it was after a delivery."""
    at = F.lit(batch)
    return history.where((F.col("from_batch") <= at) & (F.col("to_batch").isNull() | (F.col("to_batch") >= at))).drop(
        "from_batch", "to_batch")
