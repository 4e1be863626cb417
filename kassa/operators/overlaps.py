"""Overlapping validity intervals within one entity of a type-2 dimension.

Pairs are found without forming every pair of an entity's versions. Sorted by
start, the versions overlapping version ``i`` from later on are exactly the
ones whose start is on or before ``i``'s end: a contiguous run of indexes
``i+1 .. k_i``. ``k_i`` is a running count of starts at ``i``'s end, computed
by one window over start and end events; the run is then exploded and joined
back on ``(entity, index)``. Work is proportional to the versions plus the
pairs emitted, never to the square of an entity's versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlapping_pairs(versions: DataFrame, entity: str, start: str, end: str) -> DataFrame:
    """``entity, first_start, second_start, overlap_days`` for overlapping pairs.

    Intervals are ``[start, end]`` inclusive. A NULL end overlaps nothing,
    nor does an interval ending before it starts. Starts are unique per
    entity (they are part of the key).
    """
    v = (versions.where(F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
         .select(F.col(entity).alias("entity"), F.col(start).alias("s"), F.col(end).alias("e")))
    by_start = Window.partitionBy("entity").orderBy("s")
    v = v.withColumn("idx", F.row_number().over(by_start))
    # Events: each start (kind 0) and each end (kind 1). Ordering starts before
    # ends at the same instant makes the running count at an end include every
    # start on or before it.
    events = (v.select("entity", F.col("s").alias("t"), F.lit(0).alias("kind"),
                       F.lit(None).cast("int").alias("idx"))
               .unionByName(v.select("entity", F.col("e").alias("t"), F.lit(1).alias("kind"),
                                     "idx")))
    running = Window.partitionBy("entity").orderBy("t", "kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = (events.withColumn("k", F.sum(1 - F.col("kind")).over(running))
                   .where(F.col("kind") == 1)
                   .select("entity", "idx", F.col("k").cast("int").alias("k")))
    first = v.join(reach, ["entity", "idx"]).where(F.col("k") > F.col("idx"))
    runs = first.select("entity", F.col("s").alias("s1"), F.col("e").alias("e1"),
                        F.explode(F.sequence(F.col("idx") + 1, F.col("k"))).alias("idx"))
    second = v.select("entity", "idx", F.col("s").alias("s2"), F.col("e").alias("e2"))
    pairs = runs.join(second, ["entity", "idx"])
    days = F.datediff(F.least("e1", "e2"), F.col("s2")) + 1
    return pairs.select("entity", F.col("s1").alias("first_start"),
                        F.col("s2").alias("second_start"),
                        days.cast("bigint").alias("overlap_days"))
