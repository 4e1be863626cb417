"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.store import discard, stored


def _links(low: str, high: str):
    return F.least(low, high).alias("low"), F.greatest(low, high).alias("high")


def components(links: DataFrame) -> DataFrame:
    """The component of every linked id: columns ``id`` and ``component_id``.

    ``links`` has two columns of ids, in any order and direction, repeats
    allowed; ``component_id`` is the smallest id that can be reached. Each
    round ties every id's larger neighbours, then its smaller ones, to the
    smallest id next to it, until nothing changes: a few rounds even for long
    chains. An id with many links is pre-aggregated, never gathered.
    """
    first, second = links.columns
    edges = stored(links.select(*_links(first, second)).where("low < high").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.select(F.col("low").alias("id"), F.col("high").alias("other")).unionAll(
            edges.select("high", "low"))
        nearest = both.groupBy("id").agg(F.least("id", F.min("other")).alias("root"))
        larger = both.where("other > id").join(nearest, "id").select(
            F.col("root").alias("low"), F.col("other").alias("high"))
        lowest = larger.groupBy("high").agg(F.min("low").alias("root"))
        tied = larger.join(lowest, "high").select(
            F.explode(F.array(F.struct(F.col("root").alias("low"), F.col("low").alias("high")),
                              F.struct(F.col("root").alias("low"), F.col("high")))).alias("edge"))
        used, edges = edges, stored(tied.select("edge.*").where("low < high").distinct(), "links")
        discard(used)
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionAll(
        edges.select("low", "low").distinct())
