"""Exact search for the largest inner products, as a Voronoi join.

With one more component that lifts every row to the same length, the rows of
largest inner product with a query are its nearest ones, so distances bound them:

* Pivots, a few rows of the table, cut queries and rows into cells.
* Small summaries, the radius of each cell of queries and the rows closest to
  each pivot, bound how far a cell's queries have to look.
* A row is copied only to the cells that may need it. Neighbouring cells share
  a group of bounded size, so a row is copied once a group at most.
* Each group is compared with its rows in blocks, and the best of all blocks stay.

The bounds leave out rows that cannot be among the best, never others. Shapeless
vectors in many dimensions give wide bounds; then all rows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.store import stored

PIVOTS = 64
# Queries of a group, and rows of a block, that are compared in one task.
QUERIES = 8_192
BLOCK = 16_384
# Integer components from this size on could make a product that no long holds.
TOO_LARGE = 1 << 27


def fixed_point(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; NULL if one is NULL, not finite or too large."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < TOO_LARGE))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x * scale).cast("int")))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), size)


def _distances(points: np.ndarray, heights: np.ndarray | float, pivots: np.ndarray, pivot_heights: np.ndarray | float) -> np.ndarray:
    """Distances between two sets of points whose last component is given apart."""
    squares = ((points ** 2).sum(1) + heights ** 2)[:, None] + ((pivots ** 2).sum(1) + pivot_heights ** 2)
    rest = np.outer(np.broadcast_to(heights, len(points)), np.broadcast_to(pivot_heights, len(pivots)))
    return np.sqrt(np.maximum(squares - 2 * (points @ pivots.T + rest), 0))


class Cells:
    """Pivots and what is known of the cells around them.

    Rows are lifted to the length ``longest``; queries stay at height 0.
    """

    def __init__(self, pivots: np.ndarray, longest: float):
        self.pivots, self.longest = pivots, longest
        self.heights = self.height(pivots)

    def height(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest ** 2 - (rows ** 2).sum(1), 0))

    def bound(self, counts: dict[int, int], radius: dict[int, float], closest: list[tuple[int, float]], k: int) -> None:
        """Set each cell's ``reach``, the distance from its pivot to the furthest row it may need, and its groups.

        ``closest`` lists cells of rows with the distance of one of their rows from the pivot.
        """
        cells = len(self.pivots)
        self.reach = np.full(cells, -np.inf)
        between = _distances(self.pivots, 0.0, self.pivots, self.heights)
        near = np.array([cell for cell, _ in closest], int)
        away = np.array([distance for _, distance in closest])
        slack = 1e-6 * (self.longest + max(radius.values(), default=0) + 1)
        for cell, width in radius.items():
            bounds = np.sort(width + between[cell, near] + away)
            self.reach[cell] = width + slack + (bounds[k] if len(bounds) > k else np.inf)  # the query itself is one of them
        order, left = [], set(counts)
        while left:
            last = order[-1] if order else min(left)
            order.append(min(left, key=lambda cell: (between[last, cell], cell)))
            left.remove(order[-1])
        self.first_group, self.last_group, before = np.zeros(cells, int), np.full(cells, -1), 0
        for cell in order:
            self.first_group[cell] = before // QUERIES
            before += counts[cell]
            self.last_group[cell] = (before - 1) // QUERIES

    def needed_by(self, rows: np.ndarray) -> np.ndarray:
        """Which groups may need which rows."""
        wanted = _distances(rows, self.height(rows), self.pivots, 0.0) <= self.reach
        groups = np.zeros((len(rows), self.last_group.max() + 1), bool)
        for cell in np.flatnonzero(self.last_group >= 0):
            groups[:, self.first_group[cell]:self.last_group[cell] + 1] |= wanted[:, cell, None]
        return groups


def _located(cells: Cells, lifted: bool) -> Callable:
    """Each vector's nearest pivot and the distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1), cells.pivots.shape[1])
            away = _distances(vectors, cells.height(vectors) if lifted else 0.0, cells.pivots, cells.heights if lifted else 0.0)
            cell = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away[np.arange(len(cell)), cell])],
                                             ["id", "vector", "cell", "away"])
    return run


def _routed(cells: Cells) -> Callable:
    """A copy of each row for every group that may need it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, group = np.nonzero(cells.needed_by(_matrix(batch.column(1), cells.pivots.shape[1])))
            copies = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*copies.columns, pa.array(group.astype(np.int32))], ["id", "vector", "group"])
    return run


def _best(k: int, size: int) -> Callable:
    """The k largest products of each query with the rows of a block."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(queries) and len(rows):
            rows = rows.sort_by("id")
            ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"], size)
            asked, wanted = queries["id"].to_numpy(), _matrix(queries["vector"], size)
            if size * np.abs(vectors).max(initial=0) * np.abs(wanted).max(initial=0) >= 2 ** 53:
                vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)  # too large to be exact as doubles
            least = np.iinfo(np.int64).min
            for first in range(0, len(asked), 256):
                scores = (wanted[first:first + 256] @ vectors.T).astype(np.int64)
                own = np.searchsorted(ids, asked[first:first + 256])
                here = np.flatnonzero(ids[np.minimum(own, len(ids) - 1)] == asked[first:first + 256])
                scores[here, own[here]] = least
                limits = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(scores), least)
                for query, line, limit in zip(asked[first:first + 256], scores, limits):
                    best = np.concatenate((np.flatnonzero(line > limit), np.flatnonzero(line == limit)[:k]))
                    best = best[line[best] > least]
                    best = best[np.lexsort((best, -line[best]))[:k]]
                    found.append((np.full(len(best), query), ids[best], line[best]))
        return pa.table([np.concatenate(part) for part in zip(*found)], ["query_id", "id", "score"])
    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                     vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row that ``is_query`` selects.

    Products are exact: components are first multiplied by ``scale`` and rounded
    down. Returns ``query_id``, ``rank`` from 1, the other row's id and ``score``;
    ties go to the smaller id, and there are fewer rows if the table has fewer.
    No part take rows without an id, vectors that are NULL, of another length than
    most or with a component that is NULL, not finite or from ``TOO_LARGE`` on.
    Of rows with equal ids the one with the smallest vector counts.
    """
    whole = vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("is_query"),
                           fixed_point(F.col(vector_column).cast("array<double>"), scale).alias("vector"))
    rows = stored(whole.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usual = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("rows"), F.max(square).alias("longest")).orderBy(F.desc("rows"), "size").first()
    size, count, longest = usual or (0, 0, 0.0)
    rows = rows.where(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").collect()
    cells = Cells(np.unique(np.array([row["vector"] for row in sample], np.float64).reshape(len(sample), size), axis=0)
                  if sample else np.zeros((1, size)), longest ** 0.5)

    located = "id long, vector array<int>, cell int, away double"
    plain = rows.select("id", "vector")
    asked = rows.where("is_query").select("id", "vector").mapInArrow(_located(cells, lifted=False), located)
    widths = asked.groupBy("cell").agg(F.count("*").alias("queries"), F.max("away").alias("away")).collect()
    inner = F.row_number().over(Window.partitionBy("cell").orderBy("away"))
    closest = plain.mapInArrow(_located(cells, lifted=True), located).select("cell", "away").withColumn(
        "place", inner).where(F.col("place") <= k + 1).collect()
    cells.bound({row["cell"]: row["queries"] for row in widths}, {row["cell"]: row["away"] for row in widths},
                [(row["cell"], row["away"]) for row in closest], k)

    blocks = max(-(-count // BLOCK), vectors.sparkSession.sparkContext.defaultParallelism)
    first, last = (F.element_at(F.lit([int(x) for x in groups]), F.col("cell") + 1) for groups in (cells.first_group, cells.last_group))
    queries = asked.select("id", "vector", (first + F.pmod(F.xxhash64("id"), last - first + 1)).cast("int").alias("group"),
                           F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    copies = plain.mapInArrow(_routed(cells), "id long, vector array<int>, group int").withColumn(
        "block", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int"))
    found = queries.groupBy("group", "block").cogroup(copies.groupBy("group", "block")).applyInArrow(
        _best(k, size), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth of ``embeddings`` with the others."""
    return largest_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
