"""Nearest neighbours through learned partitions.

The neighbour graph of a bounded sample of vectors is cut into parts of equal
size with few edges between them. A small neural classifier learns in which parts a
vector's neighbours lie. It files every vector under its most probable part and
sends each query to the most probable ones, as many as it takes to expect
``EXPECTED`` of the neighbours there; their vectors are ranked by exact distance.
Vectors in clear clusters need few parts, shapeless ones need most.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Vectors from which parts and classifier are learned; all vectors are indexed.
SAMPLE = 12_000
PARTS = 32
EXPECTED = 0.95
GRAPH_NEIGHBOURS = 10
# Vectors of one part that are compared with its queries in one task.
BLOCK = 4_000


def neighbour_graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Row numbers of each vector's k nearest others."""
    norms = (vectors ** 2).sum(1)
    k = min(k, len(vectors) - 1)
    found = []
    for first in range(0, len(vectors), 64):
        away = norms - 2 * vectors[first:first + 64] @ vectors.T
        away[np.arange(len(away)), first + np.arange(len(away))] = np.inf
        found.append(np.argpartition(away, k - 1, axis=1)[:, :k].copy())  # frees the full rows
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, parts: int, seed: int = 17) -> np.ndarray:
    """Cut a neighbour graph into parts (a power of two) of equal size.

    A random value at each vertex is averaged over its neighbours until close
    vertices have close values; the median then splits the vertices in halves,
    and each half is split again.
    """
    random = np.random.default_rng(seed)
    part = np.zeros(len(graph), int)
    while parts > 1:
        value = random.standard_normal(len(graph))
        size = np.bincount(part)
        same = part[graph] == part[:, None]
        degree = same.sum(1) + 1
        for _ in range(60):
            value = (value + (value[graph] * same).sum(1)) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(len(graph), int)
        place[order] = np.arange(len(graph)) - np.repeat(np.cumsum(size) - size, size)
        part = 2 * part + (2 * place >= size[part])
        parts //= 2
    return part


class PartClassifier:
    """A network with one hidden layer that gives each part's probability."""

    def __init__(self, vectors: np.ndarray, targets: np.ndarray, hidden: int = 128, epochs: int = 8, seed: int = 19):
        random = np.random.default_rng(seed)
        self.mean, self.scale = vectors.mean(0), vectors.std() + 1e-12
        inputs = (vectors - self.mean) / self.scale
        sizes = (inputs.shape[1], hidden, targets.shape[1])
        self.weights = [random.standard_normal((a, b)) * np.sqrt(2 / a) for a, b in zip(sizes, sizes[1:])]
        self.weights += [np.zeros(b) for b in sizes[1:]]
        means, squares, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            for rows in np.array_split(random.permutation(len(inputs)), max(1, len(inputs) // 256)):
                x, step = inputs[rows], step + 1
                inner = np.maximum(x @ self.weights[0] + self.weights[2], 0)
                error = (_softmax(inner @ self.weights[1] + self.weights[3]) - targets[rows]) / len(rows)
                back = (error @ self.weights[1].T) * (inner > 0)
                for i, slope in enumerate((x.T @ back, inner.T @ error, back.sum(0), error.sum(0))):
                    means[i] = 0.9 * means[i] + 0.1 * slope
                    squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                    self.weights[i] -= 0.003 * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        inner = np.maximum((vectors - self.mean) / self.scale @ self.weights[0] + self.weights[2], 0)
        return _softmax(inner @ self.weights[1] + self.weights[3])

    def routes(self, vectors: np.ndarray, expected: float) -> list[np.ndarray]:
        """Each vector's most probable parts that together reach a probability, one at least."""
        chances = self.probabilities(vectors)
        order = np.argsort(-chances, axis=1, kind="stable")
        sums = np.cumsum(np.take_along_axis(chances, order, 1), axis=1)
        counts = np.minimum((sums < expected).sum(1) + 1, chances.shape[1])
        return [parts[:count].astype(np.int32) for parts, count in zip(order, counts)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def learn_parts(vectors: np.ndarray, parts: int = PARTS) -> PartClassifier | None:
    """Learn to route vectors to parts; None if there are too few to cut up."""
    while parts > 1 and len(vectors) < 8 * parts:
        parts //= 2
    if parts == 1:
        return None
    graph = neighbour_graph(vectors)
    part = balanced_parts(graph, parts)
    near = np.concatenate((part[:, None], part[graph]), axis=1)
    return PartClassifier(vectors, np.stack([(near == i).mean(1) for i in range(parts)], 1))


def _routed(classifier: PartClassifier | None, expected: float) -> Callable:
    def run(batches):
        for rows in batches:
            if len(rows):
                vectors = np.stack(rows["vector"])
                parts = classifier.routes(vectors, expected) if classifier else [np.zeros(1, np.int32)] * len(rows)
                yield rows.assign(part=parts)
    return run


def _nearest(k: int) -> Callable:
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"])
            for query, vector in zip(queries["id"], queries["vector"]):
                away = np.sqrt(((vectors - vector) ** 2).sum(1))
                away[ids == query] = np.inf
                best = np.argsort(away, kind="stable")[:k]
                best = best[away[best] < np.inf]
                found.append(pd.DataFrame({"query_id": query, "id": ids[best], "score": away[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})
    return run


def nearest_vectors(vectors: DataFrame, is_query, k: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    Euclidean distance; ties go to the smaller id, and a row is no neighbour of
    its own id. Vectors that are NULL, zero, of another length than most, or hold
    a NULL, NaN or infinite component take no part, nor do rows without an id.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    classifier = learn_parts(np.stack(sample)) if len(sample) else None

    schema = "id long, vector array<double>, part array<int>"
    filed = rows.select("id", "vector").mapInPandas(_routed(classifier, 0), schema).withColumn("part", F.element_at("part", 1))
    largest = filed.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    blocks = -(-largest // BLOCK)
    filed = filed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    asked = rows.where("is_query").select("id", "vector").dropDuplicates(["id"]).mapInPandas(
        _routed(classifier, EXPECTED), schema).withColumn("part", F.explode("part")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    found = asked.groupBy("part", "block").cogroup(filed.groupBy("part", "block")).applyInPandas(
        _nearest(k), "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every hundredth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
