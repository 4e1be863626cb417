"""Benchmark items inside documents: size-partitioned MinHash containment search.

An item is short and a document may be long, so their Jaccard similarity says
little. Items are therefore partitioned by size, and for each partition every
document is cut into overlapping windows of twice the partition's largest
size, half a window apart: a copied item lies within one window and is a known
least share of it. From that share follows how many MinHash coordinates make a
common one near certain. Windows and items that share a coordinate are
candidates, confirmed by counting the item's shingles in the whole document.
Items of the smallest partition have fewer shingles than a signature has
coordinates; they are posted under all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.store import stored
from llm.textbatch import chunks, distinct_per_text, shingles, word_hashes

# With an item's share of its window at least 0.19, all 44 coordinates differ once in 10,000 cases.
COORDINATES = 44
SMALLEST = 16
# Item shingles that the driver and each task hold at once; more items take more passes.
SHINGLES_PER_PASS = 4_000_000

_FACTORS = np.random.default_rng(11).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FILTER_BITS = np.uint64(44)


@dataclass
class _Postings:
    """Sorted values and the item behind each, with a bit table that rules most values out."""

    values: np.ndarray
    items: np.ndarray
    seen: np.ndarray = field(init=False)

    def __post_init__(self):
        order = np.argsort(self.values, kind="stable")
        self.values, self.items = self.values[order], self.items[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.values >> _FILTER_BITS] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` and the items posted there, a pair for each."""
        at = np.flatnonzero(self.seen[values >> _FILTER_BITS])
        low = np.searchsorted(self.values, values[at])
        many = np.searchsorted(self.values, values[at], side="right") - low
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(at, many), self.items[np.repeat(low, many) + nth]


class _ItemIndex:
    """Items by size partition, each posted under its shingles or its signature."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        by_size: dict[int, list[int]] = {}
        for i, item in enumerate(sets):
            size = SMALLEST
            while size < len(item):
                size *= 2
            by_size.setdefault(size, []).append(i)
        self.largest = max(by_size, default=0)
        self.partitions = {}
        for size, items in by_size.items():
            posted = [sets[i] if size == SMALLEST else (sets[i] * _FACTORS[:, None]).min(1) for i in items]
            self.partitions[size] = _Postings(np.concatenate(posted), np.repeat(items, list(map(len, posted))))

    def candidates(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs to confirm, given the shingles of texts in order."""
        texts = np.arange(len(bounds) - 1)
        pairs = []
        if SMALLEST in self.partitions:
            at, item = self.partitions[SMALLEST].find(found)
            pairs.append((np.searchsorted(bounds, at, side="right") - 1, item))
        size, counts = 2 * SMALLEST, -(-np.diff(bounds) // (2 * SMALLEST))
        owner = np.repeat(texts, counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = bounds[:-1][owner] + size * nth
        if self.largest > SMALLEST and len(starts):
            least = np.stack([np.minimum.reduceat(found * factor, starts) for factor in _FACTORS], 1)
            while True:
                if size in self.partitions:
                    windows = least.copy()
                    joined = np.flatnonzero(owner[1:] == owner[:-1])
                    windows[joined] = np.minimum(least[joined], least[joined + 1])
                    at, item = self.partitions[size].find(windows.ravel())
                    pairs.append((owner[at // COORDINATES], item))
                if size >= self.largest:
                    break
                even = np.flatnonzero(nth % 2 == 0)
                least, owner, nth, size = np.minimum.reduceat(least, even), owner[even], nth[even] // 2, 2 * size
        return np.unique(np.concatenate([np.stack(x, 1) for x in pairs]), axis=0) if pairs else np.zeros((0, 2), int)


def _search(index: _ItemIndex, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                found, bounds = shingles(*word_hashes(data, ends), size, short=False)
                hits = []
                text_set = text_at = None
                for text, item in index.candidates(found, bounds):
                    if text != text_at:
                        text_at, text_set = text, np.unique(found[bounds[text]:bounds[text + 1]])
                    wanted = index.sets[item]
                    at = np.minimum(np.searchsorted(text_set, wanted), len(text_set) - 1)
                    common = int((text_set[at] == wanted).sum())
                    if 100 * common >= percent * len(wanted):
                        hits.append((text, item, common))
                text, item, common = np.array(hits, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), pa.array(item), pa.array(common)],
                    ["id", "item", "n_found"])
    return run


def _item_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                sets, bounds = distinct_per_text(*shingles(*word_hashes(data, ends), size, short=False))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64))),
                     pa.array(np.diff(bounds))], ["item_id", "shingles", "n_shingles"])
    return run


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Items of which a document holds at least ``percent`` of 100 word shingles.

    Returns a row for each such document and item: their ids, ``n_found`` (the
    item's distinct shingles found in the document), ``n_shingles`` (all of the
    item's) and ``containment``. Texts that are NULL, empty or shorter than a
    shingle hold nothing and are found nowhere. Repeated items and documents
    each give their own rows, NULL ids included. Items are searched in passes of
    bounded size over all documents.
    """
    sets = stored(items.select(F.col(item_column), F.col(text_column).cast("string").alias("text")).mapInArrow(
        _item_sets(shingle_words),
        f"item_id {items.schema[item_column].dataType.simpleString()}, shingles array<long>, n_shingles long",
    ).where("n_shingles > 0"), "items")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    passes = max(1, ceil(total / SHINGLES_PER_PASS))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    result = None
    for i in range(passes):
        rows = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(passes)) == i).toArrow()
        values = rows.column("shingles").to_pylist()
        index = _ItemIndex([np.sort(np.array(x, np.int64).view(np.uint64)) for x in values])
        names = docs.sparkSession.createDataFrame(
            rows.select(["item_id", "n_shingles"]).append_column("item", pa.array(np.arange(rows.num_rows))),
        ) if rows.num_rows else sets.select("item_id", "n_shingles", F.lit(0).cast("long").alias("item"))
        found = texts.mapInArrow(_search(index, shingle_words, percent), f"id {kind}, item long, n_found long")
        part = found.join(names, "item").select(
            F.col("id").alias(id_column), F.col("item_id").alias(item_column), "n_found", "n_shingles",
            (F.col("n_found") / F.col("n_shingles")).alias("containment"))
        result = part if result is None else result.unionAll(part)
    return result


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
