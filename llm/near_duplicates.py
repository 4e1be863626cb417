"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every text becomes the set of its word shingles and a MinHash signature.
Texts with the same set form one class, which its smallest id stands for.
Representatives are posted under the (coordinate, value) pairs of a *prefix* of the
signature, the rarest in the corpus first: two signatures that agree in at least
``matches`` of ``COORDINATES`` places have one of their ``COORDINATES - matches + 1``
rarest pairs in common, so the others are *skipped* when posting and only compared
for pairs that met. What very many documents share, such as a common passage, is
thus posted only by documents that consist of little else. Within a posting the documents are ordered by how common their
coordinates are; each meets the first, which is the most typical copy, and the
few before it, so a group of thousands of copies costs a few pairs a document.
Pairs that agree often enough are then confirmed on their full shingle sets,
and confirmed links are joined into components.

What larger postings leave uncompared is compared afterwards, but only between
documents of different components. A posting is cut into parts of bounded size.
Every document stays in its part, and those outside the posting's largest component
visit all parts, so many tasks share a large posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.components import components
from llm.store import discard, stored
from llm.textbatch import chunks, distinct_per_text, mix, shingles, text_bytes, word_hashes

COORDINATES = 64
# Chance to miss a pair exactly at the similarity asked for, by too few equal coordinates.
MISS = 1e-4
# Documents before it in a posting that a document is compared with, besides the first.
NEIGHBOURS = 4
# Documents in each part of a posting, about.
PART = 500

BLOCK = ("place", "value", "part")

_FACTORS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def match_threshold(percent: int) -> int:
    """Equal coordinates that pairs of this similarity reach but for a chance of ``MISS``."""
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += comb(COORDINATES, matches) * p**matches * (1 - p)**(COORDINATES - matches)
        if below > MISS:
            return max(matches, 1)
    return COORDINATES


def _shingle_sets(data: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_text(*shingles(*word_hashes(data, ends), size))


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                sets, bounds = _shingle_sets(data, ends, size)
                full = np.flatnonzero(np.diff(bounds))
                least = np.zeros((rows.num_rows, COORDINATES), np.uint32)
                keys = np.zeros((rows.num_rows, 2), np.uint64)
                if len(full):
                    at = bounds[:-1][full]
                    for i, factor in enumerate(_FACTORS):
                        least[full, i] = np.minimum.reduceat(sets * factor, at) >> np.uint64(32)
                    keys[full, 0] = np.add.reduceat(sets, at)
                    keys[full, 1] = np.add.reduceat(mix(sets), at)
                values = pa.array(least.view(np.int32).ravel())
                offsets = pa.array(np.arange(rows.num_rows + 1, dtype=np.int32) * COORDINATES)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(bounds)),
                     pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64)),
                     pa.ListArray.from_arrays(offsets, values),
                     pa.array([x.tobytes() for x in least.astype(np.uint8)], pa.binary())],
                    ["id", "n_shingles", "key1", "key2", "signature", "sketch"])
    return run


def _agreeing(matches: int):
    """Keep pairs whose sketches (a byte a coordinate) agree in ``matches`` places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (text_bytes(batch.column(i))[0].reshape(-1, COORDINATES) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one == two).sum(1) >= matches))
    return run


def _similar(size: int, percent: int):
    """Keep pairs whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch, "text_a"):
                one, one_ends = _shingle_sets(data, ends, size)
                two, two_ends = _shingle_sets(*text_bytes(rows.column(3)), size)
                pair = np.arange(rows.num_rows)
                owner = np.concatenate((np.repeat(pair, np.diff(one_ends)), np.repeat(pair, np.diff(two_ends))))
                both = np.concatenate((one, two))
                order = np.lexsort((both, owner))
                both, owner = both[order], owner[order]
                twice = (both[1:] == both[:-1]) & (owner[1:] == owner[:-1])
                common = np.bincount(owner[1:][twice], minlength=len(pair))
                union = np.diff(one_ends) + np.diff(two_ends) - common
                yield rows.select([0, 1]).filter(pa.array(100 * common >= percent * union))
    return run


def _lookalikes(place: int, rows: pa.Table, matches: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each visitor of a part, with the part's documents of other components that agree with it in ``matches`` places.

    ``posted`` has a bit for each place under which a document is posted. Of the postings
    that a pair shares, only the one of the first place gives it.
    """
    ids, component, main = (rows.column(name).to_numpy() for name in ("id", "component", "main"))
    visits = rows.column("visits").to_numpy()
    earlier = rows.column("posted").to_numpy()[:, None] >> np.arange(place) & 1 > 0
    values = rows.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
    home = np.flatnonzero(~visits)
    for j in np.flatnonzero(visits):
        # Two visitors meet in both of their parts; one meeting is enough.
        at = home[(component[home] != component[j]) & ((component[home] == main[home]) | (ids[home] < ids[j]))]
        equal = values[at] == values[j]
        at = at[(equal.sum(1) >= matches) & ~(equal[:, :place] & earlier[at] & earlier[j]).any(1)]
        if len(at):
            yield j, at


def _with_lookalikes(matches: int):
    """Keep the rows of a part that look like a document of another component."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        kept = np.zeros(rows.num_rows, bool)
        for j, at in _lookalikes(key[0].as_py(), rows, matches):
            kept[j] = kept[at] = True
        return rows.filter(pa.array(kept))
    return run


def _similar_apart(matches: int, size: int, percent: int):
    """Links between a part's lookalikes whose full shingle sets reach the similarity."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        sets, sizes = [], []
        for batch in rows.combine_chunks().to_batches():
            for _, data, ends in chunks(batch):
                found, bounds = _shingle_sets(data, ends, size)
                sets.append(found)
                sizes.append(np.diff(bounds))
        ids, sizes = rows.column("id").to_numpy(), np.concatenate(sizes)
        names, shingle = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        links, marked = [np.zeros((2, 0), np.int64)], np.zeros(len(names), bool)
        for j, at in _lookalikes(key[0].as_py(), rows, matches):
            own = shingle[bounds[j]:bounds[j + 1]]
            marked[own] = True
            common = np.array([np.count_nonzero(marked[shingle[bounds[i]:bounds[i + 1]]]) for i in at], np.int64)
            marked[own] = False
            near = at[100 * common >= percent * (len(own) + sizes[at] - common)]
            links.append(np.stack((ids[near], np.full(len(near), ids[j]))))
        a, b = np.concatenate(links, 1)
        return pa.table([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _links_apart(postings: DataFrame, found: DataFrame, signatures: DataFrame, texts: DataFrame,
                 matches: int, size: int, percent: int) -> DataFrame:
    """Links between different components of ``found`` in postings too large for the neighbours to cover.

    Parts are compared twice, first by signatures alone, then by the texts of those that
    look alike. So only documents are written and sent, never their pairs.
    """
    large = postings.where(F.col("size") > NEIGHBOURS + 2).join(found, "id", "left").select(
        "place", "value", "size", "id", F.coalesce("component_id", "id").alias("component"))
    members = large.groupBy("place", "value", "component").agg(F.count("*").alias("n"))
    mixed = members.groupBy("place", "value").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n")).where(
        "n > 1").drop("n")
    parts = F.ceil(F.col("size") / PART)
    placed = large.join(mixed, ["place", "value"]).withColumn("part", F.pmod(F.xxhash64("id"), parts))
    every = F.when(F.col("component") != F.col("main"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array().cast("array<long>"))
    stops = F.concat(F.array(F.struct(F.col("part"), F.lit(False).alias("visits"))),
                     F.transform(every, lambda part: F.struct(part.alias("part"), F.lit(True).alias("visits"))))
    posted = postings.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("posted"))
    blocks = placed.select("place", "value", "id", "component", "main", F.inline(stops)).join(signatures.join(posted, "id"), "id")
    alike = stored(blocks.groupBy(*BLOCK).applyInArrow(_with_lookalikes(matches), blocks.schema), "lookalikes")
    links = stored(alike.join(_texts_of(texts, alike.select("id")), "id").groupBy(*BLOCK).applyInArrow(
        _similar_apart(matches, size, percent), "a long, b long"), "links")
    discard(alike)
    return links


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of these ids.

    The ids are stored first, so Spark knows their size when it plans the join: few
    enough go to all tasks and the other texts are never shuffled.
    """
    return texts.join(stored(ids.distinct(), "ids"), "id", "left_semi")


def _postings(signatures: DataFrame, prefix: int) -> DataFrame:
    """Each document under its ``prefix`` rarest pairs of coordinate and value, but for those that it alone has or posts.

    A document with a prefix of such pairs of its own has no near duplicate and no posting.
    """
    pairs = signatures.select("id", F.posexplode("signature").alias("place", "value"))
    sizes = pairs.groupBy("place", "value").agg(F.count("*").alias("size")).where("size > 1")
    known = pairs.join(sizes, ["place", "value"]).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("size", "place", "value"))).alias("pairs"))
    left = F.size("pairs") - (COORDINATES - prefix)
    posted = known.where(left > 0).select("id", F.inline(F.slice("pairs", F.lit(1), left))).drop("size")
    posted = stored(posted, "posted")
    return posted.join(posted.groupBy("place", "value").agg(F.count("*").alias("size")).where("size > 1"), ["place", "value"])


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent``.

    Returns one row per document: its id, ``n_shingles`` (size of its set),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether that is itself). NULL, empty and blank texts have an empty
    set and are linked with nothing; a text of fewer words than a shingle is one
    shingle. Rows with a NULL id are returned unlinked, with a NULL component;
    rows that share an id are one document with several texts. Other columns are
    ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(texts.mapInArrow(
        _signatures(shingle_words),
        "id long, n_shingles long, key1 long, key2 long, signature array<int>, sketch binary"), "signatures")

    linkable = signed.where("n_shingles > 0 AND id IS NOT NULL")
    classes = linkable.groupBy("key1", "key2").agg(F.min("id").alias("first_id"))
    same_set = linkable.select("id", "key1", "key2").join(classes, ["key1", "key2"]).where("id > first_id")
    copies = stored(same_set.select("id", "first_id"), "copies")
    typical = linkable.join(copies, "id", "left_anti")

    matches = match_threshold(percent)
    prefix = COORDINATES - matches + 1
    shared = stored(_postings(typical.select("id", "signature"), prefix), "postings")
    common = shared.groupBy("id").agg(F.sum(F.log2("size")).alias("common"))
    posting = Window.partitionBy("place", "value").orderBy(F.desc("common"), "id")
    met = shared.join(common, "id").select("id", F.array_distinct(F.array(
        F.first("id").over(posting), *[F.lag("id", i).over(posting) for i in range(1, NEIGHBOURS + 1)])).alias("others"))
    pairs = met.select("id", F.explode("others").alias("other")).where("other IS NOT NULL AND id != other").select(
        F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()

    sketch = typical.select("id", "sketch")
    agreeing = stored(
        pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
        .select("a", "b", "sketch_a", "sketch_b").mapInArrow(_agreeing(matches), "a long, b long"), "pairs")
    compared = _texts_of(texts, agreeing.select(F.explode(F.array("a", "b")).alias("id")))
    links = agreeing.join(compared.toDF("a", "text_a"), "a").join(compared.toDF("b", "text_b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(_similar(shingle_words, percent), "a long, b long")

    found = components(links.unionAll(copies))
    more = _links_apart(shared, found, typical.select("id", "signature"), texts, matches, shingle_words, percent)
    discard(shared)
    if not more.isEmpty():
        found = components(found.unionAll(more))
    return signed.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of ``documents`` that share 85 of 100 three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, percent=85)
