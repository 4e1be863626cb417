"""Remove long passages that occur more than once, byte for byte.

A passage is a string of ``length`` bytes. Those that start more than once are
found by distributed prefix doubling: Spark sorts text positions by the rank of
their first 64 bytes, drops positions whose rank is unique, pairs the rank with
that of the next 64 bytes, then of the next 128, and sorts again.

Sorting every byte position would take many times the corpus in disk, so one
position stands for a run of neighbouring ones. A position is an *anchor* if the
hash of the bytes there is the least of 131 in a row (for passages of 400
bytes). Every passage holds an anchor between its 130th and 260th byte that
depends on the passage alone, so equal passages meet at equal anchors, and an anchor answers for the passages
whose first such anchor it is. If all of their bytes together occur elsewhere,
all are repeated; where only a part does, at the ends of a repeated region, the
passages are compared one by one.

Passages can also be counted in words. Every passage of 51 words holds 26 runs of 26
words, and the run whose hash is the least of these depends on the passage alone. Only
around such runs that occur more than once are passages compared, all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.store import discard, stored
from llm.textbatch import chunks, mix, power_tables, text_bytes, word_starts, word_stops

PASSAGE = 400
# Bytes hashed at each position to choose anchors.
GRAM = 8

_BYTE = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)


def anchor_spread(length: int) -> int:
    """Hashes in a row of which the least marks an anchor: a third of the passage."""
    if length < 32:
        raise ValueError("passages need 32 bytes at least")
    return (length - GRAM + 2) // 3


class _Hashes:
    """Hashes of any substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[:len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.down[first] + (last - first).astype(np.uint64))


def _anchors(hashes: _Hashes, size: int, spread: int) -> np.ndarray:
    """Positions whose hash is the least of ``spread`` in a row, the later one of equals."""
    count = max(size - GRAM + 1, 0)
    return _least(mix((hashes.sums[GRAM:] - hashes.sums[:count]) * hashes.down[:count]) if count else np.zeros(0, np.uint64), spread)


def _least(values: np.ndarray, spread: int) -> np.ndarray:
    """Where a value is the least of ``spread`` in a row, the later one of equals."""
    if len(values) < spread:
        return np.zeros(0, np.int64)
    least = (values & ~_LOW) | (_LOW - np.arange(len(values), dtype=np.uint64))
    step = 1
    while step < spread:
        ahead = min(step, spread - step)
        least = np.minimum(least[:-ahead], least[ahead:])
        step += ahead
    places = (_LOW - (least & _LOW)).astype(np.int64)
    return places[np.concatenate(([True], places[1:] != places[:-1]))]


def _positions(length: int):
    """Anchors with the run of passages each answers for and the ranks to sort them by."""
    spread = anchor_spread(length)
    prefixes = (spread // 2, spread, 2 * spread)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                hashes = _Hashes(data)
                at = _anchors(hashes, len(data), spread)
                text = np.searchsorted(ends, at, side="right") - 1
                before = np.concatenate(([-spread], at[:-1]))
                first = np.maximum(before - spread + 2, ends[text])
                last = np.minimum(at - spread + 1, ends[text + 1] - length)
                used = first <= last
                at, text, first, last = at[used], text[used], first[used], last[used]
                start = at - spread + 1
                ranks = [hashes.of(start + a, start + b) for a, b in zip((0, *prefixes), prefixes)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), pa.array((first - ends[text]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int16)), pa.array(ranks[0].view(np.int64)),
                     *[pa.array(rank.astype(np.uint16).view(np.int16)) for rank in ranks[1:]],
                     pa.array(hashes.of(first, last + length).view(np.int64))],
                    ["id", "start", "many", "rank", "next1", "next2", "all_bytes"])
    return run


def _marked(key: str, ends: bool):
    """Add two columns to rows sorted by ``key``.

    ``repeated`` tells whether a neighbour has the same key, ``leads`` whether
    the row before has another. ``ends`` is the first answer for a task's first
    and last row if their neighbour here differs; the one in the next task is
    unknown.
    """
    def marked(batch: pa.RecordBatch, repeated: np.ndarray, leads: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(repeated), pa.array(leads)],
                                          [*batch.schema.names, "repeated", "leads"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
            leads = np.concatenate(([held is None or held_key != keys[0]], keys[1:] != keys[:-1]))
            repeated = ~leads
            repeated[:-1] |= ~leads[1:]
            if held is None:
                repeated[0] |= ends
            else:
                yield marked(held, np.array([held_repeated | ~leads[0]]), held_leads)
            yield marked(batch.slice(0, len(keys) - 1), repeated[:-1], leads[:-1])
            held, held_key, held_repeated, held_leads = batch.slice(len(keys) - 1), keys[-1], repeated[-1], leads[-1:]
        if held is not None:
            yield marked(held, np.array([held_repeated | ends]), held_leads)
    return run


def _with_neighbours(rows: DataFrame, key: str, ends: bool) -> DataFrame:
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(_marked(key, ends), f"{schema}, repeated boolean, leads boolean")


def _passages(length: int):
    """The hash of every passage in the given runs of starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                runs = rows.column(2).combine_chunks() if isinstance(rows.column(2), pa.ChunkedArray) else rows.column(2)
                text = np.repeat(np.arange(rows.num_rows), runs.value_lengths().to_numpy())
                first, many = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in runs.flatten().flatten())
                text = np.repeat(text, many)
                start = np.repeat(first, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                inside = start + length <= np.diff(ends)[text]
                text, start = text[inside], start[inside]
                at = ends[text] + start
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), pa.array(start.astype(np.int32)),
                     pa.array(_Hashes(data).of(at, at + length).view(np.int64))], ["id", "start", "hash"])
    return run


def _word_runs(data: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Runs of ``words`` words: their text, place in the text, first byte and the byte after the last."""
    starts, bounds = word_starts(data, ends)
    stops = word_stops(data, ends, starts)
    counts = np.maximum(np.diff(bounds) - words + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    word = bounds[text] + place
    return text, place, starts[word], stops[word + words - 1]


def _word_anchors(words: int):
    """Runs of half a passage's words of which every passage holds one that depends on it alone."""
    half = (words + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                text, place, first, last = _word_runs(data, ends, half)
                hashes = _Hashes(data).of(first, last)
                at = _least(hashes, words - half + 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text[at])), pa.array(place[at].astype(np.int32)), pa.array(hashes[at].view(np.int64))],
                    ["id", "place", "hash"])
    return run


def _word_passages(words: int):
    """The bytes and the hash of every passage that holds one of the given runs."""
    inner = words - (words + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows, data, ends in chunks(batch):
                text, place, first, last = _word_runs(data, ends, words)
                held = np.zeros(len(text), bool)
                bounds = np.searchsorted(text, np.arange(rows.num_rows + 1))
                for i in range(rows.num_rows):
                    anchors = batch.column(2)[done + i].values.to_numpy()
                    size = bounds[i + 1] - bounds[i]
                    change = np.zeros(size + 1, np.int64)
                    np.add.at(change, np.minimum(np.maximum(anchors - inner, 0), size), 1)
                    np.add.at(change, np.minimum(anchors + 1, size), -1)
                    held[bounds[i]:bounds[i + 1]] = np.cumsum(change[:-1]) > 0
                done += rows.num_rows
                text, first, last = text[held], first[held], last[held]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), pa.array((first - ends[text]).astype(np.int32)),
                     pa.array((last - first).astype(np.int32)), pa.array(_Hashes(data).of(first, last).view(np.int64))],
                    ["id", "start", "many", "hash"])
    return run


def _removed(length: int):
    """Texts without the bytes of repeated passages, and the spans taken out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            data, ends = text_bytes(batch.column(1))
            for i, runs in enumerate(batch.column(2)):
                text = data[ends[i]:ends[i + 1]]
                covered = np.zeros(len(text) + 1, np.int32)
                if runs.values is not None:
                    first, many = (x.to_numpy().astype(np.int64) for x in runs.values.flatten())
                    np.add.at(covered, np.minimum(first, len(text)), 1)
                    np.add.at(covered, np.minimum(first + many - 1 + length, len(text)), -1)
                gone = np.cumsum(covered[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).reshape(-1, 2)
                texts.append(text[~gone].tobytes())
                spans.append([{"first": int(a), "last": int(b)} for a, b in edges])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends)), pa.array(spans, kind), pa.array(texts, pa.binary()), *batch.columns[3:]],
                ["id", "n_bytes", "spans", "kept_bytes", *batch.schema.names[3:]])
    return run


def without_repeated_passages(docs: DataFrame, length: int = PASSAGE, id_column: str = "doc_id",
                              text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Texts without every byte of a passage of ``length`` bytes that also starts elsewhere.

    Elsewhere is any other place in any text, the same one included; no copy is
    spared. Returns each row's id, ``n_bytes``, ``spans`` (``first`` byte taken
    out and the one after the ``last``, in order) and ``kept_bytes``, the UTF-8
    bytes that are left, which may cut a character, then the columns to ``keep``. NULL texts are empty. Ids
    have to be unique; a row without an id keeps its text, though copies of its
    passages are removed elsewhere.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = _texts(docs, id_column, text_column)
    ranked = stored(texts.mapInArrow(
        _positions(length), f"id {kind}, start int, many short, rank long, next1 short, next2 short, all_bytes long"), "positions")
    for following in ("next1", "next2", "all_bytes"):
        before, ranked = ranked, stored(_with_neighbours(ranked.orderBy("rank", "id", "start"), "rank", ends=True)
                                        .where("repeated").drop("repeated", "leads"), "positions")
        discard(before)
        ranked = ranked.withColumn("longer", F.xxhash64("rank", following)).drop(following)
        if following != "all_bytes":
            ranked = ranked.drop("rank").withColumnRenamed("longer", "rank")
    whole = stored(_with_neighbours(ranked.orderBy("longer", "id", "start"), "longer", ends=False).drop("longer"), "runs")
    discard(ranked)

    keyed = texts.where("id IS NOT NULL")
    runs = F.collect_list(F.struct("start", "many")).alias("runs")
    unsure = whole.where("NOT repeated")
    # Where only a part of a run is repeated, the rest may be in a run repeated as a whole: one of each kind will do.
    examples = whole.where("repeated AND leads").join(unsure.select("rank").distinct(), "rank", "left_semi")
    compared = unsure.select("id", "start", "many").unionAll(examples.select("id", "start", "many"))
    singles = keyed.join(compared.groupBy("id").agg(runs), "id").select("id", "text", "runs").mapInArrow(
        _passages(length), f"id {kind}, start int, hash long")
    repeated = _with_neighbours(singles.repartition("hash").sortWithinPartitions("hash"), "hash", ends=False)
    found = whole.where("repeated").select("id", "start", "many").unionAll(
        repeated.where("repeated").select("id", "start", F.lit(1).cast("short").alias("many")))
    return _without(docs, found, length, id_column, text_column, keep)


def without_repeated_words(docs: DataFrame, words: int = 51, id_column: str = "doc_id",
                           text_column: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Texts without every passage of ``words`` words that also stands elsewhere, byte for byte.

    Words are separated by white space, so a passage has no least number of bytes.
    Takes and returns the same as ``without_repeated_passages`` otherwise.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = _texts(docs, id_column, text_column)
    anchors = stored(texts.mapInArrow(_word_anchors(words), f"id {kind}, place int, hash long"), "anchors")
    repeated = _with_neighbours(anchors.orderBy("hash", "id", "place"), "hash", ends=True).where("repeated AND id IS NOT NULL")
    places = repeated.groupBy("id").agg(F.collect_list("place").alias("places"))
    passages = stored(texts.join(places, "id").select("id", "text", "places").mapInArrow(
        _word_passages(words), f"id {kind}, start int, many int, hash long"), "passages")
    discard(anchors)
    # Stored, so that a join with a passage of very many texts can be split.
    twice = stored(passages.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated")
    found = passages.join(twice, "hash", "left_semi").select("id", "start", "many")
    return _without(docs, found, 1, id_column, text_column, keep)


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))


def _without(docs: DataFrame, found: DataFrame, length: int, id_column: str, text_column: str, keep: Sequence[str]) -> DataFrame:
    """Texts without the passages of ``length`` bytes that start in the runs ``found``."""
    kind = docs.schema[id_column].dataType.simpleString()
    others = [F.struct(*[F.col(f"`{name}`") for name in keep]).alias("others")] if keep else []
    whole_rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), *others)
    runs = F.collect_list(F.struct("start", "many")).alias("runs")
    passed = whole_rows.columns[2:]
    joined = whole_rows.where("id IS NOT NULL").join(found.groupBy("id").agg(runs), "id", "left").select("id", "text", "runs", *passed)
    unnamed = whole_rows.where("id IS NULL").select(
        "id", "text", F.lit(None).cast(joined.schema["runs"].dataType).alias("runs"), *passed)
    kept = "".join(f", {name} {joined.schema[name].dataType.simpleString()}" for name in passed)
    result = joined.unionAll(unnamed).mapInArrow(
        _removed(length), f"id {kind}, n_bytes long, spans array<struct<first: int, last: int>>, kept_bytes binary{kept}")
    return result.select(F.col("id").alias(id_column), "n_bytes", "spans", "kept_bytes", *[f"{name}.*" for name in passed])


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each text of ``documents`` is repeated, the ``text`` that is left and a digest of its bytes.

    Where a passage ended inside a character, ``text`` has a replacement character.
    """
    left = without_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept_bytes", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"))
