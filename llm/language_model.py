"""Scores of texts under a hierarchical Pitman-Yor language model.

Every word is a context with a restaurant of its own, whose customers are the words
that followed it in training. A table serves one word, and every table is a customer of
the parent restaurant, which all contexts share; a new table of the parent serves a word
never seen before. The end of a text is the context of the next text's first word.

Texts are read once, into blocks of word numbers. Words are dealt into ranges by their
hash, so a pair of words belongs to one cell of a square of ranges. A cell holds a
bounded number of pairs, also those of a very frequent word, and needs only the tables
counted for its two ranges. Counts come from all training texts.

Gibbs sweeps then seat the customers of every pair anew: they leave with their tables
and come back one by one, while all others stay seated. In a sweep each cell makes
``PASSES`` over its pairs and sees its own changes at once, those of other cells after
the sweep. A pair seen once can only sit at one table, so sweeps pass over the other
pairs. Texts are scored under the average seating of all passes after the first
``SETTLING`` sweeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.store import discard, stored
from llm.textbatch import chunks, word_hashes

SETTLING, SAMPLES, PASSES = 2, 2, 4
STRENGTH, PARENT_STRENGTH = 1.0, 10.0
# Tokens of a block, tokens for each cell and words that blocks send to a range, about.
BLOCK_TOKENS, CELL_TOKENS, RANGE_WORDS = 2 << 20, 2 << 20, 4 << 20
# Pairs of a cell are seated in this many groups, each after the changes of the one before.
GROUPS = 16

END = np.uint64(0x5851F42D4C957F2D)
_ANSWER = "block long, u int, v int, n binary, tables binary, shared binary"


def _tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of each text's end, and token offsets.

    The token before the first one is the last one, which is an end as well.
    """
    words, bounds = word_hashes(data, ends)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def _packed(x: np.ndarray) -> bytes:
    """The numbers compressed, with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int32) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return planes.reshape(width, size).T.copy(order="C").view(kind).reshape(size)


def _joined(parts: list[bytes], kind: type = np.int32) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[_unpacked(x, kind) for x in parts]])


def _rows(names: str, rows: list[tuple]) -> pa.Table:
    """A table of the rows; names that start with # are numbers of 64 bits, with % of 32, others bytes."""
    kinds = {"#": pa.int64(), "%": pa.int32()}
    columns = list(zip(*rows)) or [()] * len(names.split())
    return pa.table({x.lstrip("#%"): pa.array(column, kinds.get(x[0], pa.binary())) for x, column in zip(names.split(), columns)})


def _block(number: int, parts: list[tuple]) -> pa.RecordBatch:
    words, sizes, ids, learned = zip(*parts)
    words, tokens = np.unique(np.concatenate(words), return_inverse=True)
    sizes, ids, learned = np.concatenate(sizes), pa.concat_arrays(ids), pa.concat_arrays(learned)
    seen = np.repeat(learned.to_numpy(zero_copy_only=False), sizes)
    counts = np.bincount(tokens[seen], minlength=len(words))
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, learned)]
    packed = [_packed(x) for x in (sizes.astype(np.int32), words, counts.astype(np.int32), tokens.astype(np.int32))]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), *lists, *[pa.array([x], pa.binary()) for x in packed], *[pa.array([int(x)]) for x in (len(words), len(tokens), seen.sum())]],
        ["block", "ids", "learned", "sizes", "words", "counts", "tokens", "n_words", "n_tokens", "n_learned"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as numbers of the block's words, which are in the order of their hashes."""
    number, parts, held = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for rows, data, ends in chunks(batch):
            words, bounds = _tokens(data, ends)
            parts.append((words, np.diff(bounds), rows.column(2), rows.column(1)))
            held += len(words)
            if held >= BLOCK_TOKENS:
                yield _block(number, parts)
                number, parts, held = number + 1, [], 0
    if parts:
        yield _block(number, parts)


def _dealt(ranges: int):
    """The words of each block by range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(*(x.to_pylist() for x in batch.columns)):
                words, counts = _unpacked(words, np.uint64), _unpacked(counts)
                at = words % np.uint64(ranges)
                yield from _rows("%u #block words counts", [
                    (i, block, _packed(words[at == i]), _packed(counts[at == i])) for i in range(ranges)]).to_batches()
    return run


def _placed(table: pa.Table) -> pa.Table:
    """For each block, the places of its words in their range, and how often training texts have them."""
    words = [_unpacked(x, np.uint64) for x in table.column("words").to_pylist()]
    _, places = np.unique(np.concatenate(words), return_inverse=True)
    n = np.bincount(places, _joined(table.column("counts").to_pylist())).astype(np.int64)
    ends = np.cumsum([len(x) for x in words])
    return _rows("%u #block places n #known", [
        (u, block, _packed(at.astype(np.int32)), _packed(n[at]), int((n > 0).sum()) if not i else 0)
        for i, (u, block, at) in enumerate(zip(table.column("u").to_pylist(), table.column("block").to_pylist(), np.split(places, ends[:-1])))])


class _Pairs:
    """The distinct pairs of neighbours in a block, by cell and then by the words' hashes."""

    def __init__(self, words: np.ndarray, tokens: np.ndarray, ranges: int):
        of = (words % np.uint64(ranges)).astype(np.int64)
        self.order = np.argsort(of, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[self.order] = np.arange(len(words))
        size, after = np.uint64(len(words)), rank[tokens].astype(np.uint64)
        # Each word's range and rank as the first of a pair and as the second, in one number.
        cells = of[self.order].astype(np.uint64) * size * size
        keys = np.roll((cells * np.uint64(ranges) + np.arange(len(words), dtype=np.uint64) * size)[after], 1)
        keys += cells[after]
        keys += after
        del after
        keys, self.at = np.unique(keys, return_inverse=True)
        self.before, self.after = ((x % size).astype(np.int64) for x in (keys // size, keys))
        self.cell = (keys // (size * size)).astype(np.int64)


def _paired(ranges: int):
    """Each block's pairs by cell, as places in the two ranges, and how often its training texts have them."""
    def run(blocks: pa.Table, places: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        pairs = _Pairs(_unpacked(block["words"], np.uint64), _unpacked(block["tokens"]), ranges)
        seen = np.repeat(np.array(block["learned"], bool), _unpacked(block["sizes"]))
        n = np.bincount(pairs.at[seen], minlength=len(pairs.cell)).astype(np.int32)
        place = _joined(places.sort_by("u").column("places").to_pylist())
        before, after = place[pairs.before], place[pairs.after]
        first = np.flatnonzero(np.append(True, np.diff(pairs.cell)))
        return _rows("%u %v #block before after n", [
            (*divmod(int(pairs.cell[a]), ranges), block["block"], _packed(np.diff(before[a:b], prepend=np.int32(0))), _packed(after[a:b]), _packed(n[a:b]))
            for a, b in zip(first, [*first[1:], len(pairs.cell)])])
    return run


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A cell's distinct pairs in one number each, their counts, and where each pair of each block stands."""
    before = np.concatenate([np.cumsum(_unpacked(x), dtype=np.int64) for x in table.column("before").to_pylist()])
    keys, at = np.unique(before << 32 | _joined(table.column("after").to_pylist()), return_inverse=True)
    return keys, np.bincount(at, _joined(table.column("n").to_pylist())).astype(np.int64), at


def _opened(table: pa.Table) -> pa.Table:
    """A cell with a table for each pair; pairs seen once are only counted for their words."""
    keys, n, _ = _merged(table)
    once, more = keys[n == 1], n > 1
    return _rows("%u %v keys n tables total before after #once #twice", [(
        table.column("u")[0].as_py(), table.column("v")[0].as_py(), _packed(keys[more]), _packed(n[more]), _packed(np.ones(more.sum(), np.int64)),
        _packed(np.zeros(more.sum(), np.int64)), *[_packed(np.bincount(x).astype(np.int32)) for x in (once >> 32, once & 0xFFFFFFFF)],
        len(once), int((n == 2).sum()))])


def _counted(column: str, samples: int = 1):
    """A cell's tables for each word of its two ranges: in the word's restaurant (side 0), and serving it (side 1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, tables = _unpacked(row["keys"], np.int64), _unpacked(row[column], np.int64) / samples
                sides = [(0, row["u"], row["before"], keys >> 32), (1, row["v"], row["after"], keys & 0xFFFFFFFF)]
                yield from _rows("%side %u tables", [
                    (side, u, _packed(_sum([_unpacked(once), np.bincount(at, tables)]))) for side, u, once, at in sides]).to_batches()
    return run


def _sum(parts: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(max(map(len, parts)))
    for part in parts:
        total[:len(part)] += part
    return total


def _added(table: pa.Table) -> pa.Table:
    total = _sum([_unpacked(x, np.float64) for x in table.column("tables").to_pylist()])
    return _rows("%side %u tables #everything #once #twice", [(
        table.column("side")[0].as_py(), table.column("u")[0].as_py(), _packed(total), round(total.sum()), int((total == 1).sum()), int((total == 2).sum()))])


def seated(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by customers of one word each, who come in one by one.

    ``pull`` is the weight of a new table. Later customers come in groups of a
    quarter of those seated, for whom the chances hardly differ.
    """
    tables = (customers > 0).astype(np.int64)
    inside = tables.copy()
    open_rows = np.flatnonzero(customers > 1)
    while len(open_rows):
        here, full = inside[open_rows], customers[open_rows]
        group = np.minimum(full - here, np.maximum(here // 4, 1))
        chance = pull[open_rows] / (pull[open_rows] + here - discount * tables[open_rows])
        tables[open_rows] += random.binomial(group, chance)
        inside[open_rows] = here + group
        open_rows = open_rows[here + group < full]
    return tables


def _swept(everything: int, discount: float, parent_discount: float, sweep: int):
    """Seat the customers of every pair of a cell anew, given the tables of all others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, n, tables, total = (_unpacked(row[x], np.int64) for x in ("keys", "n", "tables", "total"))
                own, shared = _unpacked(row.pop("own"), np.float64), _unpacked(row.pop("shared"), np.float64)
                before, after, all_tables = keys >> 32, keys & 0xFFFFFFFF, everything
                random = np.random.default_rng([sweep, row["u"], row["v"]])
                for _ in range(PASSES):
                    order = random.permutation(len(keys))
                    for at in (order[i::GROUPS] for i in range(GROUPS)):
                        old, u, v = tables[at], before[at], after[at]
                        # The first customer always opens a table, so the weight is that of a second one.
                        parent = (shared[v] - old + 1 - parent_discount) / (PARENT_STRENGTH + all_tables - old + 1)
                        tables[at] = seated(n[at], (STRENGTH + discount * (own[u] - old + 1)) * parent, discount, random)
                        change = tables[at] - old
                        np.add.at(own, u, change)
                        np.add.at(shared, v, change)
                        all_tables += change.sum()
                    if sweep >= SETTLING:
                        total += tables
                yield pa.RecordBatch.from_pylist([row | {"tables": _packed(tables), "total": _packed(total)}],
                                                 pa.schema([batch.schema.field(x) for x in row]))
    return run


def _word_answers(places: pa.Table, sums: pa.Table) -> pa.Table:
    """For each block, its words' counts and tables."""
    own, shared = (_unpacked(x, np.float64) for x in sums.sort_by("side").column("tables").to_pylist()) if sums.num_rows else (np.zeros(0),) * 2
    rows = []
    for row in places.to_pylist():
        at = _unpacked(row["places"])
        held = [np.append(x, 0)[np.minimum(at, len(x))].astype(np.float32) for x in (own, shared)]
        rows.append((row["block"], row["u"], -1, row["n"], *map(_packed, held)))
    return _rows("#block %u %v n tables shared", rows)


def _pair_answers(samples: int):
    """For each block, its pairs' counts and tables."""
    def run(pairs: pa.Table, cells: pa.Table) -> pa.Table:
        keys, n, at = _merged(pairs)
        tables = np.minimum(n, 1).astype(np.float32)
        tables[n > 1] = _unpacked(cells.column("total")[0].as_py(), np.int64) / samples
        sizes = [int.from_bytes(x[:8], "little") for x in pairs.column("n").to_pylist()]
        u, v = pairs.column("u")[0].as_py(), pairs.column("v")[0].as_py()
        return _rows("#block %u %v n tables shared", [
            (block, u, v, _packed(n[x]), _packed(tables[x]), None)
            for block, x in zip(pairs.column("block").to_pylist(), np.split(at, np.cumsum(sizes)[:-1]))])
    return run


def _scored(ranges: int, everything: float, discount: float, parent_discount: float, tokens: int, words: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = blocks.to_pylist()[0], answers.sort_by([("u", "ascending"), ("v", "ascending")])
        found = _unpacked(block["tokens"])
        pairs = _Pairs(_unpacked(block["words"], np.uint64), found, ranges)
        of_words = pc.equal(answers.column("v"), -1)
        singles, doubles = answers.filter(of_words), answers.filter(pc.invert(of_words))
        count, own, shared = (np.empty(len(pairs.order), x) for x in (np.int64, np.float64, np.float64))
        count[pairs.order] = _joined(singles.column("n").to_pylist(), np.int64)
        own[pairs.order], shared[pairs.order] = (_joined(singles.column(x).to_pylist(), np.float32) for x in ("tables", "shared"))
        customers, tables = _joined(doubles.column("n").to_pylist(), np.int64), _joined(doubles.column("tables").to_pylist(), np.float32)
        parent = np.where(shared > 0, shared - parent_discount, PARENT_STRENGTH + parent_discount * words) / (PARENT_STRENGTH + everything)
        context = np.roll(found, 1)
        chance = (customers - discount * tables)[pairs.at] + (STRENGTH + discount * own)[context] * parent[found]
        sizes = _unpacked(block["sizes"])
        base = np.log10((count + 0.5) / (tokens + 0.5 * (words + 1)))
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in (np.int64(count > 0)[found], base[found], np.log10(chance / (STRENGTH + count)[context]))]
        lists = [blocks.column(x).combine_chunks().flatten() for x in ("ids", "learned")]
        return pa.table([*lists, pa.array(sizes.astype(np.int64)), *map(pa.array, sums)], ["id", "learned", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, learn_from, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text, learning from the rows that ``learn_from`` selects.

    Tokens are the lower-cased words and one end for each text. Returns the id,
    ``learned`` (whether the text was learned from), ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (under single-word
    counts with a half added to each) and ``score`` (under the model). A NULL or
    empty text is an end alone. With nothing to learn from, all tokens are unknown.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learned"), F.col(id_column).alias("id"))
    blocks = stored(texts.mapInArrow(
        _blocks, f"block long, ids array<{kind}>, learned array<boolean>, sizes binary, words binary, counts binary, tokens binary, "
                 "n_words long, n_tokens long, n_learned long"), "blocks")
    many, read, sent, tokens = (x or 0 for x in blocks.agg(F.count("*"), *map(F.sum, ("n_tokens", "n_words", "n_learned"))).first())
    ranges = max(ceil(sqrt(read / CELL_TOKENS)), ceil(sent / RANGE_WORDS), 1)

    # Packed rows are short for the work they carry, so the number of tasks is given.
    def by(df: DataFrame, groups: int, *keys: str):
        return df.repartition(2 * max(groups, 1), *keys).groupBy(*keys)

    def by_cell(df: DataFrame):
        return by(df, min(ranges ** 2, 2000), "u", "v")

    places = stored(by(blocks.select("block", "words", "counts").mapInArrow(
        _dealt(ranges), "u int, block long, words binary, counts binary"), ranges, "u").applyInArrow(
        _placed, "u int, block long, places binary, n binary, known long"), "places")
    words = places.agg(F.sum("known")).first()[0] or 0
    pairs = stored(by(blocks.select("block", "learned", "sizes", "words", "tokens"), many, "block").cogroup(
        by(places.select("u", "block", "places"), many, "block")).applyInArrow(
        _paired(ranges), "u int, v int, block long, before binary, after binary, n binary"), "pairs")
    cells = stored(by_cell(pairs).applyInArrow(
        _opened, "u int, v int, keys binary, n binary, tables binary, total binary, before binary, after binary, once long, twice long"), "cells")

    def share_of_once(df: DataFrame) -> float:
        """The discount that the numbers of ones and twos suggest."""
        once, twice = (x or 0 for x in df.agg(F.sum("once"), F.sum("twice")).first())
        return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)

    def sums_of(column: str, samples: int = 1) -> tuple[DataFrame, int]:
        """Tables by word, for each side and range, and the number of all."""
        sums = stored(by(cells.mapInArrow(_counted(column, samples), "side int, u int, tables binary"), 2 * ranges, "side", "u").applyInArrow(
            _added, "side int, u int, tables binary, everything long, once long, twice long"), "tables")
        return sums, sums.where("side = 1").agg(F.sum("everything")).first()[0] or 0

    sums, everything = sums_of("tables")
    discount, parent_discount = share_of_once(cells), share_of_once(sums.where("side = 1"))
    for sweep in range(SETTLING + SAMPLES):
        own, shared = (sums.where(f"side = {i}").select(F.col("u").alias(x), F.col("tables").alias(name)) for i, x, name in ((0, "u", "own"), (1, "v", "shared")))
        last, cells = cells, stored(cells.join(own, "u").join(shared, "v").select(*cells.columns, "own", "shared").repartition(
            2 * min(ranges ** 2, 2000), "u", "v").mapInArrow(_swept(everything, discount, parent_discount, sweep), cells.schema), "cells")
        discard(last)
        discard(sums)
        samples = SAMPLES * PASSES
        sums, everything = sums_of("tables") if sweep < SETTLING + SAMPLES - 1 else sums_of("total", samples)

    answers = stored(by(places, ranges, "u").cogroup(by(sums.select("side", "u", "tables"), ranges, "u")).applyInArrow(_word_answers, _ANSWER).unionAll(
        by_cell(pairs).cogroup(by_cell(cells.select("u", "v", "total"))).applyInArrow(_pair_answers(samples), _ANSWER)), "answers")
    for spent in (places, pairs, cells, sums):
        discard(spent)
    scored = by(blocks.select("block", "ids", "learned", "sizes", "words", "tokens"), many, "block").cogroup(by(answers, many, "block")).applyInArrow(
        _scored(ranges, everything, discount, parent_discount, tokens, words),
        f"id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score ``documents``, learning from four fifths of them."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), learned)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
