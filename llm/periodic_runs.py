"""Find stretches of text that repeat with a period, and cut them to one period.

A run is a stretch of words in which words ``period`` apart are identical, with the
smallest such period, that no neighbouring word extends. Looped lines, copied menus
and stuck generators leave runs of many periods.

Each text's suffixes are sorted by prefix doubling, which gives the number of leading
words (LCP) that neighbours share. Classes of suffixes are then united from the largest
LCP down, as Kruskal's algorithm joins the heaviest edges first, and each class keeps its
positions in order. Two positions that become neighbours when their classes meet at LCP
``n`` start the same ``n`` words. If they are no further apart than that, the text between
them repeats, and no smaller period can hold, or a position between them would have
joined before. The first such pair of a run is where it starts.

Only texts in which some words in a row occur twice are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.textbatch import chunks, mix, power_tables, word_starts, word_stops

# A run has this many words and periods at least.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_BYTE = np.random.default_rng(29).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _word_ids(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, upper and lower case apart."""
    up, down = power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[:len(data)])))
    return mix((sums[stops] - sums[starts]) * down[starts])


def _ranks(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Ranks of rows by their keys, the most important first; equal rows share a rank."""
    order = np.lexsort(keys[::-1])
    fresh = np.zeros(len(order), np.int64)
    for key in keys:
        fresh[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(fresh)
    return ranks


def _ahead(ranks: np.ndarray, by: int, ends: np.ndarray) -> np.ndarray:
    """The rank ``by`` words further on; -1 past the text's end."""
    at = np.arange(len(ranks)) + by
    return np.where(at < ends, ranks[np.minimum(at, len(ranks) - 1)], -1)


def _repeating(words: np.ndarray, text: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Whether ``size`` words from a position on occur elsewhere in the same text."""
    hashes = mix(words + text.astype(np.uint64))
    many = hashes.copy()
    for i in range(1, size):
        many[:len(hashes) - i] = mix(many[:len(hashes) - i] * np.uint64(3) + hashes[i:])
    order = np.argsort(many)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = many[order[1:]] == many[order[:-1]]
    found = np.zeros(len(order), bool)
    found[order] = same[1:] | same[:-1]
    return found & (np.arange(len(words)) + size <= ends)


def _neighbours(words: np.ndarray, text: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Suffixes next to each other in order that share ``least`` words or more, and how many they share."""
    levels, width = [_ranks([text, words])], 1
    while levels[-1].max() < len(words) - 1:
        levels.append(_ranks([levels[-1], _ahead(levels[-1], width, ends)]))
        width *= 2
    order = np.argsort(levels[-1])
    first, second = order[:-1], order[1:]
    shared = np.zeros(len(first), np.int64)
    for ranks in levels[::-1]:
        a, b = first + shared, second + shared
        inside = (a < ends[first]) & (b < ends[second])
        last = len(ranks) - 1
        shared += width * (inside & (ranks[np.minimum(a, last)] == ranks[np.minimum(b, last)]))
        width //= 2
    enough = shared >= least
    return first[enough], second[enough], shared[enough]


def _seeds(first: np.ndarray, second: np.ndarray, shared: np.ndarray, least_words: int,
           least_periods: int) -> dict[tuple[int, int], int]:
    """The first position of each run, by its period and the word after its end."""
    owner = {position: [position] for position in np.concatenate((first, second)).tolist()}
    runs: dict[tuple[int, int], int] = {}
    order = np.argsort(-shared, kind="stable")
    first, second, shared = first[order].tolist(), second[order].tolist(), shared[order].tolist()
    i = 0
    while i < len(shared):
        level, before = shared[i], {}  # the class a position came from, if it moved at this level
        while i < len(shared) and shared[i] == level:
            large, small = owner[first[i]], owner[second[i]]
            if len(large) < len(small):
                large, small = small, large
            for position in small:
                insort(large, position)
                owner[position] = large
                before.setdefault(position, small)
            i += 1
        for position in before:
            members = owner[position]
            place = bisect_left(members, position)
            for left, right in zip(members[max(place - 1, 0):place + 1], members[max(place, 1):place + 2]):
                period = right - left
                met = before.get(left, owner[left]) is not before.get(right, owner[right])
                if met and period + level >= max(least_words, least_periods * period):
                    run = (period, right + level)
                    runs[run] = min(runs.get(run, left), left)
    return runs


def _found(least_words: int, least_periods: int) -> Callable:
    # Words shared by the first two periods of the shortest run.
    least = min(max(least_words - period, (least_periods - 1) * period) for period in range(1, least_words + 1))

    def runs_of(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, stops: np.ndarray,
                bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, periods and ends of all runs, counting words from the first text on."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        words = _word_ids(data, starts, stops)
        candidates = _repeating(words, text, bounds[text + 1], least) if len(words) > least else np.zeros(len(words), bool)
        used = np.flatnonzero(np.isin(text, text[candidates]))
        if len(used) == 0:
            return (np.zeros(0, np.int64),) * 3
        # Texts without candidates are left out, so positions are counted among the others first.
        kept = text[used]
        last = np.searchsorted(kept, kept, side="right")
        runs = _seeds(*_neighbours(words[used], kept, last, least), least_words, least_periods)
        found = np.array([(used[at], period, used[end - 1] + 1) for (period, end), at in runs.items()], np.int64).reshape(-1, 3)
        return tuple(found[np.lexsort((found[:, 1], found[:, 0]))].T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch):
                starts, bounds = word_starts(data, ends)
                stops = word_stops(data, ends, starts) if len(starts) else starts
                first, period, end = runs_of(data, ends, starts, stops, bounds)
                text = np.searchsorted(bounds, first, side="right") - 1
                offsets = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
                base = bounds[text]
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                    [pa.array(first - base), pa.array(end - first), pa.array(period)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.diff(bounds)), runs, _collapsed(data, ends, starts, stops, bounds, first + period, end)],
                    ["id", "n_words", "runs", "collapsed"])
    return run


def _collapsed(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray,
               dropped_from: np.ndarray, dropped_to: np.ndarray) -> pa.Array:
    """The texts' words, without those in the given stretches, joined by single spaces."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, dropped_from, 1)
    np.add.at(change, dropped_to, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    text = np.searchsorted(bounds, kept, side="right") - 1
    followed = np.append(text[1:] == text[:-1], False) if len(kept) else np.zeros(0, bool)
    edges = np.zeros(len(data) + 2, np.int8)
    edges[starts[kept]] += 1
    edges[stops[kept] + followed] -= 1  # with the white space after the word, if another follows
    inside = np.cumsum(edges[:-2], dtype=np.int8) > 0
    spaced = data.copy()
    spaced[stops[kept[followed]]] = 0x20
    sizes = np.concatenate(([0], np.cumsum(inside)))[ends]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(spaced[inside])).cast(pa.string())


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of each text, and the text with every run cut to its first period.

    Words are separated by white space (0x20, 0x09-0x0D) and compared byte for
    byte. A run has ``least_words`` words and ``least_periods`` periods at least;
    runs may overlap. Returns one row for each row of ``docs``: its id, ``n_words``,
    ``runs`` (``start`` word from 0, ``length`` and ``period`` in words, by start
    and period) and ``collapsed``, the words outside all later periods joined by
    single spaces. A NULL text is empty; an empty one has no runs. Ids may be
    NULL or repeated; other columns are ignored.
    """
    if least_periods < 2 or least_words < 2:
        raise ValueError("a run needs two words and two periods at least")
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        _found(least_words, least_periods),
        f"id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed(
        "id", id_column)


def run_digests(docs: DataFrame) -> DataFrame:
    """How repetitive each text is: number of runs, the one of most periods, and digests of the runs and the collapsed text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of a
    period) describe the run with the most periods, the first and then the
    shortest-period one of equals; they are NULL without a run.
    """
    def more_periods(best, run):
        many, most = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (many > most), run).otherwise(best)

    found = periodic_runs(docs)
    kind = found.schema["runs"].dataType.elementType
    best = F.aggregate("runs", F.lit(None).cast(kind), more_periods)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
