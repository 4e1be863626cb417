"""Texts of Arrow batches as numpy arrays: words and word shingles as 64-bit hashes.

Operators that look at every word of a corpus run inside Spark tasks on the
UTF-8 bytes of many texts at once. A *chunk* is a run of rows whose texts add
up to a bounded number of bytes, so the arrays of one chunk stay small however
large the batch is; only a single text longer than the bound is a larger chunk.

Words are the maximal runs of bytes other than white space (0x20, 0x09-0x0D),
after A-Z are lower-cased. A word's hash is a polynomial over random byte
values modulo 2**64, mixed at the end; equal words have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_RNG = np.random.default_rng(20240131)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]
_BYTE_VALUE[_IS_SPACE] = 0
_ORDER_FACTORS = _RNG.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers["up"]) < size:
        size = max(size, CHUNK_BYTES)
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[key] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, joined, and the n+1 offsets of n texts (NULL: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)
    ends = ends[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    joined = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return joined[ends[0]:ends[-1]], ends - ends[0]


def chunks(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text (one row at least).

    Yields the rows, the bytes of their texts and the texts' offsets.
    """
    data, ends = text_bytes(batch.column(batch.schema.get_field_index(column)))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield (batch.slice(first, last - first), data[ends[first]:ends[last]],
               ends[first:last + 1] - ends[first])
        first = last


def word_starts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start, and the n+1 word offsets of the n texts."""
    if len(data) == 0:
        return np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    space = _IS_SPACE[data]
    opens = np.empty(len(data), bool)
    opens[0] = True
    opens[1:] = space[:-1]
    inner = ends[:-1]
    opens[inner[inner < len(data)]] = True
    starts = np.flatnonzero(opens & ~space)
    return starts, np.searchsorted(starts, ends)


def word_stops(data: np.ndarray, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The byte after each word that starts at ``starts``."""
    space = np.append(np.flatnonzero(_IS_SPACE[data]), len(data))
    return np.minimum(space[np.searchsorted(space, starts)], ends[np.searchsorted(ends, starts, side="right")])


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and the n+1 word offsets of the n texts."""
    starts, bounds = word_starts(data, ends)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), bounds
    up, down = power_tables(len(data))
    values = _BYTE_VALUE[data]
    values *= up[:len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), bounds


def word_spellings(data: np.ndarray, ends: np.ndarray, first: int, last: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of every word, of its first and of its last bytes, and the texts' word offsets.

    Words shorter than ``first`` or ``last`` bytes count as a whole.
    """
    starts, bounds = word_starts(data, ends)
    if len(starts) == 0:
        return [np.zeros(0, np.uint64)] * 3, bounds
    up, down = power_tables(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[:len(data)])))
    stops = word_stops(data, ends, starts)

    def part(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((sums[b] - sums[a]) * down[a])

    return [part(starts, stops), part(starts, np.minimum(starts + first, stops)),
            part(np.maximum(stops - last, starts), stops)], bounds


def shingles(words: np.ndarray, bounds: np.ndarray, size: int,
             short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the texts' n+1 offsets.

    A text of fewer words gives one shingle of all its words if ``short``, else
    none; a text without words gives none. Repeated shingles are repeated.
    """
    counts = np.diff(bounds)
    runs = np.maximum(counts - size + 1, 0)
    total = len(words) - size + 1
    if total > 0:
        joined = words[:total] * _ORDER_FACTORS[0]
        for i in range(1, size):
            joined += words[i:total + i] * _ORDER_FACTORS[i]
        inside = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(runs)[:-1])), runs)
        joined = mix(joined[inside + np.arange(runs.sum())])
    else:
        joined = np.zeros(0, np.uint64)
    few = np.flatnonzero((counts > 0) & (counts < size)) if short else ()
    if len(few):
        at = np.cumsum(runs)[few]
        whole = [np.bitwise_xor.reduce((words[bounds[i]:bounds[i + 1]] + np.uint64(counts[i]))
                                       * _ORDER_FACTORS[8:8 + counts[i]]) for i in few]
        joined = np.insert(joined, at, mix(np.array(whole, np.uint64)))
        runs[few] = 1
    return joined, np.concatenate(([0], np.cumsum(runs)))


def distinct_per_text(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and the texts' new n+1 offsets."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    kept = np.bincount(owner[fresh], minlength=len(bounds) - 1)
    return hashes[fresh], np.concatenate(([0], np.cumsum(kept)))
