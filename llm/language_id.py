"""Language of a text by the ranks of its most frequent character n-grams.

A language's profile lists its ``PROFILE`` most frequent n-grams of one to three
letters, word edges included, in order of frequency over all training texts. A
text is given the same kind of profile and compared with each language's by
out-of-place distance: how far each of its n-grams stands from its place in
the language's list, or ``PROFILE`` places if it isn't listed there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.textbatch import chunks, mix

PROFILE = 300
UNDETERMINED = "und"
_GRAM_BITS = 40
_MERGE_ROWS = 1 << 19
_CHUNK_BYTES = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 0 for what isn't a letter."""
    table = np.zeros(0x110000, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def _grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all letter n-grams, and the text each belongs to.

    Runs of other characters count as one word edge.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    firsts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[ends]
    letters = _letters()[points]
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(firsts))
    # An edge before each text keeps n-grams from joining two texts.
    letters, owner = np.insert(letters, firsts[:-1], 0), np.insert(owner, firsts[:-1], np.arange(len(ends) - 1))
    kept = np.ones(len(letters), bool)
    kept[1:] = (letters[1:] != 0) | (letters[:-1] != 0) | (owner[1:] != owner[:-1])
    letters, owner = np.pad(letters[kept], (0, 2)), np.pad(owner[kept], (0, 2))
    one, two, three = letters[:-2], letters[1:-1], letters[2:]
    two_key = (one << np.uint64(21)) | two
    here = one != 0
    inner = two != 0
    hashes = np.concatenate((one[here], two_key[here | inner] | np.uint64(1 << 42),
                             ((two_key << np.uint64(21)) | three)[inner]))
    same = owner[:-2]
    return (mix(hashes) >> np.uint64(64 - _GRAM_BITS),
            np.concatenate((same[here], same[here | inner], same[inner])))


def _counted(groups: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, gram) pairs and how often each occurs."""
    joined = np.sort((groups.astype(np.uint64) << np.uint64(_GRAM_BITS)) | grams)
    at = np.flatnonzero(np.concatenate(([len(joined) > 0], joined[1:] != joined[:-1])))
    counts = np.diff(np.append(at, len(joined)))
    joined = joined[at]
    return ((joined >> np.uint64(_GRAM_BITS)).astype(np.int64),
            joined & np.uint64((1 << _GRAM_BITS) - 1), counts)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language over all rows of a task, merged as they come."""
    names: dict[str, int] = {}
    parts: list[pd.DataFrame] = []

    def merged() -> list[pd.DataFrame]:
        return [pd.concat(parts).groupby(["lang", "gram"], as_index=False, sort=False)["n"].sum()] if parts else []

    for batch in batches:
        for rows, data, ends in chunks(batch, max_bytes=_CHUNK_BYTES):
            langs = np.array([names.setdefault(x, len(names)) for x in rows.column(0).to_pylist()])
            grams, owner = _grams(data, ends)
            lang, gram, n = _counted(langs[owner], grams)
            parts.append(pd.DataFrame({"lang": lang, "gram": gram.astype(np.int64), "n": n}))
            if sum(map(len, parts)) > _MERGE_ROWS:
                parts = merged()
    for counts in merged():
        for first in range(0, len(counts), 100_000):
            part = counts[first:first + 100_000]
            yield pa.RecordBatch.from_pandas(
                part.assign(lang=np.array(list(names), object)[part["lang"]]), preserve_index=False)


def language_profiles(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``PROFILE`` most frequent n-grams of each language: ``lang``, ``gram`` (its hash), ``place``.

    Rows whose language or text is NULL teach nothing. Ties go to the smaller hash.
    """
    counts = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna().mapInArrow(
        _count_by_language, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return counts.withColumn("place", F.row_number().over(best) - 1).where(F.col("place") < PROFILE).select(
        "lang", "gram", "place")


def _nearest(langs: list[str], grams: np.ndarray, places: np.ndarray):
    """Score texts against a table of places: a row for each known n-gram, a column for each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch, " text", _CHUNK_BYTES):
                n = rows.num_rows
                hashes, owner = _grams(data, ends)
                text, gram, count = _counted(owner, hashes)
                order = np.lexsort((gram, -count, text))
                text, gram = text[order], gram[order]
                firsts = np.searchsorted(text, np.arange(n))
                place = np.arange(len(text)) - firsts[text]
                top = place < PROFILE
                text, gram, place = text[top], gram[top].astype(np.int64), place[top]
                size = np.bincount(text, minlength=n)
                at = np.minimum(np.searchsorted(grams, gram), max(len(grams) - 1, 0))
                known = grams[at] == gram if len(grams) else np.zeros(len(gram), bool)
                away = np.full((n, len(langs)), np.inf)
                for i in range(len(langs)):
                    out = np.full(len(gram), PROFILE)
                    listed = known & (places[at, i] < PROFILE)
                    out[listed] = np.abs(places[at[listed], i] - place[listed])
                    away[:, i] = np.bincount(text, out, minlength=n) / np.maximum(size, 1) / PROFILE
                found = (size > 0) & (len(langs) > 0)
                best = away.argmin(1) if langs else np.zeros(n, int)
                score = np.where(found, 1 - away.min(1, initial=1), 0.0)
                names = np.array([*langs, UNDETERMINED], object)[np.where(found, best, len(langs))]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array(names, pa.string()), pa.array(score)],
                    [*rows.schema.names[1:], "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, profiles: DataFrame, keep: Sequence[str] = ("doc_id",),
                      text_column: str = "text") -> DataFrame:
    """The nearest language of every text: the columns to ``keep``, ``lang_pred`` and ``score``.

    ``score`` is 1 for a profile equal to the language's and 0 for one without a
    common n-gram; equally near languages go to the first by name. A NULL text,
    or one without any letter, is ``und`` with score 0. The driver holds the
    profiles, which are ``PROFILE`` rows a language at most.
    """
    rows = profiles.toPandas()
    langs = sorted(rows["lang"].unique())
    grams = np.sort(rows["gram"].unique()).astype(np.int64)
    places = np.full((len(grams), len(langs)), PROFILE)
    places[np.searchsorted(grams, rows["gram"]), np.searchsorted(np.array(langs, object), rows["lang"])] = rows["place"]
    kept = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return docs.select(F.col(text_column).alias(" text"), *[F.col(f"`{name}`") for name in keep]).mapInArrow(
        _nearest(langs, grams, places), f"{kept}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of ``documents``, learning from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    profiles = language_profiles(docs.where(~held_out))
    return identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
