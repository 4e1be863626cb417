"""From raw documents to token ids: a training corpus in five stages.

Each stage takes and returns a table with the columns of ``documents``; the last
returns token ids. ``run`` writes every stage's result to the shared folder and
starts the next one from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.decontamination import contained_items
from llm.language_id import UNDETERMINED, identify_language, language_profiles
from llm.near_duplicates import near_duplicates
from llm.piece_encoding import encode_pieces
from llm.repeated_passages import without_repeated_words
from llm.store import stored

# Texts whose letters resemble no known language any more than this are dropped.
LEAST_LANGUAGE_SCORE = 0.2
# Words from which a repeated passage is removed.
PASSAGE_WORDS = 51


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The columns under names that no operator gives its results, and these names by the columns' own."""
    names = {name: f"column_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or of no known language; name the language where it is missing."""
    rows, names = _numbered(docs)
    named = identify_language(rows, language_profiles(docs), keep=rows.columns, text_column=names["text"])
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return named.where(known).withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred")).select(*rows.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    extra = near_duplicates(docs, shingle_words=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of over 50 words that occur more than once out of the texts; drop texts with nothing left."""
    rows, names = _numbered(docs)
    key, text = names["doc_id"], names["text"]
    left = without_repeated_words(rows, PASSAGE_WORDS, key, text, keep=[name for name in rows.columns if name not in (key, text)])
    # Passages end where words do, so no character is cut.
    kept = left.withColumn(text, F.col("kept_bytes").cast("string")).where(F.trim(text) != "")
    return kept.withColumn(names["n_chars"], F.length(text).cast(docs.schema["n_chars"].dataType)).select(*rows.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    found = contained_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with the text they decode to."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
