"""The whole corpus pipeline on a small folder of tables."""

from __future__ import annotations

import random
import tempfile

import pytest

from corpus_pipeline import STAGES, run

WORDS = ["tale", "river", "morning", "of", "the", "and", "quiet", "stone", "walked", "under", "bright", "window", "letter", "garden", "slow"]
EXTRA = ("score", "lang_pred", "spans", "n_bytes", "kept_bytes")


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture
def folder(spark):
    """Made up for the test: a copy, a shared passage, a benchmark item, odd texts and columns named like results."""
    shared, item = prose(900, 70), prose(901, 40)
    texts = {i: prose(i, 120) for i in range(12)} | {20: prose(0, 120), 21: f"{prose(21, 60)} {shared} {prose(22, 60)} � end",
                                                     22: f"{prose(23, 60)} {shared} {prose(24, 60)}", 23: f"{prose(25, 50)} {item} {prose(26, 50)}",
                                                     24: None, 25: "", 26: "12 34 !!"}
    path = tempfile.mkdtemp(prefix="corpus-")
    extra = ", ".join(f"{name} string" for name in EXTRA)
    docs = spark.createDataFrame([(i, text, None if i == 3 else "en", "web", len(text or ""), *EXTRA) for i, text in texts.items()],
                                 f"doc_id long, text string, lang string, source string, n_chars long, {extra}")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline(spark, folder):
    assert {row["doc_id"] for row in run(spark, folder).collect()} == {*range(12), 21, 22}


def test_stages_keep_other_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.schema.names == before.schema.names
    rows = {row["doc_id"]: row for row in docs.collect()}
    assert all(tuple(row[name] for name in EXTRA) == EXTRA for row in rows.values())
    assert rows[3]["lang"] == "en" and rows[21]["text"].endswith(" � end") and prose(900, 70) not in rows[21]["text"]
    assert all(row["n_chars"] == len(row["text"]) for row in rows.values())


def test_pipeline_on_empty_tables(spark, folder):
    empty = tempfile.mkdtemp(prefix="corpus-")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert run(spark, empty).isEmpty()
