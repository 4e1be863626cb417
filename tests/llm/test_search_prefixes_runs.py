"""Exact product search, conversation prefixes and periodic runs against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm import conversation_trie, product_search
from llm.conversation_trie import closings, conversation_prefixes, ordered_turns
from llm.periodic_runs import periodic_runs, run_digests
from llm.product_search import embedding_products, largest_products

NAN, INF = float("nan"), float("inf")


def products(vectors: dict[int, list], queries: set[int], k: int) -> dict[int, list]:
    """Brute force over all pairs."""
    fixed = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    return {q: sorted(((i, sum(a * b for a, b in zip(fixed[q], fixed[i]))) for i in fixed if i != q),
                      key=lambda pair: (-pair[1], pair[0]))[:k] for q in queries & set(fixed)}


def found(result) -> dict[int, list]:
    rows = defaultdict(list)
    for row in sorted(result.collect(), key=lambda row: (row["query_id"], row["rank"])):
        assert row["rank"] == len(rows[row["query_id"]]) + 1
        rows[row["query_id"]].append((row["vec_id"], row["score"]))
    return dict(rows)


@pytest.mark.parametrize("shape", ["clusters", "shapeless", "equal"])
def test_largest_products_equal_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(product_search, "QUERIES", 7)
    monkeypatch.setattr(product_search, "PIVOTS", 12)
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(5, 6)) * (20 if shape == "clusters" else 0)
    vectors = {int(i): (centres[i % 5] + (random_.normal(size=6) if shape != "equal" else 0.5)).tolist() for i in range(400)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert found(largest_products(rows, F.col("vec_id") % 3 == 0)) == products(vectors, set(range(0, 400, 3)), 5)


def test_clustered_rows_are_not_copied_to_all_groups():
    centres = np.eye(4) * 100
    cells = product_search.Cells(centres, 101.0)
    cells.bound({i: 8_192 for i in range(4)}, {i: 1.0 for i in range(4)}, [(i, 1.0) for i in range(4) for _ in range(6)], 5)
    assert (cells.needed_by(centres) == np.eye(4, dtype=bool)).all()


def test_products_of_odd_vectors(spark):
    # Made up for the test: unusable, zero, repeated and very large vectors.
    rows = [(0, [1.0, 2.0]), (0, [1.0, 1.0]), (1, [0.0, 0.0]), (2, None), (3, [None, 1.0]), (4, [NAN, 1.0]), (5, [INF, 1.0]),
            (6, [1.0]), (None, [9.0, 9.0]), (7, [-1.0, 0.001]), (8, [1e30, 1.0]), (9, [50_000.5, -3.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, score string, rank int")
    usable = {0: [1.0, 1.0], 1: [0.0, 0.0], 7: [-1.0, 0.001], 9: [50_000.5, -3.0]}
    assert found(largest_products(table, F.col("vec_id") >= 0)) == products(usable, set(usable), 5)
    assert largest_products(table.limit(0), F.lit(True)).count() == 0
    assert largest_products(table.where("vec_id = 1"), F.lit(True)).count() == 0


def test_products_of_stored_embeddings(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = {row["vec_id"]: row["embedding"] for row in table}
    assert found(embedding_products(spark, small_dir)) == products(vectors, {i for i in vectors if i % 50 == 0}, 5)


def prefixes(conversations: list[tuple[int, list]]) -> set[tuple]:
    """Brute force: every beginning of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
        ends[turns].append(i)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves),
                  sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                  hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()))
    return rows


def made_conversations() -> list[tuple[int, list | None]]:
    """Made up for the test: branching, equal, empty and one long conversation."""
    pick = random.Random(8)
    made = [(i, [(pick.choice(["user", "assistant"]), pick.choice(["", "a", "bb", "né 😀"])) for _ in range(pick.choice([0, 1, 2, 3, 5]))])
            for i in range(150)]
    made += [(i, [("user", "hi"), ("assistant", "yes")]) for i in range(150, 190)]
    return made + [(200, None), (201, [(None, None)]), (202, [("user", "x")] * 40), (203, [("user", "x")] * 39), (-5, [("use", "rx")])]


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 18])
def test_prefixes_equal_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    made = made_conversations()
    table = spark.createDataFrame([(i, turns, "x") for i, turns in made],
                                  "conv_id long, turns array<struct<role: string, text: string>>, depth string")
    # Shards end where batches do: with small ones there are so many that spines are merged more than once.
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, 5)
    try:
        assert {tuple(row) for row in conversation_prefixes(table).collect()} == prefixes(made)
    finally:
        spark.conf.set(batch, before)
    assert conversation_prefixes(table.limit(0)).count() == 0


def test_closings_of_parentheses():
    text = "((()())())"
    signs = np.array([1 if x == "(" else -1 for x in text])
    assert closings(np.cumsum(signs), np.flatnonzero(signs > 0)).tolist() == [9, 6, 3, 5, 8]


def test_turns_are_ordered(spark):
    rows = spark.createDataFrame([(1, 2, "b", "c"), (1, None, None, "z"), (1, 2, "a", None)], "conv_id long, turn long, role string, text string")
    assert [tuple(turn) for turn in ordered_turns(rows).first()["turns"]] == [("", "z"), ("a", ""), ("b", "c")]


def runs(text: str | None) -> tuple[list, str]:
    """Brute force: every period at every word."""
    words, out = re.findall(r"[^\x20\x09-\x0D]+", text or ""), []
    for period in range(1, len(words) // 4 + 1):
        first = 0
        while first + period < len(words):
            last = first
            while last + period < len(words) and words[last] == words[last + period]:
                last += 1
            length = last + period - first
            smaller = any(words[first:last + period - d] == words[first + d:last + period] for d in range(1, period))
            if last > first and length >= max(6, 4 * period) and not smaller:
                out.append((first, length, period))
            first = last + 1
    dropped = {i for first, length, period in out for i in range(first + period, first + length)}
    return sorted(out, key=lambda run: (run[0], run[2])), " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def looping() -> list[str | None]:
    """Made up for the test: texts that loop, and odd ones."""
    pick = random.Random(4)
    texts = [None, "", " \t\n", "one", "a a a a a a", "A a A a A a A a", "日本 日本\n日本 日本 日本 日本 ", "x y " * 200 + "z"]
    for _ in range(300):
        words = pick.choices(pick.choice(["ab", "abcdef"]), k=pick.randrange(40))
        texts.append(pick.choice(["", " "]) + pick.choice([" ", "\n "]).join(words + words[-pick.randint(1, 6):] * pick.randint(0, 7)))
    return texts


def test_runs_equal_brute_force(spark, looping):
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(looping)], "doc_id long, text string, runs int")
    for row in periodic_runs(docs).collect():
        expected, collapsed = runs(looping[row["doc_id"]])
        assert ([(run["start"], run["length"], run["period"]) for run in row["runs"]], row["collapsed"]) == (expected, collapsed)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_run_digests(spark, looping):
    docs = spark.createDataFrame(list(enumerate(looping)), "doc_id long, text string")
    for row in run_digests(docs).collect():
        expected, collapsed = runs(looping[row["doc_id"]])
        best = min(expected, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in expected)
        assert tuple(row)[1:] == (len(expected), *best, 1000 * best[1] // best[2] if expected else None,
                                  hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed.encode()).hexdigest())
