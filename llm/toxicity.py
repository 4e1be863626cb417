"""Toxic texts by a recurrent network over overlapping windows of words.

A word enters the network as the embedding of the whole word next to those of its
first and last characters, so inflected forms of a known stem are recognised. A
gated recurrent layer reads each window in both directions, attention pools its
states, and a window's score follows. A text's score is the smooth maximum over
all its windows, which overlap. Training uses numpy only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.textbatch import chunks, text_bytes, word_spellings

# Labelled texts that the network learns from, at most, of each label.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_000, 2_000
WINDOW, STRIDE = 32, 24
HIDDEN, EMBEDDING = 8, 8
# Rows of the word, first-characters and last-characters tables.
BUCKETS = (1 << 15, 1 << 14, 1 << 14)
FIRST, LAST = 4, 3
# Passes over the sample, more if it takes them to make so many updates.
EPOCHS, UPDATES = 2, 400
BATCH_WORDS = 2_000


def word_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word's three embeddings, and the texts' word offsets."""
    hashes, bounds = word_spellings(data, ends, FIRST, LAST)
    return np.stack([x % np.uint64(size) for x, size in zip(hashes, BUCKETS)], 1).astype(np.int32), bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and word count of each window, and the text it belongs to.

    Windows start every ``STRIDE`` words and the last one reaches the end of the
    text. A text without words has one empty window.
    """
    counts = np.diff(bounds)
    many = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(counts)), many)
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    return bounds[text] + nth * STRIDE, np.minimum(counts[text] - nth * STRIDE, WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _pooled(scores: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Smooth maximum of each text's window scores, and each window's share in it."""
    firsts = np.searchsorted(text, np.arange(texts))
    top = np.maximum.reduceat(scores, firsts)
    parts = np.exp(scores - top[text])
    sums = np.add.reduceat(parts, firsts)
    return top + np.log(sums), parts / sums[text]


class WindowNetwork:
    """Embeddings, a bidirectional gated recurrent layer, attention and a linear score."""

    def __init__(self, seed: int = 23):
        random = np.random.default_rng(seed)

        def weights(*shape):
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {f"table{i}": np.zeros((size, EMBEDDING), np.float32) for i, size in enumerate(BUCKETS)}
        for way in "fb":
            self.p[f"in_{way}"] = weights(len(BUCKETS) * EMBEDDING, 3 * HIDDEN)
            self.p[f"bias_{way}"] = np.zeros(3 * HIDDEN, np.float32)
            self.p[f"gates_{way}"] = weights(HIDDEN, 2 * HIDDEN)
            self.p[f"state_{way}"] = weights(HIDDEN, HIDDEN)
        self.p |= {"attend": weights(2 * HIDDEN, HIDDEN), "focus": weights(HIDDEN), "score": weights(2 * HIDDEN),
                   "offset": np.array([-3], np.float32)}

    def forward(self, features: np.ndarray, first: np.ndarray, count: np.ndarray, keep: bool = False):
        """Scores of windows over a run of words; with ``keep``, also what training needs."""
        p, n = self.p, len(first)
        words = np.concatenate([np.take(p[f"table{i}"], features[:, i], axis=0) for i in range(len(BUCKETS))], 1)
        inside = np.arange(WINDOW)[:, None] < count
        at = np.where(inside, first + np.arange(WINDOW)[:, None], len(words))
        real = inside.astype(np.float32)[:, :, None]
        states = np.zeros((WINDOW, n, 2 * HIDDEN), np.float32)
        steps = {}
        for way, side in (("f", 0), ("b", HIDDEN)):
            inputs = np.concatenate((words @ p[f"in_{way}"] + p[f"bias_{way}"], np.zeros((1, 3 * HIDDEN), np.float32)))
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(WINDOW) if way == "f" else reversed(range(WINDOW)):
                x = np.take(inputs, at[t], axis=0)
                gates = _sigmoid(x[:, :2 * HIDDEN] + h @ p[f"gates_{way}"])
                z, r = gates[:, :HIDDEN] * real[t], gates[:, HIDDEN:]
                fresh = np.tanh(x[:, 2 * HIDDEN:] + (r * h) @ p[f"state_{way}"])
                if keep:
                    steps[way, t] = h, gates, fresh
                h = h + z * (fresh - h)
                states[t, :, side:side + HIDDEN] = h
        looks = np.tanh(states @ p["attend"])
        share = np.exp(looks @ p["focus"]) * real[:, :, 0]
        share /= share.sum(0) + 1e-9
        pooled = (share[:, :, None] * states).sum(0)
        scores = pooled @ p["score"] + p["offset"]
        return (scores, (words, at, real, states, steps, looks, share, pooled)) if keep else scores

    def slopes(self, features: np.ndarray, kept: tuple, error: np.ndarray) -> dict[str, np.ndarray]:
        """Derivatives of the loss, given those by window score."""
        p = self.p
        words, at, real, states, steps, looks, share, pooled = kept
        out = {"score": error @ pooled, "offset": error.sum(keepdims=True)}
        back = error[:, None] * p["score"]
        near = (states * back).sum(2)
        look = share * (near - (share * near).sum(0))
        out["focus"] = np.einsum("tn,tnh->h", look, looks)
        inner = look[:, :, None] * p["focus"] * (1 - looks ** 2)
        out["attend"] = np.einsum("tns,tnh->sh", states, inner)
        by_state = share[:, :, None] * back + inner @ p["attend"].T
        by_word = np.zeros((len(words) + 1, words.shape[1]), np.float32)
        for way, side in (("f", 0), ("b", HIDDEN)):
            gates_w, state_w = p[f"gates_{way}"], p[f"state_{way}"]
            by_gates, by_fresh_w = np.zeros_like(gates_w), np.zeros_like(state_w)
            by_input = np.zeros((len(words) + 1, 3 * HIDDEN), np.float32)
            carried = np.zeros((at.shape[1], HIDDEN), np.float32)
            for t in reversed(range(WINDOW)) if way == "f" else range(WINDOW):
                h, gates, fresh = steps[way, t]
                z, r = gates[:, :HIDDEN] * real[t], gates[:, HIDDEN:]
                total = carried + by_state[t, :, side:side + HIDDEN]
                by_fresh = total * z * (1 - fresh ** 2)
                by_reset = by_fresh @ state_w.T
                by_gate = np.concatenate((total * (fresh - h) * real[t], by_reset * h), 1) * gates * (1 - gates)
                by_fresh_w += (r * h).T @ by_fresh
                by_gates += h.T @ by_gate
                carried = total * (1 - z) + by_reset * r + by_gate @ gates_w.T
                by_input[at[t]] += np.concatenate((by_gate, by_fresh), 1)  # a word stands once at most at place t
            by_input = by_input[:-1]
            out |= {f"gates_{way}": by_gates, f"state_{way}": by_fresh_w, f"in_{way}": words.T @ by_input,
                    f"bias_{way}": by_input.sum(0)}
            by_word[:-1] += by_input @ p[f"in_{way}"].T
        for i, size in enumerate(BUCKETS):
            out[f"table{i}"] = np.stack([np.bincount(features[:, i], by_word[:-1, i * EMBEDDING + j], minlength=size)
                                         for j in range(EMBEDDING)], 1).astype(np.float32)
        return out


def train_network(texts: pa.Array, toxic: np.ndarray, seed: int = 29) -> WindowNetwork:
    """Learn from labelled texts by Adam on the log loss of each text's score."""
    network, random = WindowNetwork(), np.random.default_rng(seed)
    features, bounds = word_features(*text_bytes(texts))
    means = {name: np.zeros_like(x) for name, x in network.p.items()}
    squares = {name: np.zeros_like(x) for name, x in network.p.items()}
    step = epoch = 0
    while len(toxic) and (epoch < EPOCHS or step < UPDATES):
        epoch += 1
        order = random.permutation(len(toxic))
        sizes = np.cumsum(np.diff(bounds)[order] + WINDOW)
        for rows in np.split(order, np.flatnonzero(np.diff(sizes // BATCH_WORDS)) + 1):
            if not len(rows):
                continue
            own = np.concatenate([features[bounds[i]:bounds[i + 1]] for i in rows])
            first, count, text = windows(np.concatenate(([0], np.cumsum(np.diff(bounds)[rows]))))
            scores, kept = network.forward(own, first, count, keep=True)
            whole, part = _pooled(scores, text, len(rows))
            error = (_sigmoid(whole) - toxic[rows]) / len(rows)
            step += 1
            for name, slope in network.slopes(own, kept, (error[text] * part).astype(np.float32)).items():
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.001 * (slope ** 2 - squares[name])
                network.p[name] -= 0.01 * (means[name] / (1 - 0.9 ** step)) / (np.sqrt(squares[name] / (1 - 0.999 ** step)) + 1e-7)
    return network


def _scored(network: WindowNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, ends in chunks(batch, max_bytes=1 << 18):
                features, bounds = word_features(data, ends)
                first, count, text = windows(bounds)
                scores = [network.forward(features[first[i]:first[i] + STRIDE * 4096 + WINDOW], first[i:i + 4096] - first[i], count[i:i + 4096])
                          for i in range(0, len(first), 4096)]
                whole, _ = _pooled(np.concatenate(scores).astype(np.float64), text, rows.num_rows)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(_sigmoid(whole))], ["id", "score"])
    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """Score every text from 0 to 1, higher for texts like those labelled 1.

    ``labelled`` has ids of ``docs`` and their labels; at most ``TOXIC_SAMPLE``
    and ``CLEAN_SAMPLE`` of them, chosen by a hash of the id, are learned from.
    Other labels than 0 and 1, NULL included, teach nothing. NULL and blank texts
    get the network's score of no words. Returns the id and ``score``.
    """
    labels = labelled.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")).dropna()
    sample = None
    for label, most in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE)):
        part = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(most)
        sample = part if sample is None else sample.unionAll(part)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = texts.join(F.broadcast(sample), "id").orderBy(F.xxhash64("id"), "id").select("text", "toxic").toArrow()
    network = train_network(known.column("text").combine_chunks(), known.column("toxic").to_numpy().astype(np.float32))
    return texts.mapInArrow(_scored(network), f"id {docs.schema[id_column].dataType.simpleString()}, score double").withColumnRenamed(
        "id", id_column)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score ``documents``, learning from four fifths of ``labels``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
