"""SentencePiece BPE encoding by backtracking, and decoding.

Merging characters step by step gives one result for each text. The same result
is found from left to right: take the longest piece that starts here (from an
Aho-Corasick pass over the text), accept it if it can stand next to the piece
before it, else try its next shorter prefix; when none fits, step back and mark
the position as failed, so no position is tried twice. Two pieces can stand
together if merging their joined text from single characters gives just them.

No piece joins a character with a later word mark, and characters that occur in
no longer piece join nothing, so texts are encoded in units cut there, and each
distinct unit is encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.textbatch import chunks

MARK = "▁"
NEVER = float("-inf")
# Characters up to which a plain scan for the best neighbours beats a queue.
SHORT = 64
# Distinct units and piece pairs that a worker remembers at a time.
REMEMBERED = 300_000


class PieceModel:
    """A BPE model with byte fallback, an unchanged alphabet and a leading word mark."""

    def __init__(self, proto: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=proto)
        count = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(count)]
        self.bytes = {i: bytes([int(self.pieces[i][3:5], 16)]) for i in range(count) if source.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.silent = {i for i in range(count) if source.is_control(i)}
        self.unknown = source.unk_id()
        special = {*self.bytes, *self.silent, self.unknown}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.scores = {piece: source.get_score(i) for piece, i in self.ids.items()}
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("a piece has a word mark behind another character: texts can't be cut at word marks")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if piece.strip(MARK) or len(piece) == 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.ids), None)
                        for piece in self.ids}
        joining = "".join(sorted({c for piece in self.ids if len(piece) > 1 for c in piece} - {MARK}))
        self.unit = re.compile(f"{MARK}*[{re.escape(joining)}]+|{MARK}+|[^{MARK}]")
        self.joined = {a + b for piece in self.ids for a, b in zip(piece, piece[1:])}
        self.joins_lines = any("\n" in pair for pair in self.joined)
        self.fits: dict[int, bool] = {}
        self.words = _Words(self)

    def merged(self, text: str) -> list[str]:
        """Pieces left after merging the best-scored neighbours again and again, leftmost first."""
        if len(text) > SHORT:
            return self._merged_long(text)
        parts = list(text)
        score = self.scores.get
        values = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while values and (best := max(values)) > NEVER:
            i = values.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del values[i]
            if i:
                values[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(values):
                values[i] = score(parts[i] + parts[i + 1], NEVER)
        return parts

    def _merged_long(self, text: str) -> list[str]:
        """The same with a queue of candidates, so that long texts take n log n steps."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        scores = self.scores

        def options(places):
            for i in places:
                if i >= 0 and after[i] < len(parts):
                    pair = parts[i] + parts[after[i]]
                    if pair in scores:
                        yield -scores[pair], i, pair, after[i]

        queue = list(options(range(len(parts))))
        heapify(queue)
        while queue:
            _, i, pair, j = heappop(queue)
            if parts[i] is None or after[i] != j or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j] = pair, None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for option in options((before[i], i)):
                heappush(queue, option)
        return [part for part in parts if part is not None]

    def _fit(self, left: str, right: str) -> bool:
        if left[-1] + right[0] not in self.joined:
            return True
        pair = self.ids[left] * len(self.pieces) + self.ids[right]
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[pair] = self.merged(left + right) == [left, right]
        return known

    def _backtrack(self, word: str) -> list[str]:
        """Pieces of a text with one word mark at most, at its start."""
        longest: list[str | None] = [None] * len(word)
        for end, piece in self.automaton.iter(word):
            start = end + 1 - len(piece)
            if longest[start] is None or len(longest[start]) < len(piece):
                longest[start] = piece
        if None in longest:
            return self.merged(word)
        failed = 0
        found: list[str] = []
        at, piece = 0, longest[0]
        while True:
            while piece is not None:
                end = at + len(piece)
                if not failed >> end & 1 and (not found or self._fit(found[-1], piece)):
                    break
                piece = self.shorter[piece]
            if piece is None:
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
                piece = self.shorter[piece]
                continue
            found.append(piece)
            at = end
            if at == len(word):
                return found
            piece = longest[at]

    def _encode_unit(self, unit: str) -> list[int]:
        marks = len(unit) - len(unit.lstrip(MARK))
        word = unit[max(marks - 1, 0):]
        pieces = self._backtrack(word)
        if marks > 1:
            # The last mark belongs to the word only if a piece of the word holds it.
            lone = pieces[0] == MARK
            pieces = self.merged(MARK * (marks - (not lone))) + pieces[lone:]
        ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[bytes([b])] for b in piece.encode())
        return ids

    def units(self, text: str) -> list[str]:
        return self.unit.findall(MARK + text.replace(" ", MARK)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for unit in self.units(text) for i in self._encode_unit(unit)]

    def encode_by_word(self, text: str) -> tuple[str, str]:
        """Comma-joined ids of a text and what they decode to, from remembered words.

        Texts in which runs of spaces or word marks could join across words are
        encoded whole.
        """
        spaced = text.replace("\n", " \n")
        if not text or text[0] in " \n" or "  " in spaced or MARK in text or self.joins_lines:
            ids = self.encode(text)
            return ",".join(map(str, ids)), self.decode(ids)
        words = self.words
        found = [words[word] for word in spaced.split(" ")]
        return ",".join([ids for ids, _ in found]), "".join([part for _, part in found]).removeprefix(" ")

    def _text(self, ids: list[int]) -> str:
        parts = (self.bytes[i] if i in self.bytes else b"" if i in self.silent
                 else " ⁇ ".encode() if i == self.unknown else self.pieces[i].encode() for i in ids)
        return b"".join(parts).decode("utf-8", "replace").replace(MARK, " ")

    def decode(self, ids: list[int]) -> str:
        return self._text(ids).removeprefix(" ")


class _Words(dict):
    """Comma-joined ids and decoded text of words; forgets all when full.

    A word stands for itself with a word mark before it, or, if it starts with
    a line break, for itself alone.
    """

    def __init__(self, model: PieceModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> tuple[str, str]:
        if len(self) >= REMEMBERED:
            self.clear()
        units = self.model.unit.findall(word if word[:1] == "\n" else MARK + word)
        ids = [i for unit in units for i in self.model._encode_unit(unit)]
        made = self[word] = ",".join(map(str, ids)), self.model._text(ids)
        return made


@lru_cache(maxsize=1)
def piece_model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _encode(proto: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(proto)
        for batch in batches:
            for rows, _, _ in chunks(batch):
                ids, texts, counts = [], [], []
                for text in rows.column(0).to_pylist():
                    joined, decoded = model.encode_by_word(text or "")
                    ids.append(joined)
                    counts.append(joined.count(",") + 1 if joined else 0)
                    texts.append(decoded)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                    [*rows.schema.names[1:], "n_tokens", "token_ids", "decoded"])
    return run


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns each row's id, ``n_tokens``, ``token_ids`` (decimal ids joined by
    commas) and ``decoded``, the text that the ids stand for. A NULL or empty
    text has no tokens. The driver reads the model file and sends it along.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(text_column).cast("string").alias("text"), F.col(id_column)).mapInArrow(
        _encode(proto), f"`{id_column}` {kind}, n_tokens long, token_ids string, decoded string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of ``documents``, with digests of their ids and of the decoded texts.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
