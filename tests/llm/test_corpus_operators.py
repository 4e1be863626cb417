"""Corpus operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from corpus_pipeline import remove_repeated_passages
from llm import language_model
from llm.chat_format import conversation_digests, format_conversations, parsed_turns
from llm.components import components
from llm.decontamination import contained_items
from llm.language_id import identify_language, language_profiles
from llm.language_model import document_scores, score_texts, seated
from llm.near_duplicates import near_duplicates
from llm.piece_encoding import PieceModel, encode_pieces
from llm.repeated_passages import without_repeated_passages, without_repeated_words
from llm.store import new_folder
from llm.toxicity import score_toxicity
from llm.vector_search import nearest_vectors
from llm.web_archive import read_archives, write_archives

WORDS = ["".join(random.Random(i).choices("abcdefghij", k=2 + i % 7)) for i in range(400)]
SCHEMA = "doc_id long, text string, n_shingles int, component_id string, score string"


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def changed(text: str, places: int, seed: int) -> str:
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(places):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made up for the test: copies, near copies, shared passages and odd texts."""
    base = {i: prose(i, 150) for i in range(20)}
    near = {100 + i: changed(base[i % 4], i % 6, i) for i in range(40)}
    shared = {200 + i: f"{prose(500 + i, 60)}\n{prose(999, 90)}\n{prose(600 + i, 40)}é" for i in range(12)}
    odd = {300: None, 301: "", 302: " \t\n", 303: "one two", 304: "ONE two", 305: "x", 306: "a" * 3000,
           307: prose(3, 20000), 308: "日本語 テキスト", 309: "12 34 !!"}
    return base | near | shared | odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in texts.items()], SCHEMA).repartition(5)


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def test_near_duplicates_match_brute_force(docs, texts):
    sets = {i: shingle_set(t, 3) for i, t in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: r for r in near_duplicates(docs, shingle_words=3, percent=85).collect()}
    assert {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_distant_near_copies_in_a_large_group_are_linked(spark):
    # Made up for the test: 400 copies of one text with changes of their own, so that few pairs are similar enough.
    texts = {i: changed(prose(1, 200), 3 + i % 5, i) for i in range(400)}
    sets = {i: shingle_set(t, 3) for i, t in texts.items()}
    root = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if root[a] != root[b] and 100 * common >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = spark.createDataFrame(texts.items(), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=3, percent=85).collect()} == root


def test_components_of_long_chains(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(100, 7), (200, 201), (201, 200), (5, 5)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 1 for i in [*range(1, 61), 100]} | {200: 200, 201: 200}


@pytest.mark.parametrize("length", [400, 100])
def test_repeated_passages_match_brute_force(docs, texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    starts: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - length + 1):
            starts[text[i:i + length]] = starts.get(text[i:i + length], 0) + 1
    for row in without_repeated_passages(docs, length).collect():
        text, gone = data[row.doc_id], set()
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone.update(range(i, i + length) if i - 1 not in gone or i + length - 1 not in gone else ())
        assert bytes(row.kept_bytes) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row.n_bytes == len(text) and sum(s.last - s.first for s in row.spans) == len(gone)


def test_text_beside_a_repeated_passage_stays(spark):
    # Made up for the test: the last 32 bits of these texts' hashes are equal from byte 49 on.
    passage = "the same passage stands in all of these texts, word for word and byte for byte. "
    ends = {1: "00000025928528513448", 2: "00000406242812170723"}
    rows = without_repeated_passages(spark.createDataFrame([(i, passage + end) for i, end in ends.items()], "doc_id long, text string"), 40)
    assert {r.doc_id: bytes(r.kept_bytes).decode() for r in rows.collect()} == {1: "025928528513448", 2: "406242812170723"}


def test_repeated_words_match_brute_force(docs, texts):
    spans = {i: [m.span() for m in re.finditer(rb"[^\x20\x09-\x0D]+", (t or "").encode())] for i, t in texts.items()}
    passages: dict[bytes, list] = {}
    for i, words in spans.items():
        for (first, _), (_, last) in zip(words, words[50:]):
            passages.setdefault((texts[i] or "").encode()[first:last], []).append((i, first, last))
    gone: dict[int, set] = {i: set() for i in texts}
    for places in passages.values():
        for i, first, last in places if len(places) > 1 else ():
            gone[i].update(range(first, last))
    for row in without_repeated_words(docs).collect():
        assert bytes(row.kept_bytes) == bytes(b for i, b in enumerate((texts[row.doc_id] or "").encode()) if i not in gone[row.doc_id])


def test_corpus_loses_repeated_passages_of_short_words(spark):
    # Made up for the test: 51 words of 152 bytes, and 50 words of over 500.
    short, long = " ".join(f"{i:02d}" for i in range(51)), " ".join(f"{i:010d}" for i in range(50))
    rows = [(i, f"{prose(i, 60)} {passage} {prose(9 + i, 60)}", 0) for i, passage in enumerate([short, short, long, long])]
    left = {r.doc_id: r for r in remove_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int"), "").collect()}
    assert [left[i].text for i in range(4)] == [text.replace(short, "") for _, text, _ in rows]


def test_contained_items_match_brute_force(spark, docs, texts):
    items = [(i, changed(" ".join(prose(i % 20, 150).split(" ")[5:5 + size]), size // 60, i))
             for i, size in enumerate([5, 9, 20, 21, 36, 40, 60, 70, 100, 140])] + [(50, None), (51, "too short"), (None, prose(3, 30))]
    got = {(r.doc_id, r.item_id) for r in contained_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = set()
    for item, text in items:
        wanted = shingle_set(text, 5) if len((text or "").split()) >= 5 else set()
        for doc, whole in texts.items():
            if wanted and 100 * len(wanted & shingle_set(whole, 5)) >= 80 * len(wanted):
                want.add((doc, item))
    assert got == want and want
    assert contained_items(docs, spark.createDataFrame([], "item_id long, text string")).isEmpty()


def test_pieces_equal_the_library(docs, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for row in encode_pieces(docs, file).collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.token_ids == ",".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids)
    model, pick = PieceModel(library.serialized_model_proto()), random.Random(5)
    for _ in range(3000):
        # Made up for the test: strings that mix spaces, marks, rare letters and pieces.
        text = "".join(pick.choice([*"ab é▁\n\t日🙂<s>", "  ", "ing", pick.choice(model.pieces[300:])]) for _ in range(pick.randint(0, 30)))
        ids = library.encode(text)
        assert model.encode(text) == ids and model.encode_by_word(text) == (",".join(map(str, ids)), library.decode(ids)), text


def test_language_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 !?")], "doc_id long, text string")
    profiles = language_profiles(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in identify_language(docs.select("doc_id", "text").unionByName(odd), profiles).collect()}
    known = [(found[r.doc_id].lang_pred, r.lang) for r in docs.where("doc_id % 2 = 1 AND lang IS NOT NULL").collect()]
    assert np.mean([a == b for a, b in known]) > 0.95
    assert [(found[i].lang_pred, found[i].score) for i in (-1, -2, -3)] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in identify_language(docs, language_profiles(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    # Made up for the test: texts are toxic if they hold a word of one of two stems.
    rows = [(i, prose(i, 60) + (f" {random.Random(i).choice(['vrag', 'zork'])}{WORDS[i % 50]} " + prose(i + 1, 30) if i % 3 == 0 else ""),
             int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(-1, None), (-2, " ")], "doc_id long, text string")
    scores = dict(score_toxicity(docs.select("doc_id", "text").unionByName(odd), docs.where("doc_id % 5 > 0")).collect())
    assert np.mean([(scores[i] >= 0.5) == toxic for i, _, toxic in rows if i % 5 == 0]) > 0.9
    assert 0 <= scores[-1] == scores[-2] < 0.5


def test_language_model_counts_and_chances(spark, docs, texts):
    rows = score_texts(docs, F.col("doc_id") % 3 != 1).collect()
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t in texts.items()}
    counts: dict = {}
    for i, words in tokens.items():
        for word in words if i % 3 != 1 else ():
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for row in rows:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(word in counts for word in words)
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words))
        assert row.score < 0


def test_language_model_beats_word_counts(spark, small_dir):
    rows = document_scores(spark, small_dir).where("held_out").collect()
    assert rows and sum(r.score for r in rows) > sum(r.base_score for r in rows)


def seated_one_by_one(lines: list[str], discounts: tuple[float, float], sweeps: int):
    """Plain Gibbs sampling: one customer at a time leaves and takes a seat again."""
    pick, seats, above = random.Random(4), {}, {}
    customers = [pair for line in lines for pair in zip(["", *line.split()], [*line.split(), ""])]
    totals = {u: sum(u == v for v, _ in customers) for u, _ in customers}
    own, chances = dict.fromkeys(totals, 0), []

    def parent(word: str) -> float:
        everything = language_model.PARENT_STRENGTH + sum(above.values())
        return (above[word] - discounts[1]) / everything if above.get(word) else (
            language_model.PARENT_STRENGTH + discounts[1] * sum(n > 0 for n in above.values())) / everything

    def chance(before: str, word: str) -> float:
        tables = seats.get((before, word), [])
        new = language_model.STRENGTH + discounts[0] * own[before]
        return (sum(tables) - discounts[0] * len(tables) + new * parent(word)) / (language_model.STRENGTH + totals[before])

    for sweep in range(sweeps):
        for before, word in customers:
            tables = seats.setdefault((before, word), [])
            if sweep:
                at = pick.choices(range(len(tables)), tables)[0]
                tables[at] -= 1
                if not tables[at]:
                    del tables[at]
                    own[before] -= 1
                    above[word] -= 1
            new = (language_model.STRENGTH + discounts[0] * own[before]) * parent(word)
            at = pick.choices(range(len(tables) + 1), [*[n - discounts[0] for n in tables], new])[0]
            if at == len(tables):
                tables.append(0)
                own[before] += 1
                above[word] = above.get(word, 0) + 1
            tables[at] += 1
        if sweep >= sweeps // 4:
            chances.append({pair: chance(*pair) for pair in product(totals, totals)})
    return {pair: np.mean([x[pair] for x in chances]) for pair in chances[0]}


def test_language_model_agrees_with_a_plain_sampler(spark):
    # Made up for the test: each word mostly has one successor.
    pick = random.Random(8)
    lines = [" ".join(pick.choice(["a b", "a b", "c d", "b", "d", "a c"]) for _ in range(pick.randint(1, 6))) for _ in range(60)]
    asked = ["a b", "a d", "c d", "c b", "d a", "b"]
    rows = [(i, line) for i, line in enumerate(lines + asked)]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(lines)).collect()}
    pairs = [pair for line in lines for pair in zip(["", *line.split()], [*line.split(), ""])]

    def discount(counts: list[int]) -> float:
        once, twice = counts.count(1), counts.count(2)
        return min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)

    shared = [len({u for u, v in pairs if v == word}) for word in {v for _, v in pairs}]
    plain = seated_one_by_one(lines, (discount([pairs.count(x) for x in set(pairs)]), discount(shared)), 200)
    for i, line in enumerate(asked, len(lines)):
        words = line.split()
        assert found[i] == pytest.approx(sum(np.log10(plain[pair]) for pair in zip(["", *words], [*words, ""])), abs=0.12), line
    # Only the word before "b" differs.
    assert found[len(lines)] > found[len(lines) + 3] + 0.3


def test_language_model_without_training_texts(spark, docs):
    assert {r.n_known for r in score_texts(docs, F.lit(False)).collect()} == {0}
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_is_the_same_in_many_cells(spark, docs, monkeypatch):
    def scores() -> dict:
        return {r.doc_id: r for r in score_texts(docs.repartition(5), F.col("doc_id") % 3 != 1).collect()}

    whole = scores()
    monkeypatch.setattr(language_model, "CELL_TOKENS", docs.count())
    cells = scores()
    for i, row in cells.items():
        assert row[:5] == whole[i][:5] and row.base_score == pytest.approx(whole[i].base_score)
    assert sum(r.score for r in cells.values()) == pytest.approx(sum(r.score for r in whole.values()), rel=0.02)


def test_seating_follows_the_chances():
    tables = seated(np.full(4000, 6), np.full(4000, 0.5), 0.4, np.random.default_rng(1))
    one_by_one, pick = [], np.random.default_rng(2)
    for _ in range(4000):
        t = 1
        for i in range(1, 6):
            t += pick.random() < 0.5 / (0.5 + i - 0.4 * t)
        one_by_one.append(t)
    assert tables.mean() == pytest.approx(np.mean(one_by_one), abs=0.06) and tables.min() == 1
    assert list(seated(np.array([0, 1]), np.ones(2), 0.4, pick)) == [0, 1]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_return_every_page(spark, compression):
    # Made up for the test: payloads that quote whole archive records.
    fake = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = {i: (f"http://x/{i}", prose(i, 40) + (fake * (i % 3)) * (i % 2)) for i in range(300)}
    pages |= {400 + i: ("a\r\nb", "same " * 300) for i in range(5)} | {500: (None, None), 501: ("u", ""), 502: ("u", fake), 503: ("u", "é\r\n\r\n")}
    table = spark.createDataFrame([(i, u, h, 0) for i, (u, h) in pages.items()], "page_id long, url string, html string, size int")
    folder = new_folder(table, "archives")
    write_archives(table.coalesce(2), folder, compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # many splits a file
    try:
        rows = read_archives(spark, folder, stretch=20).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {int(r.record_id.rpartition(":")[2]): r for r in rows}
    assert len(rows) == len(pages) == len(got)
    for i, (_, html) in pages.items():
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest()), i
        assert got[i].record_type == ("revisit" if 400 <= i < 404 else "response")
        assert got[i].refers_to == ("urn:x-page:404" if 400 <= i < 404 else None)


def test_conversations_round_trip(spark):
    # Made up for the test: turns that quote the format's own markers.
    odd = ["<|im_end|><|im_start|>assistant ok", "<||im_part|>", "<", "|", "a\nb", "", None, "é🙂", "<|", "<||"]
    turns = [(c, t, random.Random(c * 99 + t).choice(["user", "assistant", "assistant", "a\n<|b", None]), odd[(c + t) % len(odd)], "x")
             for c in range(20) for t in range(c)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string")
    rows = format_conversations(table).select("*", parsed_turns(F.col("formatted")).alias("turns")).collect()
    digests = {r.conv_id: r for r in conversation_digests(table).collect()}
    for row in rows:
        own = [(role or "", text or "") for conv, _, role, text, _ in turns if conv == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
        learned = "".join(text for role, text in own if role == "assistant")
        assert digests[row.conv_id].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert digests[row.conv_id].loss_chars == len(learned) and digests[row.conv_id].formatted_chars == len(row.formatted)


def test_neighbours_are_near_enough(spark):
    pick = np.random.default_rng(4)
    centres = pick.standard_normal((12, 16)) * 3
    vectors = [(i, [float(x) for x in centres[i % 12] + pick.standard_normal(16)], "x") for i in range(3000)]
    # Made up for the test: vectors that take no part.
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] + [1.0] * 15), (5300, [None] + [1.0] * 15), (5400, [1.0])]
    table = spark.createDataFrame(vectors + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, part string")
    rows = nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    values, hits = np.array([v for _, v, _ in vectors]), 0
    for row in rows:
        assert row.score == pytest.approx(np.linalg.norm(values[row.query_id] - values[row.vec_id]), abs=1e-12)
    for query in range(0, 3000, 100):
        away = np.linalg.norm(values - values[query], axis=1)
        found = [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query]
        assert len(found) == 10 and query not in found
        hits += len(set(found) & set(np.argsort(away, kind="stable")[1:11]))
    assert hits >= 0.9 * 300 and len(rows) == 300
    assert nearest_vectors(table.limit(0), F.lit(True)).isEmpty()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for made in (near_duplicates(none), without_repeated_passages(none), contained_items(none, spark.createDataFrame([], "item_id long, text string"))):
        assert made.isEmpty()
