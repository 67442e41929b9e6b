"""The corpus operators against plain versions, on small made-up rows with nulls, repeats and long texts."""

from __future__ import annotations

import gzip
import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from examforge.llm import host_rules, language, language_model, near_duplicates, passages, quality, secrets, segmentations, token_counts, warc
from tests.llm import plain

SCHEMA = "doc_id long, text string, source string, secrets string, score string"


def _texts() -> dict[int, str | None]:
    """Made-up texts: random words, near and exact copies, odd and long ones, and invented credentials."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ba", "Zü", "ko", "e", "日本") for b in ("n", "la", "ri", "x1", "ß", "-", ".")]
    texts: dict[int, str | None] = {i: " ".join(draw.choices(vocabulary, k=draw.choice((3, 40, 90)))) for i in range(40)}
    own = texts[0].split() if len(texts[0].split()) > 30 else (texts[0] + " ") .split() * 20
    for i in range(40, 80):  # near copies, each with a word changed
        own = list(own)
        own[draw.randrange(len(own))] = draw.choice(vocabulary)
        texts[i] = " ".join(own)
    texts |= {80: None, 81: "", 82: " \n\t", 83: texts[1], 84: texts[1].upper(), 85: "one", 86: "x" * 5000,
              87: "line a b\nline a b\n# $ |\n" * 40, 88: " wide　space\u0085 ▁ 😀",
              89: 'PassWord: "abc123def" token=ab secret = \'zzzzzz\' AKIA' + "Q7" * 9 + " " + "0a" * 15,
              90: " ".join(draw.choices(vocabulary, k=30_000))}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(k, v, f"s{k % 3}" if k % 7 else None, "clash", "clash") for k, v in texts.items()], SCHEMA)


def test_passages(spark, texts, documents):
    items = [("a", " ".join(texts[2].split()[:25])), ("b", "One"), ("c", None), (None, texts[3]), ("a", texts[2]), ("d", "...")]
    table = spark.createDataFrame(items, "item_id string, text string")
    want = plain.passages(texts, items)
    for block in (8 << 20, 300):
        rows = passages.benchmark_passages(documents, table, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.spans), list(r["items"])) for r in rows} == want
        assert len(rows) == len(texts)


def test_near_duplicates(texts, documents):
    for size, percent in ((3, 85), (5, 80)):
        rows = near_duplicates.near_duplicates(documents, size, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_duplicates(texts, size, percent)


def test_a_large_group_of_near_copies(spark):
    """Made-up copies of one text with up to nine words changed: some are linked, some only look alike."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(900)}" for _ in range(150)]
    texts = {}
    for i in range(240):
        own = list(base)
        for at in draw.sample(range(150), draw.randrange(10)):
            own[at] = f"w{draw.randrange(900)}"
        texts[i] = " ".join(own)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain.near_duplicates(texts, 3, 85)


def test_near_copies_among_texts_with_common_boilerplate(spark):
    """Made-up texts that share four fifths of their words; each has one near copy, barely similar enough."""
    draw = random.Random(11)
    base, texts = [f"w{draw.randrange(900)}" for _ in range(196)], {}
    for i in range(0, 400, 2):
        own = [*base, *(f"v{draw.randrange(10**6)}" for _ in range(44))]
        texts[i] = " ".join(own)
        for at in range(200, 233, 8):
            own[at] = "changed"
        texts[i + 1] = " ".join(own)
    want = plain.near_duplicates(texts, 5, 80)
    assert len({group for _, group in want.values()}) == 200
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want


def test_near_duplicates_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, [
        Row(doc_id=1, n_shingles=2, component_id=1, kept=True), Row(doc_id=2, n_shingles=2, component_id=1, kept=False),
        Row(doc_id=None, n_shingles=2, component_id=None, kept=True), Row(doc_id=None, n_shingles=0, component_id=None, kept=True)]))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in left) == ["1", "None", "None"]


def test_archives_and_salvage(spark, tmp_path):
    pages = [(1, "http://a.b/ c", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "é" * 60), (5, "u", "short"), (6, "u", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    for most in (100, 0):
        folder = str(tmp_path / f"archive-{most}")
        warc.write_archives(warc.with_revisits(table, most_broadcast=most), folder)
        rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
        assert all(r.damage is None for r in rows.values()) and len(rows) == 6
        assert rows["<urn:page:2>"].refers_to == "<urn:page:1>" and rows["<urn:page:2>"].payload_bytes == 200
        assert {i: bytes(rows[f"<urn:page:{i}>"].payload).decode() for i in (1, 3, 4, 5, 6)} == {i: h or "" for i, _, h in pages if i != 2}
    body = b"HTTP/1.1 200 OK\r\n\r\nhello"
    good = b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    for broken in (good.replace(b"24", b"99"), good[:-9], b"noise WARC/1.0\r\n"):  # deliberately damaged for the test
        for data in (good + broken + good, gzip.compress(good) + broken + gzip.compress(good)):
            found = list(warc.salvage(data))
            assert [isinstance(x, str) for *_, x in found] == [False, True, False]
            assert found[0][1] == found[1][0] and found[1][1] == found[2][0] and found[2][2].payload == b"hello"
        member = gzip.compress(good + broken + good)
        assert [(a, b, isinstance(x, str)) for a, b, x in warc.salvage(member + good)] == [
            *((0, len(member), damaged) for damaged in (False, True, False)), (len(member), len(member + good), False)]


def test_archives_of_many_members_take_linear_time():
    """Made-up archives: four times the members take far less than sixteen times the time."""
    noise = random.Random(7).randbytes(8000)
    member = gzip.compress(b"WARC/1.0\r\nContent-Length: 8000\r\n\r\n" + noise + b"\r\n\r\n")
    times = []
    for n in (2000, 8000):
        start = time.process_time()
        assert sum(1 for _ in warc.salvage(member * n)) == n
        times.append(time.process_time() - start)
    assert times[1] < 9 * times[0]


def test_token_counts(texts, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = Tokenizer.from_file(path)
    want = {k: len(vocabulary.encode(v or "", add_special_tokens=False)) for k, v in texts.items()}
    with open(path, encoding="utf-8") as file:
        content = file.read()
    for settings in ({"words_apart": True}, {"chunk": 700, "overlap": 60}):
        assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, content, **settings).collect()} == want


def test_long_texts_without_spaces():
    """Made-up Chinese text with and without punctuation: counts are exact, and little is encoded twice."""
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = []

    class Counting:
        def encode(self, text, **settings):
            encoded.append(len(text))
            return vocabulary.encode(text, **settings)

    draw = random.Random(9)
    for characters, most in (("的一是不了人我在有他这中大来上国，。", 1.2), ("的一是不了人我在有他这中大来上国", 4)):
        text, encoded[:] = "".join(draw.choices(characters, k=60_000)), []
        assert token_counts.count_long(Counting(), text, 6000, 500) == len(vocabulary.encode(text, add_special_tokens=False))
        assert sum(encoded) < most * len(text)


def test_quality(spark):
    draw = random.Random(1)  # made-up good prose and junk
    rows = [(" ".join(draw.choices(("the", "tree", "and", "river", "was"), k=50)), 1) for _ in range(60)]
    rows += [("$$$ ".join(draw.choices(("buy", "now", "win"), k=50)), 0) for _ in range(30)] + [(None, 1), ("", 0)]
    table = spark.createDataFrame(rows, "text string, label int")
    scored = quality.score_quality(table, quality.fit_neighbours(table.limit(70), dimensions=8)).collect()
    assert all((r.score >= 0.3) == (r.label == 1) for r in scored if r.text) and all(0 <= r.score <= 1 for r in scored)
    empty = quality.fit_neighbours(table.limit(0))
    assert quality.score_quality(table, empty).count() == len(rows)


def test_secrets(texts, documents):
    found = secrets.find_secrets(documents)
    kinds = [rule.kind for rule in secrets.RULES[:3]]
    got = {r.doc_id: [(s.start, kinds.index(s.kind), s.end) for s in r.secrets if s.kind in kinds] for r in found.collect()}
    assert got == {k: plain.secrets(v) for k, v in texts.items()} and len(got[89]) == 4
    clean = {r.doc_id: r.text for r in secrets.redact(found).collect()}
    assert clean[89] == "[assign]\" token=ab [assign]' [access] [hex]"
    assert all(clean[k] == v for k, v in texts.items() if k != 89)


def test_trigram_queries():
    assert secrets.trigram_queries(r"[0-9a-f]{24,}") == []
    assert secrets.trigram_queries("AKIA[A-Z0-9]+") == [frozenset({frozenset({"aki", "kia"})})]


def test_host_rules(texts, documents):
    rows = host_rules.judge_documents(documents).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        k: plain.figures(v) for k, v in texts.items()}
    assert all(not r.kept for r in rows if r.base_failed) and host_rules.judge_documents(documents.limit(0)).count() == 0


def test_segmentations(texts, documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        rows = segmentations.sample_segmentations(documents, file.read(), samples=3).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.exact for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    assert all(r.log_inclusion <= 1e-9 and np.isfinite(r.log_probability) for r in rows)


def test_segmentations_of_unspaced_text(spark):
    """The probability of a segmentation is its share of all ways to cut the whole run, however long it is."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["internationalisation" * 40, "考试题目的答案international在这里" * 30, "=" * 700, "short"]  # made-up runs without a space
    rows = segmentations.sample_segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, 3).collect()
    pieces, scores, _ = segmentations.Vocabulary(model).pieces
    assert all(r.exact for r in rows) and {r.doc_id for r in rows} == {0, 1, 2, 3}
    for r in rows:
        ways = plain.all_segmentations(b" " + texts[r.doc_id].encode(), pieces, scores)
        assert r.log_probability == pytest.approx(sum(scores[i] for i in r.pieces) - ways, abs=1e-6)


def test_languages(spark):
    draw = random.Random(2)  # made-up languages with their own words
    own = {"de": ("und", "nicht", "ein"), "en": ("the", "with", "was")}
    learned = [(" ".join(draw.choices(own[lang], k=30)), lang) for lang in own for _ in range(5)] + [(None, "de"), ("?", None)]
    model = language.fit_languages(spark.createDataFrame(learned, "text string, lang string"), ("de", "en"))
    pages = [(1, "http://a.de/x", "<html lang=en><p>und nicht ein und nicht ein</p>"), (2, "http://b.com", "the was with the"),
             (3, "http://a.de/y", None), (4, None, ""), (5, None, '<html lang="en"></html>')]
    rows = language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model, ("de", "en")).collect()
    got = {r.page_id: r.language for r in rows}
    assert (got[1], got[2], got[3], got[5]) == ("de", "en", "de", "en") and len(rows) == 5


def test_hostile_markup():
    """Made-up pages of half a megabyte that never close what they open."""
    start = time.process_time()
    for opened in ("<", "<!--", "<script>", "<style ", "&a", "<a>"):
        language._visible(opened * (500_000 // len(opened)))
    assert time.process_time() - start < 10
    assert language._visible("<p>a &amp; b<!-- x > --> 1 < 2") == " a   b  1 < 2"


def test_language_model(texts, documents):
    trained = {k for k in texts if zlib.crc32(str(k).encode()) % 7 != 2}
    rows = language_model.score_texts(documents.withColumn("trained", F.col("doc_id").isin(*trained))).collect()
    want = plain.word_scores(texts, trained)
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3] and r.base_score == pytest.approx(want[r.doc_id][3])
    assert {r.doc_id: r.score for r in rows} == pytest.approx(plain.byte_scores(texts, trained), rel=1e-5)
    assert len(rows) == len(texts)


def test_language_model_without_texts_to_learn_from(documents):
    rows = language_model.score_texts(documents.withColumn("trained", F.lit(None).cast("boolean"))).where("doc_id = 81").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows] == [(1, 0, 0, 0, pytest.approx(-np.log10(256)))]
    assert language_model.score_texts(documents.limit(0).withColumn("trained", F.lit(True))).count() == 0


def test_language_model_learns_longer_contexts(spark):
    """Made-up text in which the byte after "abc" follows from the fifth byte before it."""
    draw = random.Random(4)
    rows = [(i, "".join(draw.choice(("1-abcx", "2-abcy")) for _ in range(200)), i > 0) for i in range(30)]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, trained boolean")).where("doc_id = 0").first()
    assert -scored.score / np.log10(2) < 1.2 * 200  # a bit for each choice, and little else
