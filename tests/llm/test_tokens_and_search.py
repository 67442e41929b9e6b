"""Byte-pair encoding, token links and ranked search against the libraries and plain versions, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from examforge.llm import byte_pairs, search, token_links
from tests.llm.plain import LOWER

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, ids string, score string, n_a string, part string"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: words, runs without a space, other scripts, newly assigned letters, special strings and repeated rows."""
    draw = random.Random(11)
    signs = ["the ", "re ", "an", "in'", "'s ", "  ", "\n", "\t", " 12", "ſé", "ß ", "日本語", "😀", "࢏", "՘", "., "]
    found = ["".join(draw.choices(signs, k=draw.choice((4, 30, 200)))) for _ in range(60)]
    found += ["a" * 3000, "ab" * 2000 + " ", " " * 500 + "x", "   ", "", None, None, "<|endoftext|> <s> </s>", "one ▁ two", "\x00 a",
              "日本語のテキスト" * 400, "".join(draw.choices("abcdeinrst", k=3000)), found[0], found[0]]
    return [(i if i != 5 else None, text) for i, text in enumerate(found)] + [(0, found[0])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(*row, "clash", "clash", "clash", "clash") for row in texts], SCHEMA).repartition(5)


def ordered(rows) -> list:
    return sorted(rows, key=repr)


def test_byte_pairs(spark, texts, documents):
    ranks = byte_pairs.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(documents, ranks)
    want = [(key, library.encode_ordinary(text or "")) for key, text in texts]
    assert ordered((row.doc_id, row.n_tokens, bytes(row.ids)) for row in encoded.collect()) == ordered(
        (key, len(ids), np.array(ids, "<u4").tobytes()) for key, ids in want)
    decoded = byte_pairs.decode_ids(encoded, ranks)
    assert ordered((row.doc_id, bytes(row.content).decode()) for row in decoded.collect()) == ordered(
        (key, text or "") for key, text in texts)
    broken = spark.createDataFrame([(1, None), (2, b"\xff\xff\xff\x7f"), (3, b"\x00\x00"), (4, b"")], "doc_id long, ids binary")
    assert {row.doc_id: row.content for row in byte_pairs.decode_ids(broken, ranks).collect()} == {1: None, 2: None, 3: None, 4: b""}
    assert byte_pairs.encode_texts(documents.limit(0), ranks).count() == 0


def traced(action) -> tuple:
    """What an action returns, and the most megabytes that it took at once."""
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_new_words_are_encoded_in_bounded_memory():
    draw = random.Random(7)
    text = " ".join("".join(draw.choices("abcdeinrst", k=9)) for _ in range(200_000))  # made-up words, nearly all different
    ranks = byte_pairs.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs(ranks)
    (ids, first), most = traced(lambda: pairs.encode([text, "", text[:99]]))
    want = [library.encode_ordinary(own) for own in (text, "", text[:99])]
    assert ids.tolist() == sum(want, []) and np.diff(first).tolist() == list(map(len, want))
    assert most < 100


def test_blocks_are_aligned_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(token_links, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdeinrst", k=5)) for _ in range(500)]  # made up
    texts = [" ".join(draw.choices(words, k=2000)) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    with (open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as first,
          open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as second):
        encode = token_links._encode(SimpleNamespace(value=(byte_pairs.byte_level_ranks(first.read()), second.read())))
    rows, most = traced(lambda: sum(len(block.column("doc_id")[0]) for block in encode(iter([batch]))))
    assert rows == len(texts)
    assert most < 80


def plain_links(texts, ranks, model) -> list[tuple]:
    """Walk over the ends of both libraries' tokens, text by text."""
    tokens = {rank: token for token, rank in ranks.items()}
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=model)

    def piece(i: int) -> bytes:
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for key, text in texts:
        sides = [], []
        if text:
            sides = [(i, tokens[i]) for i in first.encode(" " + text, add_special_tokens=False).ids], [(i, piece(i)) for i in second.encode(text)]
        if any(b"".join(token for _, token in side) != (" " + (text or "")).encode() for side in sides):
            sides = [], []
        groups, links, left, right = [], [], list(sides[0]), list(sides[1])
        while left:
            own, size = ([], []), [0, 0]
            while not size[0] or size[0] != size[1]:
                side = int(size[1] < size[0])
                i, token = (left, right)[side].pop(0)
                own[side].append(i)
                size[side] += len(token)
            links.append((own[0][-1], own[1][-1]))
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
        counts.update(links)
        rows.append((key, len(sides[0]), len(sides[1]), links, ";".join(groups)))
    most = Counter()
    for (_, i), n in counts.items():
        most[i] = max(most[i], n)
    return [(key, n_a, n_b, len(links), sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links), groups)
            for key, n_a, n_b, links, groups in rows]


@pytest.mark.parametrize("at_once", [64, 2])
def test_token_links(texts, documents, monkeypatch, at_once):
    monkeypatch.setattr(token_links, "_RUNS_AT_ONCE", at_once)
    monkeypatch.setattr(token_links, "_BLOCKS_PER_REPLY", at_once)
    with (open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as first,
          open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as second):
        ranks, model = byte_pairs.byte_level_ranks(first.read()), second.read()
    assert ordered(map(tuple, token_links.link_tokens(documents, ranks, model).collect())) == ordered(plain_links(texts, ranks, model))
    assert token_links.link_tokens(documents.limit(0), ranks, model).count() == 0


def plain_search(texts, items, most: int) -> list[tuple]:
    """Score every document for every item."""
    rule = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = [(key, Counter(rule.findall((text or "").translate(LOWER)))) for key, text in texts if key is not None]
    held, n_texts, n_words = Counter(t for _, own in terms for t in own), sum(bool(own) for _, own in terms), sum(own.total() for _, own in terms)
    found = []
    for item, text in items:
        scores = []
        for key, own in terms:
            norm = 50 + 50 * own.total() * n_texts // n_words
            scores.append((-sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * norm))
                                for t in set(rule.findall((text or "").translate(LOWER))) if t in own), key))
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return found


def test_search(spark, texts):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Étude", "日本"]
    many = texts + [(100 + i, " ".join(draw.choices(words, k=draw.choice((3, 30, 90))))) for i in range(500)]
    many += [(1000 + i, many[-1][1]) for i in range(150)]  # copies, all of equal score
    table = spark.createDataFrame([(*row, "clash", "clash", "clash", "clash") for row in many], SCHEMA).repartition(3)
    items = [("a", "W1 w2, w2 w3 the"), ("b", many[-1][1]), ("c", None), ("d", "..."), ("e", "nowhere"), (None, "日本 étude"), ("f", texts[0][1])]
    queries = spark.createDataFrame([(*item, "clash") for item in items], "item_id string, text string, doc_id string")
    index = search.index_documents(table)
    for most, size in ((50, 4 << 20), (3, 40)):
        assert ordered(map(tuple, search.search(index, queries, most, size).collect())) == ordered(plain_search(many, items, most))
    assert search.search(index, queries.limit(0)).count() == 0
    assert search.search(search.index_documents(table.limit(0)), queries).count() == 0
