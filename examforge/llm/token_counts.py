"""Token counts of documents of any length, as a ``tokenizers`` vocabulary file gives them.

A huge text is encoded in overlapping chunks with offsets. Two neighbouring encodings are spliced at a boundary in
their overlap around which both have the same tokens; if there is none, the overlap is widened.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from examforge.llm.words import bounded

_AGREE = 8
_WIDER = 4
_MOST_KNOWN = 400_000
_AT_ONCE = 20_000


def _divides(char: str) -> bool:
    """Whether vocabularies part words at this character: white space and punctuation, but apostrophes may join."""
    return char.isspace() or char not in "'’" and unicodedata.category(char)[0] == "P"


def _boundary(text: str, left: list[tuple], right: list[tuple]) -> tuple[int, int] | None:
    """Indexes into both token lists of a stable common boundary: the same tokens on both sides, with a division within."""
    where = {token: i for i, token in enumerate(left)}
    half = len(right) // 2
    for j in sorted(range(_AGREE, len(right) - _AGREE), key=lambda j: abs(j - half)):
        i = where.get(right[j], -1)
        if i >= _AGREE and left[i - _AGREE:i + _AGREE] == right[j - _AGREE:j + _AGREE]:
            spans = (text[right[j - _AGREE][1]:right[j][1]], text[right[j][1]:right[j + _AGREE - 1][2]])
            if all(any(map(_divides, span)) for span in spans):
                return i, j
    return None


def count_long(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """The number of tokens of a text, encoding about ``chunk`` characters at a time."""
    def encode(start: int, end: int) -> list[tuple]:
        encoding: Encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(i, a + start, b + start) for i, (a, b) in zip(encoding.ids, encoding.offsets)]

    end = min(chunk, len(text))
    tokens, done, shared = encode(0, end), 0, overlap
    while end < len(text):
        start, stop = max(0, end - shared), min(len(text), end + max(chunk, shared))
        following = encode(start, stop)
        tail = next((i for i in range(len(tokens), 0, -1) if tokens[i - 1][1] < start), 0)
        common = next((i for i, token in enumerate(following) if token[1] >= end), len(following))
        found = _boundary(text, tokens[tail:], following[:common])
        if found:
            done += tail + found[0]
            tokens, end, shared = following[found[1]:], stop, overlap
        elif start == 0:  # nothing in common with the whole text so far: take it anew, with more behind it
            tokens, done, end, shared = following, 0, stop, _WIDER * shared
        else:
            shared *= _WIDER
    return done + len(tokens)


def _count(shared, chunk: int, overlap: int, apart: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known: dict[bytes, int] = {}
        for batch in bounded(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            totals = [0] * len(texts)
            short = [i for i, text in enumerate(texts) if len(text) <= chunk]
            if apart:
                words = {i: texts[i].encode().split() for i in short}
                new = list(set().union(*words.values()).difference(known))
                if len(known) + len(new) > _MOST_KNOWN:
                    known.clear()
                    new = list(set().union(*words.values()))
                for start in range(0, len(new), _AT_ONCE):
                    part = new[start:start + _AT_ONCE]
                    encodings = tokenizer.encode_batch_fast([word.decode() for word in part], add_special_tokens=False)
                    known.update(zip(part, map(len, encodings)))
                for i, own in words.items():
                    totals[i] = sum(map(known.__getitem__, own))
            else:
                for i, encoding in zip(short, tokenizer.encode_batch_fast([texts[i] for i in short], add_special_tokens=False)):
                    totals[i] = len(encoding)
            for i in set(range(len(texts))).difference(short):
                totals[i] = count_long(tokenizer, texts[i], chunk, overlap)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": [len(x.encode()) for x in texts],
                                              "n_tokens": totals})
    return count


def count_tokens(documents: DataFrame, tokenizer_json: str, chunk: int = 65_536, overlap: int = 1024,
                 words_apart: bool = False) -> DataFrame:
    """``doc_id``, UTF-8 length and number of tokens of every text, without added special tokens.

    ``tokenizer_json`` is the text of a vocabulary file. ``words_apart`` says that the vocabulary drops white space
    before it looks at words, so that a text of ordinary length has the tokens of its words, each distinct one of which
    is then encoded once. Texts over ``chunk`` characters are encoded in overlapping chunks. A null or empty text has no
    tokens; repeated rows are counted each; other columns are not used.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_count(shared, chunk, overlap, words_apart), "doc_id bigint, n_bytes bigint, n_tokens bigint")
