"""Secret scans: find credentials in texts with regular expressions behind an inverted index of trigrams.

From each rule's expression follows a Boolean query on trigrams that every match must contain. Each block of texts gets
an index of the trigrams that rules ask for; intersecting and uniting their postings leaves the texts to search. A rule
without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examforge.llm.words import bounded, utf8


class Rule(NamedTuple):
    """A kind of secret: matches count if ``group`` has at least ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)
_MOST_STRINGS = 64

Query = frozenset[frozenset[str]]
"""Alternatives, of each of which a text must hold all trigrams; no alternatives: nothing is known."""


def _trigrams(strings: set[str]) -> Query:
    """What a text that holds one of the strings must contain."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return frozenset() if frozenset() in sets else frozenset(sets)


def _strings(item: tuple) -> set[str] | None:
    """All strings that a part of an expression matches, in lower case, or None if they are too many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])[0]
    if kind is op.BRANCH:
        parts = [_sequence(part)[0] for part in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.IN and len(value) <= 8 and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.MAX_REPEAT and value[1] <= 2 and (own := _sequence(value[2])[0]) is not None:
        return {"".join(x) for n in range(value[0], value[1] + 1) for x in itertools.product(own, repeat=n)}
    return None


def _sequence(items) -> tuple[set[str] | None, list[Query]]:
    """The strings that a sequence matches, if few, and what its matches must contain."""
    current, queries, whole = {""}, [], True
    for item in items:
        strings = _strings(item)
        joined = {a + b for a in current for b in strings} if strings is not None and len(strings) <= _MOST_STRINGS else None
        if joined is not None and len(joined) <= _MOST_STRINGS:
            current = joined
        else:
            queries.append(_trigrams(current))
            if strings is None and item[0] is op.SUBPATTERN:
                queries += _sequence(item[1][3])[1]
            current, whole = strings if strings is not None and len(strings) <= _MOST_STRINGS else {""}, False
    queries.append(_trigrams(current))
    return (current if whole else None), [query for query in queries if query]


def trigram_queries(pattern: str) -> list[Query]:
    """Queries that every text with a match fulfils, ASCII case aside; empty if trigrams can't narrow the search."""
    return _sequence(parser.parse(pattern))[1]


class Index:
    """Postings of chosen trigrams over a block of texts."""

    def __init__(self, column: pa.Array, trigrams: list[str]):
        data, offsets = utf8(column)
        lower = np.arange(256, dtype=np.uint32)
        lower[65:91] += 32
        data = lower[data]
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
        wanted = np.array([t.encode()[0] << 16 | t.encode()[1] << 8 | t.encode()[2] for t in trigrams], np.uint32)
        low = np.zeros(1 << 16, bool)
        low[wanted & 0xFFFF] = True
        at = np.flatnonzero(low[codes & 0xFFFF])
        row = np.searchsorted(offsets, at, "right") - 1
        inside = at + 3 <= offsets[row + 1]
        at, row = at[inside], row[inside]
        self.postings = {t: np.unique(row[codes[at] == code]) for t, code in zip(trigrams, wanted)}
        self.all = np.arange(len(column))

    def rows(self, queries: list[Query]) -> np.ndarray:
        """The texts that fulfil all queries."""
        rows = self.all
        for query in queries:
            found = np.zeros(len(self.all), bool)
            for trigrams in query:
                own = rows
                for trigram in trigrams:
                    own = np.intersect1d(own, self.postings[trigram], assume_unique=True)
                found[own] = True
            rows = np.flatnonzero(found)
        return rows


def _scan(rules: tuple[Rule, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [trigram_queries(rule.pattern) for rule in rules]
        queries = [own if all(t.isascii() for q in own for a in q for t in a) else [] for own in queries]
        trigrams = sorted({t for own in queries for query in own for all_of in query for t in all_of})
        compiled = [re.compile(rule.pattern, rule.flags) for rule in rules]
        for batch in bounded(batches, "text"):
            column = batch.column("text")
            index, texts = Index(column, trigrams), column.to_pylist()
            spans: list[list[tuple]] = [[] for _ in texts]
            for order, (rule, own, expression) in enumerate(zip(rules, queries, compiled)):
                for i in index.rows(own):
                    for match in expression.finditer(texts[i] or ""):
                        if match.end(rule.group) - match.start(rule.group) >= rule.least:
                            spans[i].append((match.start(), order, match.end()))
            found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(own)] for own in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "secrets"])
    return scan


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` with ``secrets``: the spans that rules match in ``text``, by start and order of rules.

    Per rule, matches are the leftmost ones that don't overlap, ASCII case ignored where the rule says so; positions
    count code points and the end is exclusive. A null or empty text has no secrets; repeated rows are searched each.
    Other columns stay, except one named ``secrets``, which is replaced.
    """
    documents = documents.drop("secrets")
    found = T.StructType.fromDDL("secrets array<struct<kind:string,start:int,end:int>>")
    return documents.mapInArrow(_scan(rules), T.StructType([*documents.schema, *found]))


def redact(documents: DataFrame) -> DataFrame:
    """Replace each secret that :func:`find_secrets` reports by its kind in brackets; overlapping ones become one."""
    def cut(state: F.Column, span: F.Column) -> F.Column:
        start = F.greatest(span["start"], state["done"])
        before = F.substring(F.col("text"), state["done"] + 1, start - state["done"])
        label = F.when(span["start"] >= state["done"], F.concat(F.lit("["), span["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.concat(state["text"], before, label).alias("text"),
                        F.greatest(span["end"], state["done"]).alias("done"))

    empty = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    clean = F.aggregate("secrets", empty, cut, lambda s: F.concat(s["text"], F.expr("text").substr(s["done"] + 1, F.length("text"))))
    return documents.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(F.col("text"))).drop("secrets")
