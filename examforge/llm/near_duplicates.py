"""Near-duplicate documents by a chosen-path join of their sets of word shingles.

Documents with equal sets form a class, and one of each goes through the join. A tree branches documents by minwise tokens:
a node selects a position of the sketch, and documents with the same value there share a child. Independent trees are
repeated so that a pair at the threshold meets in at least one. Candidates pass a comparison of sketches and are then
confirmed on the full sets.

Every member of a node is first compared with one of them, which links groups of near copies. Of nodes whose members are still
in different components, small ones are compared exhaustively. Members of large ones meet by their rarest shingles instead: in
any fixed order of shingles, two similar sets share one near the start of both, and rare ones first keep these meetings few.
This loses no pair that shares a large node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.llm.components import components
from examforge.llm.words import BETWEEN_SPACES, bounded, hash_words, mixed, shingles
from examforge.sources.sinks import materialize

_WIDTH = 64
_LEVELS = 2
_SMALL = 48
_MOST_BROADCAST = 4_000_000
_BUCKET_BITS, _PARTS = 20, 256
_SLACK = 0.2
"""Sketches may underrate a similarity by this much: 4.5 standard deviations at 0.85."""

Arrow = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text's words as one shingle; none without words."""
    words, first = hash_words(column, BETWEEN_SPACES)
    grams = shingles(words, size)
    return [np.unique(grams[a:b - size + 1]) if b - a >= size else shingles(words[a:b], int(b - a)) if b > a else words[:0]
            for a, b in zip(first, first[1:])]


def _sketch(size: int) -> Arrow:
    """Per document: the size and a fingerprint of its set, and the least values of ``_WIDTH`` hash functions."""
    random = np.random.default_rng(7)
    factors = random.integers(1, 1 << 32, _WIDTH, np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, _WIDTH, np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            counts = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(counts)
            table = np.zeros((len(sets), _WIDTH), np.uint32)
            keys = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                values = np.concatenate(sets)
                starts = (np.cumsum(counts) - counts)[full]
                keys[0, full] = np.add.reduceat(mixed(values), starts)
                keys[1, full] = np.add.reduceat(mixed(values ^ np.uint64(0x5555)), starts)
                short = (values >> np.uint64(32)).astype(np.uint32)
                for k in range(_WIDTH):
                    table[full, k] = np.minimum.reduceat(short * factors[k] + shifts[k], starts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": counts, "key1": keys[0].view(np.int64), "key2": keys[1].view(np.int64),
                "sketch": pa.array([row.tobytes() for row in table], pa.binary())})
    return sketch


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _WIDTH)


def _descend(nodes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    for _ in range(_LEVELS):
        chosen = mixed(nodes) % np.uint64(_WIDTH)
        value = sketches[np.arange(len(nodes)), chosen.astype(np.int64)].astype(np.uint64)
        nodes = mixed(nodes + (value << np.uint64(8)) + chosen + np.uint64(1))
    return nodes


def _plant(trees: int) -> Arrow:
    """The node of each document in every tree."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = _sketches(batch.column("sketch"))
            for tree in range(trees):
                root = np.full(len(sketches), mixed(np.array([tree + 1], np.uint64))[0])
                yield pa.RecordBatch.from_arrays([pa.array(_descend(root, sketches).view(np.int64)), batch.column("doc_id")],
                                                 names=["node", "doc_id"])
    return plant


def _alike(least: float) -> Arrow:
    """Pairs whose sketches agree in enough places."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (_sketches(batch.column("sketch")) == _sketches(batch.column("other_sketch"))).mean(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(same >= least))
    return alike


def _exhaustive(least: float) -> Arrow:
    """In rows sorted by node, the pairs of a node from different components whose sketches agree in enough places."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()
            if not table:
                continue
            nodes = table[0].column("node").to_numpy()
            last = int(np.searchsorted(nodes, nodes[-1]))  # the last node may go on in the next batch
            yield pairs(table[0].slice(0, last))
            rest = table[0].slice(last)
        if rest is not None:
            yield pairs(rest)

    def pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes, ids, groups = (batch.column(c).to_numpy() for c in ("node", "doc_id", "component"))
        sketches, found = _sketches(batch.column("sketch")), [np.zeros((2, 0), np.int64)]
        edges = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1], [True]])) if len(nodes) else []
        for start, end in zip(edges, edges[1:]):
            own = sketches[start:end]
            same = (own[:, None] == own[None]).mean(axis=2) >= least
            a, b = np.nonzero(np.triu(same, 1) & (groups[start:end, None] != groups[None, start:end]))
            found.append(ids[start:end][np.stack([a, b])])
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_pydict({"a": a, "b": b})
    return compare


def _sets(size: int) -> Arrow:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.binary())})
    return collect


def _buckets(sets: np.ndarray) -> np.ndarray:
    return (sets >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _count(size: int) -> Arrow:
    """How many sets have a shingle in each bucket of hashes, as the filled buckets of every part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in bounded(batches, "text"):
            for own in shingle_sets(batch.column("text"), size):
                np.add.at(totals, _buckets(own), 1)
        filled = [np.flatnonzero(part) for part in totals.reshape(_PARTS, -1)]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(_PARTS), pa.int32()), "buckets": pa.array([at.astype(np.uint16).tobytes() for at in filled], pa.binary()),
            "counts": pa.array([part[at].tobytes() for part, at in zip(totals.reshape(_PARTS, -1), filled)], pa.binary())})
    return count


def _total(table: pa.Table) -> pa.Table:
    totals = np.zeros((1 << _BUCKET_BITS) // _PARTS, np.int64)
    for buckets, counts in zip(table.column("buckets").to_pylist(), table.column("counts").to_pylist()):
        totals[np.frombuffer(buckets, np.uint16)] += np.frombuffer(counts, np.int64)
    return pa.table({"part": table.column("part")[:1], "counts": pa.array([totals.tobytes()], pa.binary())})


def _rarest(size: int, percent: int, frequencies) -> Arrow:
    """Per document: how common its shingles are, and those among which it meets every similar set, rarest first.

    A set that shares a shingle, but none before it, intersects at most in the rest. ``most`` is the greatest size of such a set
    that can be similar enough.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            common, nodes, most = [], [], []
            for own in shingle_sets(batch.column("text"), size):
                often = frequencies.value[_buckets(own)]
                limits = (100 + percent) * np.arange(len(own), 0, -1) // percent - len(own)
                limits = limits[100 * limits >= percent * len(own)]
                common.append(float(np.log(np.maximum(often, 1)).mean()) if len(own) else 0.0)
                nodes.append(own[np.lexsort((own, often))[:len(limits)]].view(np.int64))
                most.append(limits)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "common": pa.array(common, pa.float64()),
                                              "node": pa.array(nodes, pa.list_(pa.int64())), "most": pa.array(most, pa.list_(pa.int64()))})
    return rarest


def _confirm(percent: int) -> Arrow:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


class _Join:
    """The chosen-path join over one set of representatives."""

    def __init__(self, documents: DataFrame, sketches: DataFrame, size: int, percent: int):
        self.documents, self.sketches, self.size, self.percent = documents, sketches, size, percent
        self.least = percent / 100 - _SLACK

    def confirmed(self, candidates: DataFrame) -> DataFrame:
        """Those candidate pairs whose full sets are similar enough."""
        pairs = materialize(candidates.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
        wanted = materialize(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "candidate-ids")
        sets = materialize(self.texts(wanted).mapInArrow(
            _sets(self.size), "doc_id long, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")
        a, b = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
        return materialize(pairs.join(a, "a").join(b, "b").mapInArrow(_confirm(self.percent), "a long, b long"), "near-links")

    def texts(self, wanted: DataFrame) -> DataFrame:
        """The documents of a written table of ids."""
        if wanted.count() <= _MOST_BROADCAST:  # else the texts of all documents move to join them
            wanted = F.broadcast(wanted)
        return self.documents.join(wanted, "doc_id", "left_semi")

    def shared(self, members: DataFrame) -> DataFrame:
        """Rows of nodes with two members or more, with the node's size and least member."""
        nodes = members.groupBy("node").agg(F.count("*").alias("members"), F.min("doc_id").alias("pivot")).where("members > 1")
        return materialize(members.join(nodes, "node"), "tree-nodes")

    def with_pivot(self, members: DataFrame) -> DataFrame:
        """Members similar to their node's pivot."""
        pairs = members.where("doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
        return self.similar(pairs)

    def similar(self, pairs: DataFrame) -> DataFrame:
        other = self.sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("other_sketch"))
        own = self.sketches.select(F.col("doc_id").alias("a"), "sketch")
        return pairs.join(own, "a").join(other, "b").mapInArrow(_alike(self.least), "a long, b long")

    def links(self, trees: int) -> DataFrame:
        members = self.shared(self.sketches.mapInArrow(_plant(trees), "node long, doc_id long"))
        links = self.confirmed(self.with_pivot(members))
        own = self.with_component(members, links)
        mixed_nodes = own.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        own = materialize(own.join(mixed_nodes, "node", "left_semi"), "mixed-nodes")
        small = own.where(F.col("members") <= _SMALL).join(self.sketches.select("doc_id", "sketch"), "doc_id")
        rest = (small.select("node", "doc_id", "component", "sketch").repartition("node").sortWithinPartitions("node")
                .mapInArrow(_exhaustive(self.least), "a long, b long"))
        large = own.where(F.col("members") > _SMALL).select("node", "doc_id")
        if not large.isEmpty():
            rarest = self.rarest(large)
            common = large.join(rarest.select("doc_id", "common"), "doc_id")  # the most common one is similar to most others
            pivots = common.groupBy("node").agg(F.max(F.struct("common", "doc_id"))["doc_id"].alias("pivot"))
            links = links.union(self.confirmed(self.with_pivot(large.join(pivots, "node"))))
            meetings = rarest.select("doc_id", F.inline(F.arrays_zip("node", "most"))).join(
                self.sketches.select("doc_id", "n_shingles"), "doc_id")
            rest = rest.union(self.outside_main_group(materialize(self.with_component(meetings, links), "rare-shingles")))
        return links.union(self.confirmed(rest))

    def with_component(self, members: DataFrame, links: DataFrame) -> DataFrame:
        return (members.join(components(links).withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))

    def rarest(self, large: DataFrame) -> DataFrame:
        """The rarest shingles of the members of large nodes; shingles are ordered by how many members have one of their bucket."""
        texts = self.texts(materialize(large.select("doc_id").distinct(), "large-node-ids"))
        parts = (texts.mapInArrow(_count(self.size), "part int, buckets binary, counts binary").groupBy("part")
                 .applyInArrow(_total, "part int, counts binary").collect())
        frequencies = np.concatenate([np.frombuffer(row.counts, np.int64) for row in sorted(parts)])
        shared = large.sparkSession.sparkContext.broadcast(frequencies)
        return materialize(texts.mapInArrow(_rarest(self.size, self.percent, shared),
                                            "doc_id long, common double, node array<long>, most array<long>"), "rarest-shingles")

    def outside_main_group(self, large: DataFrame) -> DataFrame:
        """Members outside their node's largest component, each compared with those others whose sizes and limits allow the
        similarity.
        """
        counts = large.groupBy("node", "component").agg(F.count("*").alias("n"))
        main = counts.groupBy("node").agg(F.max(F.struct("n", "component"))["component"].alias("main"))
        outside = large.join(main, "node").where("component != main")
        a, b = (side.select("node", F.col("doc_id").alias(c), *(F.col(x).alias(f"{x}_{c}") for x in ("component", "n_shingles", "most")))
                for c, side in (("a", outside), ("b", large)))
        pairs = a.join(b, "node").where("component_a != component_b and n_shingles_a <= most_b and n_shingles_b <= most_a")
        return self.similar(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80, trees: int = 12) -> DataFrame:
    """Per document (``doc_id``, ``text``): the size of its set of shingles, and its component of near duplicates.

    Two documents are linked if the intersection of their sets of ``shingle`` consecutive words is at least ``percent`` of
    the union. ``component_id`` is the least ``doc_id`` that links lead to, and that document is ``kept``. Words stand
    between white space, without ASCII case; a text of fewer words is one shingle. Null, empty and blank texts have none and
    are linked with nothing. Rows that repeat a ``doc_id`` are answered each. Rows without a ``doc_id`` are linked with nothing, have
    no ``component_id`` and are ``kept``. Other columns aren't used.

    A pair at the threshold shares one of ``trees`` nodes with probability 1 - (1 - similarity^2)^trees:
    at 0.8, all but 5 in a million for 12 trees.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, key1 long, key2 long, sketch binary"
    sketched = materialize(documents.mapInArrow(_sketch(shingle), schema), "sketches")
    classes = materialize(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("key1", "key2").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("least")).select("key1", "key2", "least.*"), "classes")
    links = _Join(documents, classes.select("doc_id", "n_shingles", "sketch"), shingle, percent).links(trees)
    named = classes.drop("sketch", "n_shingles").join(components(links).withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "key1", "key2", F.coalesce("component", "doc_id").alias("component"))
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return (sketched.drop("sketch").join(named, ["key1", "key2"], "left")
            .select("doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
