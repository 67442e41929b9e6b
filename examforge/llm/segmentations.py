"""Sampled SentencePiece segmentations without replacement, and their decoding.

All ways to cut a text into pieces of a vocabulary form a lattice. Its paths get perturbed scores, log-probability plus Gumbel
noise, and the best paths are a sample without replacement. An A* search finds them: a node's score is that of its best path,
which one child inherits; the other children at each step, together, wait with a bounded score of their own.

Pieces never cross the start of a word, so the lattice is built once per distinct word of a block of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from examforge.llm.words import Keys, Ranges, bounded, mixed, ragged, utf8

_SPACE = 32
_LONG = 120
"""Longer runs of bytes without a space are cut at all places that no piece crosses, which changes no segmentation."""
SAMPLES = "doc_id long, sample int, pieces array<int>, log_probability double, log_inclusion double, exact boolean"


class Prefixes(Keys):
    """Keys with the place of the first key for each value of the leading bits, in place of a binary search."""

    def __init__(self, keys: np.ndarray):
        super().__init__(keys)
        self.place = np.searchsorted(self.keys >> self.shift, np.arange(len(self.table), dtype=np.uint64)).astype(np.int32)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lead = values >> self.shift
        at = np.flatnonzero(self.table[lead])
        values, key = values[at], self.place[lead[at]]
        later = np.flatnonzero(self.keys[key] < values)
        while len(later):
            key[later] += 1
            later = later[key[later] < len(self.keys) - 1]
            later = later[self.keys[key[later]] < values[later]]
        key = np.minimum(key, len(self.keys) - 1)
        same = self.keys[key] == values
        return at[same], key[same]


class Vocabulary:
    """Pieces of a model file as bytes, with log-probabilities; built on first use in each process."""

    def __init__(self, model: bytes):
        self.model = model

    @cached_property
    def pieces(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The bytes and weight of each id, and the ids of single bytes. Merge ranks, whole numbers, are taken for Zipf ranks."""
        model = SentencePieceProcessor(model_proto=self.model)
        size, ids = model.get_piece_size(), np.zeros(256, np.int64)
        scores = np.array([model.get_score(i) for i in range(size)])
        texts = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                ids[int(model.id_to_piece(i)[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = model.id_to_piece(i).replace("▁", " ").encode()
        if (scores == np.round(scores)).all():
            scores = -np.log(2.7 - np.minimum(scores, 0))
        for byte, i in enumerate(ids):
            texts[i] = bytes([byte])
        return texts, scores, ids

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces in a row, and where each piece starts and how long it is."""
        texts = self.pieces[0]
        lengths = np.array([len(text) for text in texts])
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths

    @cached_property
    def prefixes(self) -> tuple[Prefixes, np.ndarray, int]:
        """Hashes of all beginnings of pieces, the id of those that are whole pieces (else -1), and the longest length."""
        texts, _, byte_ids = self.pieces
        single = set(byte_ids.tolist())
        own = {text: i for i, text in enumerate(texts) if text and i not in single and b" " not in text[1:]}
        starts = sorted({text[:k] for text in own for k in range(1, len(text) + 1)})
        lengths = np.array([len(text) for text in starts])
        ends = np.cumsum(lengths)
        hashes = Ranges(np.frombuffer(b"".join(starts), np.uint8))(ends - lengths, ends)
        keys, ids = Prefixes(hashes), np.full(len(starts), -1)
        ids[np.searchsorted(keys.keys, hashes)] = [own.get(text, -1) for text in starts]
        return keys, ids, int(lengths.max())


    @cached_property
    def short(self) -> tuple[np.ndarray, np.ndarray]:
        """What ``prefixes`` says of each byte and each two bytes: the id or -1, and -2 where no piece begins with them."""
        keys, ids, _ = self.prefixes
        tables = []
        for length in (1, 2):
            texts = np.arange(256 ** length, dtype=f">u{length}").view(np.uint8)
            starts = np.arange(0, len(texts), length)
            found, key = keys.find(Ranges(texts)(starts, starts + length))
            tables.append(np.full(256 ** length, -2))
            tables[-1][found] = ids[key]
        return tables[0], tables[1]

    def matches(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """All pieces in words that end at ``ends``: start, length and id packed into a number each."""
        keys, ids, longest = self.prefixes
        ranges, at, found = Ranges(data), np.arange(len(data)), [np.zeros(0, np.int64)]
        for length in range(1, longest + 1):
            at = at[at + length <= ends[at]]
            if not len(at):
                break
            if length > 2:
                begun, key = keys.find(ranges(at, at + length))
                at, piece = at[begun], ids[key]
            else:
                piece = self.short[0][data[at]] if length == 1 else self.short[1][data[at].astype(np.int32) << 8 | data[at + 1]]
                begun = piece > -2
                at, piece = at[begun], piece[begun]
            whole = piece >= 0
            found.append(at[whole] << 32 | length << 24 | piece[whole])
        return np.concatenate(found)


class Lattice:
    """Edges between the byte positions of distinct words, sorted by start, with conditional probabilities."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, ends: np.ndarray):
        _, scores, byte_ids = vocabulary.pieces
        edges = vocabulary.matches(data, ends)
        none = np.ones(len(data), bool)
        none[edges >> 32] = False
        at = np.flatnonzero(none)
        edges = np.sort(np.concatenate([edges, at << 32 | 1 << 24 | byte_ids[data[at]]]))
        self.start, self.piece = (edges >> 32).astype(np.int32), (edges & 0xFFFFFF).astype(np.int32)
        self.end = self.start + (edges >> 24 & 0xFF).astype(np.int32)
        del edges
        counts = np.bincount(self.start, minlength=len(data))
        self.first = np.concatenate([[0], np.cumsum(counts)])
        left = ends[self.start] - self.start
        self.done = self.end - self.start == left
        # The probability of all ways from a position to its word's end, as a logarithm, from the ends back.
        total, most = np.zeros(len(data) + 1), int(left.max(initial=0))
        order = np.argsort(left.astype(np.min_scalar_type(most)), kind="stable")
        start, target = self.start[order], np.where(self.done, np.int32(len(data)), self.end)[order]
        mass, heads = scores[self.piece[order]], np.flatnonzero(np.concatenate([[True], start[1:] != start[:-1]]))
        borders = np.concatenate([[0], np.cumsum(np.bincount(left, minlength=most + 1))])
        for a, b, c, d in zip(borders[1:], borders[2:], *(np.searchsorted(heads, own) for own in (borders[1:], borders[2:]))):
            if a < b:
                mass[a:b] += total[target[a:b]]
                first = heads[c:d] - a
                best = np.maximum.reduceat(mass[a:b], first)
                parts = np.exp(mass[a:b] - np.repeat(best, np.diff(first, append=b - a)))
                total[start[heads[c:d]]] = best + np.log(np.add.reduceat(parts, first))
        self.share = np.empty(len(order))
        self.share[order] = np.exp(mass - total[start])
        self.share[self.first[:-1][counts == 1]] = 1.0
        self.running = np.cumsum(self.share)

    def logs(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The logarithms of the probability of each edge, and of all others at its node together."""
        share = np.minimum(self.share[edges], 1.0)
        with np.errstate(divide="ignore"):
            return np.log(share), np.where(share < 1 - 1e-12, np.log1p(-share), -np.inf)

    def walk(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each node to its word's end: all edges in order, and how many each path has."""
        counts, steps, active = np.zeros(len(nodes), np.int64), [], np.argsort(nodes)  # neighbours in memory go together
        nodes, seeds = nodes[active], seeds[active]
        while len(active):
            seeds = mixed(seeds)
            draw = nodes + _uniform(seeds)
            edge, last = self.first[nodes], self.first[nodes + 1] - 1
            later = np.flatnonzero((self.running[edge] < draw) & (edge < last))
            while len(later):
                edge[later] += 1
                later = later[(self.running[edge[later]] < draw[later]) & (edge[later] < last[later])]
            steps.append((active, edge))
            counts[active] += 1
            on = ~self.done[edge]
            active, nodes, seeds = active[on], self.end[edge[on]], seeds[on]
        edges, begin = np.empty(int(counts.sum()), np.int64), np.cumsum(counts) - counts
        for step, (active, edge) in enumerate(steps):
            edges[begin[active] + step] = edge
        return edges, counts


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1."""
    return ((seeds >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _below(location: np.ndarray, most: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Gumbel variables at the given locations that stay below ``most``; minus infinity stays."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(np.isneginf(location), -np.inf, location - np.log(np.exp(location - most) - np.log(_uniform(seeds))))


def _joints(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in the given words that no piece crosses; all segmentations of a word meet there."""
    at, ends = ragged(starts, lengths), np.cumsum(lengths)
    pieces = vocabulary.matches(data[at], np.repeat(ends, lengths))
    begins, size = pieces >> 32, len(at) + 1
    inside = np.bincount(begins + 1, minlength=size) - np.bincount(begins + (pieces >> 24 & 0xFF), minlength=size)
    return at[np.cumsum(inside)[:-1] == 0]


class _Texts:
    """The words of a block of texts, each text behind the space that decoding removes."""

    def __init__(self, vocabulary: Vocabulary, column: pa.Array, keys: np.ndarray):
        data, offsets = utf8(column)
        self.vocabulary, self.rows = vocabulary, len(column)
        padded = np.insert(data, offsets[:-1], np.full(self.rows, _SPACE, np.uint8))
        begins = offsets[:-1] + np.arange(self.rows)
        starts = np.flatnonzero(padded == _SPACE)
        lengths = np.diff(np.append(starts, len(padded)))
        long = lengths > _LONG
        if long.any():
            starts = np.union1d(starts, _joints(vocabulary, padded, starts[long], lengths[long]))
            lengths = np.diff(np.append(starts, len(padded)))
        hashes = Ranges(padded)(starts, starts + lengths)
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        chosen, self.word = order[new], np.empty(len(starts), np.int64)
        self.word[order] = np.cumsum(new) - 1
        text = padded[ragged(starts[chosen], lengths[chosen])]
        ends = np.cumsum(lengths[chosen])
        self.node = ends - lengths[chosen]
        self.lattice = Lattice(vocabulary, text, np.repeat(ends, lengths[chosen]))
        self.first = np.searchsorted(starts, np.append(begins, len(padded)))
        row = np.repeat(np.arange(self.rows), np.diff(self.first))
        self.seeds = mixed(keys[row] + (starts - begins[row]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.keys, self.padded, self.begins = keys, padded, np.append(begins, len(padded))

    def spelled(self, rows: list[int], paths: list[np.ndarray]) -> list[bool]:
        """Whether the pieces of each path give the text of its row."""
        data, starts, lengths = self.vocabulary.spelled
        pieces = np.concatenate(paths)
        decoded = data[ragged(starts[pieces], lengths[pieces])]
        ends = np.cumsum(lengths[pieces])[np.cumsum([len(path) for path in paths]) - 1].tolist()
        return [decoded[a:b].tobytes() == self.padded[self.begins[row]:self.begins[row + 1]].tobytes()
                for row, a, b in zip(rows, [0, *ends], ends)]

    def sample(self, count: int) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
        """Per text: the edges of its samples, their log-probabilities and the logarithms of their inclusion scores."""
        edges, counts = self.lattice.walk(self.node[self.word], self.seeds)
        word_ends = np.concatenate([[0], np.cumsum(counts)])
        (logs, others), limits = self.lattice.logs(edges), word_ends[self.first]
        searches = [_Search(self, row, int(self.keys[row]), edges[a:b], logs[a:b], others[a:b],
                            word_ends[self.first[row]:self.first[row + 1] + 1] - a)
                    for row, (a, b) in enumerate(zip(limits, limits[1:]))]
        for _ in range(1, count):
            turns = [turn for search in searches if (turn := search.turn())]
            if not turns:
                break
            # The rest of all texts is drawn in one go.
            edges, counts = self.lattice.walk(*(np.concatenate([getattr(turn, own) for turn in turns]) for own in ("nodes", "seeds")))
            logs, others = self.lattice.logs(edges)
            words, ends = np.cumsum([0, *(len(turn.nodes) for turn in turns)]), np.concatenate([[0], np.cumsum(counts)])
            for turn, done, end in zip(turns, words, words[1:]):
                own = slice(ends[done], ends[end])
                turn.search.follow(turn, edges[own], logs[own], others[own], counts[done:end])
        for row, search in enumerate(searches):
            paths, scores = [path[0] for path in search.paths], [float(path[1].sum()) for path in search.paths]
            left = np.array(scores) - search.best()[0]
            with np.errstate(divide="ignore", over="ignore"):
                inclusion = np.where(left < -30, left, np.log(-np.expm1(-np.exp(left))))
            yield row, paths, np.array(scores), inclusion


class _Turn(NamedTuple):
    """The path up to a new child, and the nodes from which the rest is drawn; ``inside``: the first within a word."""
    search: _Search
    edges: np.ndarray
    logs: np.ndarray
    word_ends: np.ndarray
    score: float
    inside: bool
    nodes: np.ndarray
    seeds: np.ndarray


class _Search:
    """The A* search over one text: paths found so far, and what waits beside each of their steps."""

    def __init__(self, texts: _Texts, row: int, key: int, edges: np.ndarray, logs: np.ndarray, others: np.ndarray,
                 word_ends: np.ndarray):
        self.texts, self.row, self.lattice, self.key = texts, row, texts.lattice, key
        self.paths: list[tuple] = []
        self.waiting: list[np.ndarray] = []
        self.used: dict[tuple[int, int], list[int]] = {}
        self.add(edges, logs, others, word_ends, float(-np.log(-np.log(_uniform(mixed(np.array([key], np.uint64)))[0]))))

    def seeds(self, count: int, start: int = 0) -> np.ndarray:
        salt = (self.key + 0x632BE59BD9B4E019 * (len(self.paths) + 1)) & 0xFFFFFFFFFFFFFFFF
        return mixed(np.arange(start, count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt))

    def add(self, edges: np.ndarray, logs: np.ndarray, others: np.ndarray, word_ends: np.ndarray, score: float) -> None:
        """A path with its perturbed score; at its last steps, those of ``others``, the other children begin to wait."""
        start = len(edges) - len(others)
        waiting = np.full(len(edges), -np.inf)
        waiting[start:] = _below((np.cumsum(logs) - logs)[start:] + others, np.float64(score), self.seeds(len(edges), start))
        self.waiting.append(waiting)
        self.paths.append((edges, logs, word_ends))

    def best(self) -> tuple[float, int, int]:
        """The best perturbed score that isn't taken, with the path and the step beside which it waits."""
        steps = [int(own.argmax()) for own in self.waiting]
        scores = [float(own[step]) for own, step in zip(self.waiting, steps)]
        path = scores.index(max(scores))
        return scores[path], path, steps[path]

    def turn(self) -> _Turn | None:
        """Where the next best path leaves one that is known, for a child not taken yet; None if there is no other path."""
        score, path, step = self.best()
        if np.isneginf(score):
            return None
        edges, logs, word_ends = self.paths[path]
        lattice, node = self.lattice, self.lattice.start[edges[step]]
        used = self.used.setdefault((path, step), [int(edges[step])])
        others = np.array([edge for edge in range(lattice.first[node], lattice.first[node + 1]) if edge not in used])
        seeds = self.seeds(2)
        running = np.cumsum(lattice.share[others])
        edge = int(others[min(np.searchsorted(running, _uniform(seeds)[0] * running[-1]), len(others) - 1)])
        used.append(edge)
        rest = running[-1] - lattice.share[edge]
        location = logs[:step].sum() + np.log(rest) if len(others) > 1 and rest > 0 else -np.inf
        self.waiting[path][step] = _below(np.array([location]), np.float64(score), seeds[1:])[0]
        word = int(np.searchsorted(word_ends, step, "right")) - 1
        texts, salt = self.texts, mixed(np.array([len(self.paths)], np.uint64))
        words = slice(texts.first[self.row] + word + 1, texts.first[self.row + 1])
        nodes, own_seeds = texts.node[texts.word[words]], texts.seeds[words] ^ salt
        inside = not lattice.done[edge]
        if inside:
            nodes = np.concatenate([[lattice.end[edge]], nodes])
            own_seeds = np.concatenate([texts.seeds[words.start - 1:words.start] ^ salt, own_seeds])
        return _Turn(self, np.append(edges[:step], edge), np.append(logs[:step], np.log(lattice.share[edge])), word_ends[:word + 1],
                     score, inside, nodes, own_seeds)

    def follow(self, turn: _Turn, rest: np.ndarray, logs: np.ndarray, others: np.ndarray, counts: np.ndarray) -> None:
        """Add the path of a turn, given its edges after the turn with their logarithms, and how many edges each word has."""
        ends = np.cumsum(counts if turn.inside else np.concatenate([[0], counts]))
        self.add(np.concatenate([turn.edges, rest]), np.concatenate([turn.logs, logs]), others,
                 np.concatenate([turn.word_ends, len(turn.edges) + ends]), turn.score)


def decode(vocabulary: Vocabulary, pieces: np.ndarray) -> bytes:
    """The text of a sequence of piece ids."""
    data, starts, lengths = vocabulary.spelled
    return data[ragged(starts[pieces], lengths[pieces])].tobytes()[1:]


def _sample(shared, count: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in bounded(batches, "text", 1 << 20):
            keys = mixed(batch.column("key").to_numpy().view(np.uint64) + np.uint64(seed))
            texts = _Texts(vocabulary, batch.column("text"), keys)
            rows, numbers, pieces, scores, inclusions = [], [], [], [], []
            for row, paths, own_scores, own_inclusions in texts.sample(count):
                for number, path in enumerate(paths):
                    rows.append(row)
                    numbers.append(number)
                    pieces.append(texts.lattice.piece[path])
                scores.append(own_scores)
                inclusions.append(own_inclusions)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, pieces)]).astype(np.int32)), pa.array(np.concatenate(pieces)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows)), pa.array(numbers, pa.int32()), lists, pa.array(np.concatenate(scores)),
                pa.array(np.concatenate(inclusions)), pa.array(texts.spelled(rows, pieces))],
                names=["doc_id", "sample", "pieces", "log_probability", "log_inclusion", "exact"])
    return sample


def sample_segmentations(documents: DataFrame, model: bytes, samples: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``samples`` distinct segmentations of each ``text``, drawn without replacement by their probability.

    ``model`` is the content of a SentencePiece model file with byte fallback. ``pieces`` are ids; the first sample is drawn by
    probability alone. ``log_inclusion`` is the logarithm of the chance to be in the sample at the perturbed score where it
    ends, by which a sample's log-probability can be weighted; ``exact`` says that decoding gives the text again. Draws depend on
    ``doc_id`` and ``seed`` alone, so repeated rows get the same. A null or empty text has one segmentation, or two where the
    vocabulary offers them for a lone space. Other columns aren't used.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary(model))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id").alias("key"), "text")
    return rows.mapInArrow(_sample(shared, samples, seed), SAMPLES)
