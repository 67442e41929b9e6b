"""Plain single-machine statements of what the corpus operators return, for comparison."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None, rule: re.Pattern = SPACED) -> list[str]:
    return rule.findall((text or "").translate(LOWER))


def passages(documents: dict, items: list[tuple], window: int = 10) -> dict:
    """Number of words, of words in windows of items, and the items, per document."""
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text, ALPHANUMERIC)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[i:i + window]), set()).add(item)
    lengths, result = {len(w) for w in windows}, {}
    for key, text in documents.items():
        own, hit, found = words(text, ALPHANUMERIC), set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if tuple(own[i:i + length]) in windows:
                    hit.update(range(i, i + length))
                    found |= windows[tuple(own[i:i + length])]
        result[key] = (len(own), len(hit), sorted(str(x) for x in found if x is not None))
    return result


def shingle_set(text: str | None, size: int) -> frozenset:
    own = words(text)
    return frozenset(tuple(own[i:i + size]) for i in range(max(1, len(own) - size + 1))) if own else frozenset()


def near_duplicates(documents: dict, size: int, percent: int) -> dict:
    """Size of the set and least linked document, per document, by comparing all pairs that share a shingle."""
    sets = {key: shingle_set(text, size) for key, text in documents.items()}
    holders: dict = {}
    for key, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(key)
    group = {key: key for key in sets}

    def top(key):
        while group[key] != key:
            key = group[key]
        return key

    shared = Counter(pair for keys in holders.values() for pair in combinations(sorted(keys), 2))
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {key: (len(own), top(key)) for key, own in sets.items()}


def secrets(text: str | None) -> list[tuple]:
    """Start, order of kinds, end of the credentials in a text."""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(found)


def figures(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines and words in repeated windows of five."""
    own = SPACED.findall(text or "")
    windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def word_scores(documents: dict, trained: set) -> dict:
    """Tokens, known tokens, training tokens and smoothed word score, per document."""
    tokens = {key: [*words(text), None] for key, text in documents.items()}
    counts = Counter(t for key in trained for t in tokens[key])
    total, different = sum(counts.values()), len(counts)
    return {key: (len(own), sum(counts[t] > 0 for t in own), total,
                  sum(math.log10((counts[t] + 1) / (total + different + 1)) for t in own)) for key, own in tokens.items()}


def byte_scores(documents: dict, trained: set, longest: int = 5) -> dict:
    """log10 probability of each text's bytes and end, by partial matching with exclusion."""
    seen: dict[bytes, Counter] = {}

    def steps(text: str | None):
        data = b"\xff" * longest + (text or "").encode() + b"\xff"
        return ((data[i - longest:i], data[i]) for i in range(longest, len(data)))

    for key in trained:
        for context, byte in steps(documents[key]):
            for start in range(longest + 1):
                seen.setdefault(context[start:], Counter())[byte] += 1

    def chance(context: bytes, byte: int) -> float:
        left, excluded = 1.0, set()
        for start in range(longest + 1):
            counts = {b: n for b, n in seen.get(context[start:], {}).items() if b not in excluded}
            if byte in counts:
                return left * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                left *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return left / (256 - len(excluded))

    known = {}
    return {key: sum(known.get(step) or known.setdefault(step, math.log10(chance(*step))) for step in steps(text))
            for key, text in documents.items()}


def all_segmentations(text, pieces, scores):
    """The logarithm of the summed weights of all ways to cut a text; single bytes only where no other piece starts."""
    own = {piece: score for piece, score in zip(pieces, scores) if piece and len(piece) > 1}
    single = {piece: score for piece, score in zip(pieces, scores) if len(piece) == 1}
    printed = {piece for piece in single if piece.isascii() and piece > b" "}
    longest, total = max(map(len, own)), [0.0] * (len(text) + 1)
    for i in reversed(range(len(text))):
        ways = [own[text[i:k]] + total[k] for k in range(i + 2, min(len(text), i + longest) + 1) if text[i:k] in own]
        if text[i:i + 1] in printed or text[i:i + 1] == b" " or not ways:
            ways.append(single[text[i:i + 1]] + total[i + 1])
        total[i] = max(ways) + math.log(sum(math.exp(way - max(ways)) for way in ways))
    return total[0]
