"""Straightforward single-machine versions of the extraction rules, used as test oracles."""

from __future__ import annotations

import re

YEAR = re.compile(r"NĂM\s+(\d{4})")
CODE = re.compile(r"M[ÃÂ]\s+ĐỀ(?:\s+THI)?[:\s-]*(\d{3})", re.IGNORECASE)


def strip(s: str) -> str:
    return re.sub(r"^\s+|\s+\Z", "", s)


def normalize(text: str) -> str:
    return text.replace("\r\n", "\n").replace("\r", "\n")


def header(text: str) -> tuple[str, str]:
    y = YEAR.search(text)
    c = CODE.search(text)
    return (c.group(1) if c else "Unknown", y.group(1) if y else "2025")


def marker(text: str, at: int) -> tuple[str, int] | None:
    """Digits of the question marker at a position, and where it ends."""
    if text[at:at + 3].lower() != "câu":
        return None
    start = skip(text, at + 3, str.isspace)
    end = skip(text, start, str.isdecimal)
    if at + 3 < start < end < len(text) and (text[end].isspace() or text[end] in ":."):
        return text[start:end], end
    return None


def skip(text: str, at: int, belongs) -> int:
    while at < len(text) and belongs(text[at]):
        at += 1
    return at


def labelled(text: str, at: int, labels: str = "ABCD") -> bool:
    return text[at:at + 1] != "" and text[at] in labels and text[at + 1:at + 2] == "."


def choices(text: str) -> dict[str, str]:
    """Walk over option labels; a value lasts to the next label, an empty line or the end."""
    found, at = {}, 0
    while at < len(text):
        if not labelled(text, at):
            at += 1
            continue
        label, at = text[at], skip(text, at + 2, str.isspace)
        start = at
        while at < len(text) and not labelled(text, at) and not text.startswith("\n\n", at):
            at += 1
        found[label] = strip(text[start:at])
    return found


def figures(text: str) -> list[str]:
    """Targets of Markdown images; an image stands on one line."""
    found = []
    for line in text.split("\n"):
        at = line.find("![")
        while at >= 0:
            middle = line.find("](", at + 2)
            end = line.find(")", middle + 2) if middle >= 0 else -1
            if end >= 0:
                found.append(line[middle + 2:end])
            at = line.find("![", end + 1 if end >= 0 else at + 2)
    return found


def blocks(text: str) -> list[tuple]:
    starts = [i for i in range(len(text)) if marker(text, i)]
    return [question(n, text[a:b]) for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(text)]))]


def question(index: int, block: str) -> tuple:
    digits, end = marker(block, 0)
    first = next((i for i in range(1, len(block)) if labelled(block, i, "A") and block[i - 1].isspace()), len(block))
    # Only a marker in usual spelling is taken off the stem.
    stem = block[skip(block, end, lambda c: c.isspace() or c in ":."):first] if block.startswith("Câu") else block[:first]
    fits = digits.isascii() and int(digits) < 2 ** 31
    return index, int(digits) if fits else None, strip(stem), choices(block[first:]) or None, figures(block) or None
