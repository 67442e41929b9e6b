"""Single-machine answer-key reading, used as a test oracle."""

from __future__ import annotations

import csv
import re

REQUIRED = ("ma_de", "cau_hoi", "dap_an")


def strip(s: str) -> str:
    return re.sub(r"^\s+|\s+\Z", "", s)


def read_keys(files):
    """files: iterable of (path, bytes). Returns (rows, rejects)."""
    rows, rejects = [], []
    for path, content in files:
        if not (path.endswith("/result.csv") or path.endswith("/result.cdv")):
            continue
        try:
            text = bytes(content).decode("utf-8")
        except UnicodeDecodeError:
            rejects.append((path, None, "not_utf8", None))
            continue
        lines = [x for x in text.replace("\r", "").split("\n") if x != ""]
        names = [strip(n).lower() for n in split(lines[0])] if lines else []
        if any(c not in names for c in REQUIRED):
            rejects.append((path, None, "missing_column", None))
            continue
        pos = {c: names.index(c) for c in REQUIRED}
        for line_no, line in enumerate(lines[1:], start=2):
            fields = split(line)
            if len(fields) < len(names):
                rejects.append((path, line_no, "short_line", line))
                continue
            number = strip(fields[pos["cau_hoi"]])
            if not re.fullmatch(r"[+-]?[0-9]+", number) or not -2 ** 31 <= int(number) < 2 ** 31:
                rejects.append((path, line_no, "bad_number", line))
                continue
            answer = strip(fields[pos["dap_an"]]) or None
            year = path.split("/")[-2]
            rank = 1 if path.endswith(".cdv") else 0
            rows.append((year, strip(fields[pos["ma_de"]]), int(number), answer, (rank, path, line_no)))
    return rows, rejects


def split(line: str) -> list[str]:
    return next(csv.reader([line], skipinitialspace=False))


def dedupe(rows):
    kept = {}
    for year, code, number, answer, order in sorted(rows, key=lambda r: r[4]):
        kept[(year, code, number)] = answer
    return kept
