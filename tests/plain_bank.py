"""Single-machine versions of the jobs that update the question bank, used as test oracles. Tables are lists of dicts."""

from __future__ import annotations

import json

from tests import plain_extract, plain_keys

ALGEBRA, GEOMETRY = "Đại số", "Hình học"
SOLVED = ("ai_answer", "prompt", "answer_explanation", "difficulty_level")


def parsed(text: str | None):
    return None if text is None else json.loads(text)


def blank(row: dict) -> dict:
    """A question that waits for the solver."""
    return {**row, **dict.fromkeys(SOLVED), "category": ALGEBRA}


def decoded(files) -> dict[str, str]:
    """Readable Markdown documents of a file list."""
    docs = {}
    for path, content in files:
        if path.endswith(".md"):
            try:
                docs[path] = plain_extract.normalize(bytes(content).decode("utf-8"))
            except UnicodeDecodeError:
                continue
    return docs


def documents_of(files, papers) -> dict[int, tuple]:
    """Year, code and text of the first document of each registered paper."""
    ids = {(p["academic_year"], p["code"]): p["id"] for p in papers}
    found = {}
    for path, text in sorted(decoded(files).items()):
        year, code = (["", "", *path.split("/")])[-3:-1]
        if (year, code) in ids:
            found.setdefault(ids[year, code], (year, code, text))
    return found


def sound_questions(year: str, code: str, text: str, keys: dict) -> list[dict] | None:
    """The questions of a document, or None if it has none or one that the bank can't take."""
    rows = [{"question_number": number, "question_content": content, "options": options, "image_urls": images,
             "correct_answer": keys.get((year, code, number))}
            for _, number, content, options, images in plain_extract.blocks(text)]
    numbers = [row["question_number"] for row in rows]
    broken = any(row["question_number"] is None or not row["question_content"] or len(row["question_content"].encode()) > 65535
                 or len(row["correct_answer"] or "") > 1 for row in rows)
    return None if not rows or broken or len(set(numbers)) < len(rows) else rows


def numbered(rows: list[dict], questions: list[dict]) -> list[dict]:
    start = 1 + max((q["id"] for q in questions), default=0)
    return [{**row, "id": start + i} for i, row in enumerate(rows)]


def by_number(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["paper_id"], row["question_number"]))


def refreshed(files, papers, questions) -> list[dict]:
    keys = plain_keys.dedupe(plain_keys.read_keys(files)[0])
    bank = [{**q, "options": parsed(q["options"]), "image_urls": parsed(q["image_urls"])} for q in questions]
    place = {(q["paper_id"], q["question_number"]): i for i, q in enumerate(bank) if q["paper_id"] is not None}
    new = []
    for paper, (year, code, text) in documents_of(files, papers).items():
        for row in sound_questions(year, code, text, keys) or ():
            at = place.get((paper, row["question_number"]))
            if at is None:
                new.append(blank({**row, "paper_id": paper}))
                continue
            content = {name: row[name] for name in ("question_content", "options", "image_urls")}
            if any(bank[at][name] != value for name, value in content.items()):
                bank[at] = blank({**bank[at], **content})
            if (year, code, row["question_number"]) in keys:
                bank[at]["correct_answer"] = row["correct_answer"]
    return bank + numbered(by_number(new), bank)


def compiled(pages, slices, files, papers, questions) -> tuple[list[dict], list[dict]]:
    """The paper and question tables after loading compiled sources."""
    keys = plain_keys.dedupe(plain_keys.read_keys(files)[0])
    docs = {}
    for cut in sorted(slices, key=lambda cut: cut["slice_id"]):
        own = sorted((p["page_no"], p["content"]) for p in pages if p["source_id"] == cut["source_id"] and p["content"]
                     and cut["start_page"] <= p["page_no"] <= cut["end_page"])
        if cut["start_page"] >= 1 and own:
            docs.setdefault((cut["academic_year"], cut["code"]), plain_extract.normalize("\n".join(text for _, text in own)))
    known = {(p["academic_year"], p["code"]): p["id"] for p in papers}
    added = numbered([{"academic_year": year, "code": code, "total_questions": 50}
                      for year, code in sorted(docs) if (year, code) not in known], papers)
    known |= {(p["academic_year"], p["code"]): p["id"] for p in added}
    taken = {(q["paper_id"], q["question_number"]) for q in questions}
    new = []
    for (year, code), text in docs.items():
        rows = [blank({**row, "paper_id": known[year, code]}) for row in sound_questions(year, code, text, keys) or ()]
        if not any((row["paper_id"], row["question_number"]) in taken for row in rows):
            new += rows
    bank = [{**q, "options": parsed(q["options"]), "image_urls": parsed(q["image_urls"])} for q in questions]
    return papers + added, bank + numbered(by_number(new), questions)


def imported(entries, papers, questions) -> dict[int, tuple]:
    """Per entry: the reason for leaving it out, or the question that it adds."""
    ids = {(p["academic_year"], p["code"]): p["id"] for p in papers}
    taken = {(q["paper_id"], q["question_number"]) for q in questions if q["paper_id"] is not None}
    next_id, found = 1 + max((q["id"] for q in questions), default=0), {}
    for entry in sorted(entries, key=lambda entry: entry["entry_id"]):
        try:
            own = json.loads(entry["entry"])
        except ValueError:
            own = None
        if not isinstance(own, dict):
            found[entry["entry_id"]] = "bad_json"
            continue
        own = {"academic_year": "2025", "category": ALGEBRA, **own}
        category = {name.lower(): name for name in (ALGEBRA, GEOMETRY)}.get(str(own["category"]).lower())
        number, stem = own.get("question_number"), own.get("question_content")
        if (type(number) is not int or not stem or len(stem.encode()) > 65535 or len(own.get("correct_answer") or "") > 1
                or category is None):
            found[entry["entry_id"]] = "bad_column"
            continue
        paper = ids.get((own["academic_year"], own.get("code")))
        if paper is None or (paper, number) in taken:
            found[entry["entry_id"]] = "no_paper" if paper is None else "duplicate"
            continue
        taken.add((paper, number))
        found[entry["entry_id"]] = (next_id, paper, number, stem, own.get("options"), own.get("correct_answer"), category,
                                    own.get("image_urls"))
        next_id += 1
    return found
