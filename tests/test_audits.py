"""Bank and tree audits and figure jobs against plain single-machine versions."""

from __future__ import annotations

import json
import posixpath
import re

import pytest

from examforge.plans import loading, reports, solver
from examforge.sources.tables import read_table
from tests import plain_extract as plain
from tests import plain_keys
from tests.conftest import tables


def _state(spark, root):
    files = {r.path: bytes(r.content) for r in read_table(spark, root, "exam_files").collect()}
    papers = {r.id: r for r in read_table(spark, root, "exam_papers").collect()}
    questions = {r.id: r for r in read_table(spark, root, "questions").collect()}
    docs = {}
    for path, content in files.items():
        if path.endswith(".md"):
            try:
                docs[path] = plain.normalize(content.decode("utf-8"))
            except UnicodeDecodeError:
                pass
    return files, papers, questions, docs


def _json(text, kind):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, kind) else None


FOLDERS = ["sf0.01", "sf0.1", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_option_checks(spark, folder):
    root = tables(folder)
    _, _, questions, _ = _state(spark, root)
    want = {}
    for q in questions.values():
        opts = _json(q.options, dict) or {}
        labels = set(opts)
        missing = sorted({"A", "B", "C", "D"} - labels)
        empty = sorted(k for k, v in opts.items() if v is None or re.sub(r"\s", "", str(v)) == "")
        extra = sorted(labels - {"A", "B", "C", "D"})
        if missing or empty or extra:
            want[q.id] = (q.paper_id, len(opts), missing, empty, extra)
    got = {r.id: (r.paper_id, r.n_options, list(r.missing_labels), list(r.empty_labels), list(r.extra_labels))
           for r in reports.option_anomalies(spark, root).collect()}
    assert got == want
    groups = {}
    for q in questions.values():
        opts = _json(q.options, dict)
        if q.paper_id is not None and opts is not None:
            groups.setdefault((q.paper_id, tuple(sorted(opts.items()))), []).append(q)
    pairs = set()
    for (pid, _), qs in groups.items():
        for a in qs:
            for b in qs:
                if a.id < b.id:
                    pairs.add((pid, a.id, b.id, a.question_number, b.question_number))
    assert {tuple(r) for r in reports.copied_options(spark, root).collect()} == pairs
    decoded = {r.id: (dict(r.options_map) if r.options_map is not None else None,
                      list(r.image_list) if r.image_list is not None else None, r.bad_json)
               for r in reports.decode_question_json(spark, root).collect()}
    for q in questions.values():
        o, i = _json(q.options, dict), _json(q.image_urls, list)
        bad = (q.options is not None and o is None) or (q.image_urls is not None and i is None)
        assert decoded[q.id] == (o, i, bad)


@pytest.mark.parametrize("folder", FOLDERS)
def test_figures_in_documents(spark, folder):
    root = tables(folder)
    files, _, _, docs = _state(spark, root)
    want_refs, want_inv = {}, {}
    for path, text in docs.items():
        folder_path = path.rsplit("/", 1)[0]
        refs = [(b[0], b[1], i, n) for b in plain.blocks(text) for i, n in enumerate(b[4] or [])]
        for block_index, number, pos, name in refs:
            remote = name.startswith(("http://", "https://"))
            want_refs[(path, block_index, pos)] = (number, name, remote,
                                                   not remote and f"{folder_path}/{name}" in files)
        names = {r[3] for r in refs}
        pngs = {p.rsplit("/", 1)[1] for p in files if p.rsplit("/", 1)[0] == folder_path and p.endswith(".png")}
        want_inv[path] = (len(refs), len(names), sum(f"{folder_path}/{n}" in files for n in names),
                          sum(n.startswith(("http://", "https://")) for n in names), len(pngs - names))
    got = {(r.path, r.block_index, r.pos): (r.question_number, r.name, r.remote, r.file_exists)
           for r in loading.image_references(spark, root).collect()}
    assert got == want_refs
    inv = {r.path: (r.n_refs, r.n_distinct, r.n_found, r.n_remote, r.n_unreferenced)
           for r in loading.figure_inventory(spark, root).collect()}
    assert inv == want_inv


@pytest.mark.parametrize("folder", FOLDERS)
def test_header_and_key_audits(spark, folder):
    root = tables(folder)
    files, papers, questions, docs = _state(spark, root)
    mismatch = {}
    headers = {}
    for path, text in docs.items():
        code, year = plain.header(text)
        headers[path] = (code, year)
        s = path.split("/")
        if (year, code) != (s[-3], s[-2]):
            mismatch[path] = (s[-3], s[-2], year, code)
    got = {r.path: (r.path_year, r.path_code, r.header_year, r.header_code)
           for r in loading.header_path_mismatch(spark, root).collect()}
    assert got == mismatch
    in_batch = {}
    for code, year in headers.values():
        in_batch[(code, year)] = in_batch.get((code, year), 0) + 1
    want = {}
    for path, (code, year) in headers.items():
        if code == "Unknown":
            continue
        existing = [p.id for p in papers.values() if p.academic_year is not None
                    and p.code.casefold() == code.casefold() and p.academic_year.casefold() == year.casefold()]
        if existing or in_batch[(code, year)] > 1:
            want[path] = (code, year, existing[0] if existing else None, in_batch[(code, year)])
    got = {r.path: (r.code, r.academic_year, r.existing_id, r.n_in_batch)
           for r in loading.duplicate_paper_keys(spark, root).collect()}
    assert got == want

    rows, _ = plain_keys.read_keys(files.items())
    keys = plain_keys.dedupe(rows)
    by_key = {(p.academic_year, p.code): p.id for p in papers.values()}
    bank = {(q.paper_id, q.question_number) for q in questions.values() if q.paper_id is not None}
    dup, viol = {}, {}
    for path, text in docs.items():
        s = path.split("/")
        pid = by_key.get((s[-3], s[-2]))
        if pid is None:
            continue
        blocks = plain.blocks(text)
        counts = {}
        for b in blocks:
            counts[b[1]] = counts.get(b[1], 0) + 1
        for number, n in counts.items():
            if n > 1 or (pid, number) in bank:
                dup[(path, number)] = (pid, n, (pid, number) in bank)
        for index, number, content, _, _ in blocks:
            answer = keys.get((s[-3], s[-2], number))
            rules = [name for name, broken in (
                ("answer_length", answer is not None and len(answer) > 1),
                ("content_bytes", len(content.encode()) > 65535),
                ("content_empty", content == ""),
                ("number_null", number is None)) if broken]
            if rules:
                viol[(path, index)] = (number, rules)
    got = {(r.path, r.question_number): (r.paper_id, r.n_in_document, r.in_bank)
           for r in loading.duplicate_question_keys(spark, root).collect()}
    assert got == dup
    got = {(r.path, r.block_index): (r.question_number, list(r.violations))
           for r in loading.question_column_violations(spark, root).collect()}
    assert got == viol
    cov = {r.paper_id: (r.n_keys, r.n_questions, r.n_with_key, r.n_solved_without_key)
           for r in loading.answer_key_coverage(spark, root).collect()}
    for p in papers.values():
        qs = [q for q in questions.values() if q.paper_id == p.id]
        n_keys = sum(1 for (y, c, _), a in keys.items() if y == p.academic_year and c == p.code and a is not None)
        assert cov[p.id] == (n_keys, len(qs), sum(q.correct_answer is not None for q in qs),
                             sum(q.ai_answer is not None and q.correct_answer is None for q in qs))


def _file_for(files, year, code, name):
    if name.startswith("/") or re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://", name) or ".." in name.split("/"):
        return None
    matches = sorted(p for p in files if p.endswith(f"/{year}/{code}/{name}"))
    return matches[0] if matches else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_pending_figures(spark, folder):
    root = tables(folder)
    files, papers, questions, _ = _state(spark, root)
    want_att, want_missing, want_prompts = {}, {}, {}
    for q in questions.values():
        if q.ai_answer is not None or q.paper_id not in papers:
            continue
        p = papers[q.paper_id]
        names = _json(q.image_urls, list) or []
        att = []
        for pos, name in enumerate(names):
            f = _file_for(files, p.academic_year, p.code, name)
            if f is None:
                want_missing[(q.id, pos)] = name
            else:
                att.append((pos, name, f, files[f]))
        want_att[q.id] = att
        want_prompts[q.id] = len(att)
    got = {r.id: [(i.pos, i.name, i.path, bytes(i.content)) for i in r.images]
           for r in solver.attach_images(spark, root).collect()}
    assert got == want_att
    got = {(r.id, r.pos): r.name for r in solver.missing_images(spark, root).collect()}
    assert got == want_missing
    prompts = {r.id: r for r in solver.build_prompts(spark, root).collect()}
    assert {k: v.n_images for k, v in prompts.items()} == want_prompts
    for qid, r in prompts.items():
        assert questions[qid].question_content in r.prompt
        assert ("figures" in r.prompt.split("\n")[0]) == (want_prompts[qid] > 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_asset_paths(spark, folder):
    root = tables(folder)
    _, papers, questions, _ = _state(spark, root)
    base = "/data/processed"
    want = {}
    for q in questions.values():
        if q.paper_id not in papers:
            continue
        p = papers[q.paper_id]
        for pos, name in enumerate(_json(q.image_urls, list) or []):
            segs = []
            for s in f"{base}/{p.academic_year}/{p.code}/{name}".split("/"):
                if s in ("", "."):
                    continue
                if s == "..":
                    segs = segs[:-1]
                else:
                    segs.append(s)
            path = "/" + "/".join(segs)
            want[(q.id, pos)] = (name, path, path.startswith(base + "/"))
    got = {(r.id, r.pos): (r.name, r.path, r.contained) for r in solver.resolve_asset_paths(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_option_copy_groups_agree_with_pairs(spark, folder):
    root = tables(folder)
    pairs = [tuple(r) for r in reports.copied_options(spark, root).collect()]
    groups = {r.id: (r.first_id, r.n_in_group) for r in reports.option_copy_groups(spark, root).collect()}
    members = {}
    for pid, a, b, _, _ in pairs:
        members.setdefault(a, set()).update({a, b})
        members.setdefault(b, set()).update({a, b})
    assert set(groups) == set(members)
    for qid, (first, n) in groups.items():
        assert first == min(members[qid]) and n == len(members[qid])
