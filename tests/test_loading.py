"""Paper and question loads against a plain single-machine load, plus restart behaviour."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from examforge.operators import loading
from examforge.plans import checks
from examforge.plans import loading as jobs
from examforge.sources.tables import read_table
from tests import plain_extract as plain
from tests import plain_keys
from tests.compare import assert_same_rows
from tests.conftest import tables


def _inputs(spark, root):
    files = [(r.path, bytes(r.content)) for r in read_table(spark, root, "exam_files").collect()]
    papers = [r.asDict() for r in read_table(spark, root, "exam_papers").collect()]
    questions = [r.asDict() for r in read_table(spark, root, "questions").collect()]
    return files, papers, questions


def _docs(files):
    out = {}
    for path, content in files:
        if path.endswith(".md"):
            try:
                out[path] = plain.normalize(content.decode("utf-8"))
            except UnicodeDecodeError:
                pass
    return out


def plain_new_papers(files, papers):
    docs = _docs(files)
    existing = {(p["code"], p["academic_year"]) for p in papers if p["academic_year"] is not None}
    keys = {plain.header(t) for t in docs.values()}
    new = sorted((k for k in keys if k[0] != "Unknown" and k not in existing), key=lambda k: (k[1], k[0]))
    start = max((p["id"] for p in papers), default=0)
    return [(start + i + 1, code, year, 50) for i, (code, year) in enumerate(new)]


def plain_new_questions(files, papers, questions):
    docs = _docs(files)
    rows, _ = plain_keys.read_keys(files)
    keys = plain_keys.dedupe(rows)
    by_key = {(p["academic_year"], p["code"]): p["id"] for p in papers}
    chosen = {}
    for path in sorted(docs):
        s = path.split("/")
        pid = by_key.get((s[-3], s[-2])) if len(s) >= 3 else None
        if pid is not None and pid not in chosen:
            chosen[pid] = path
    bank = {(q["paper_id"], q["question_number"]) for q in questions if q["paper_id"] is not None}
    accepted = []
    for pid, path in chosen.items():
        s = path.split("/")
        blocks = plain.blocks(docs[path])
        numbers = [b[1] for b in blocks]
        cand = []
        bad = False
        for _, number, content, options, images in blocks:
            answer = keys.get((s[-3], s[-2], number))
            if ((answer is not None and len(answer) > 1) or len(content.encode()) > 65535
                    or content == "" or number is None):
                bad = True
            cand.append((pid, number, content, options, answer, images))
        if not blocks or bad or len(set(numbers)) != len(numbers) or any((pid, n) in bank for n in numbers):
            continue
        accepted.extend(cand)
    accepted.sort(key=lambda r: (r[0], r[1]))
    start = max((q["id"] for q in questions), default=0)
    return [(start + i + 1,) + r for i, r in enumerate(accepted)]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_register_papers(spark, folder):
    root = tables(folder)
    files, papers, _ = _inputs(spark, root)
    result = loading.register_papers(read_table(spark, root, "exam_files"), read_table(spark, root, "exam_papers"))
    got = sorted(tuple(r) for r in result.added.collect())
    assert got == plain_new_papers(files, papers)
    assert result.papers.count() == len(papers) + len(got)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_load_questions(spark, folder):
    root = tables(folder)
    files, papers, questions = _inputs(spark, root)
    result = loading.load_questions(read_table(spark, root, "exam_files"), read_table(spark, root, "exam_papers"),
                                    read_table(spark, root, "questions"))
    got = sorted((r.id, r.paper_id, r.question_number, r.question_content,
                  json.loads(r.options) if r.options else None, r.correct_answer,
                  json.loads(r.image_urls) if r.image_urls else None)
                 for r in result.added.collect())
    assert got == plain_new_questions(files, papers, questions)
    for r in result.added.collect():
        assert r.category == "Đại số" and r.ai_answer is None and r.difficulty_level is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bank_load_from_scratch_and_rerun(spark, folder):
    root = tables(folder)
    out = tempfile.mkdtemp(prefix="bank-")
    # A fresh folder with only the document tree: both bank tables start empty.
    fresh = os.path.join(out, "tables")
    read_table(spark, root, "exam_files").write.parquet(os.path.join(fresh, "exam_files.parquet"))
    first = jobs.load_exam_bank(spark, fresh, os.path.join(out, "run"))
    rows = sorted(tuple(r) for r in first.collect())
    again = jobs.load_exam_bank(spark, fresh, os.path.join(out, "run"))
    assert sorted(tuple(r) for r in again.collect()) == rows
    # Stopping after the paper stage and resuming gives the same tables.
    resumed_dir = os.path.join(out, "resumed")
    jobs.load_exam_papers(spark, fresh, os.path.join(out, "papers-only"))
    from examforge.sources.sinks import commit_table, committed_table
    commit_table(committed_table(spark, os.path.join(out, "run"), "exam_papers"), resumed_dir, "exam_papers")
    resumed = jobs.load_exam_bank(spark, fresh, resumed_dir)
    assert sorted(tuple(r) for r in resumed.collect()) == rows
    # Loading again on top of the result adds nothing.
    second_root = os.path.join(out, "second")
    read_table(spark, root, "exam_files").write.parquet(os.path.join(second_root, "exam_files.parquet"))
    committed_table(spark, os.path.join(out, "run"), "exam_papers").write.parquet(
        os.path.join(second_root, "exam_papers.parquet"))
    first.write.parquet(os.path.join(second_root, "questions.parquet"))
    assert jobs.load_exam_papers(spark, second_root).count() == committed_table(
        spark, os.path.join(out, "run"), "exam_papers").count()
    assert jobs.load_questions(spark, second_root).count() == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_load_summary_consistent(spark, folder):
    root = tables(folder)
    files, papers, questions = _inputs(spark, root)
    summary = {r.path: r for r in jobs.load_summary(spark, root).collect()}
    assert set(summary) == {p for p, _ in files if p.endswith(".md")}
    added = plain_new_questions(files, papers, questions)
    assert sum(r.n_loaded for r in summary.values()) == len(added)
    docs = _docs(files)
    for path, r in summary.items():
        assert r.readable == (path in docs)
        assert r.n_questions == (len(plain.blocks(docs[path])) if path in docs else 0)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", ["unregistered_documents", "retire_missing_papers", "duplicate_documents"])
def test_matches_sql(spark, folder, name):
    root = tables(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), checks.statement(name), root)


def test_load_from_a_live_tree_matches_the_listing(spark):
    root = tables("sf0.01")
    tree = tempfile.mkdtemp(prefix="tree-")
    listing = read_table(spark, root, "exam_files").collect()
    prefix = "/srv/exams/intake/"
    for r in listing:
        target = os.path.join(tree, r.path[len(prefix):] if r.path.startswith(prefix) else r.path.lstrip("/"))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r.content))
    from examforge.sources.documents import LOAD_GLOB, scan_tree
    scanned = scan_tree(spark, tree, LOAD_GLOB)
    assert scanned.filter("path like '%.png'").count() == 0
    out = tempfile.mkdtemp(prefix="tree-out-")
    from_tree = jobs.load_tree(spark, tree, root, os.path.join(out, "a"))
    # File sources hide names starting with '_': compare with a load of the visible files.
    from pyspark.sql import functions as F
    visible = read_table(spark, root, "exam_files").filter(~F.regexp_extract("path", "([^/]*)$", 1).startswith("_"))
    papers = loading.register_papers(visible, read_table(spark, root, "exam_papers")).papers
    expected = loading.load_questions(visible, papers, read_table(spark, root, "questions")).questions
    cols = from_tree.columns
    assert sorted(map(tuple, from_tree.select(*cols).collect())) == sorted(map(tuple, expected.select(*cols).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_load_summary_statuses(spark, folder):
    root = tables(folder)
    files, papers, questions = _inputs(spark, root)
    docs = _docs(files)
    by_key = {(p["academic_year"], p["code"]): p["id"] for p in papers}
    added = plain_new_questions(files, papers, questions)
    loaded = {}
    for row in added:
        loaded[row[1]] = loaded.get(row[1], 0) + 1
    first = {}
    for path in sorted(docs):
        s = path.split("/")
        pid = by_key.get((s[-3], s[-2]))
        if pid is not None:
            first.setdefault(pid, path)
    want = {}
    for path, _ in files:
        if not path.endswith(".md"):
            continue
        s = path.split("/")
        pid = by_key.get((s[-3], s[-2]))
        n = len(plain.blocks(docs[path])) if path in docs else 0
        if path not in docs:
            status = "unreadable"
        elif pid is None:
            status = "unregistered"
        elif first[pid] != path:
            status = "duplicate_file"
        elif n == 0:
            status = "no_questions"
        elif not loaded.get(pid):
            status = "rejected"
        else:
            status = "loaded"
        want[path] = (pid, n, status, loaded.get(pid, 0) if status == "loaded" else 0)
    got = {r.path: (r.paper_id, r.n_questions, r.status, r.n_loaded) for r in jobs.load_summary(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retire_writes_tables_without_missing_papers(spark, folder):
    root = tables(folder)
    out = os.path.join(tempfile.mkdtemp(prefix="retire-"), "run")
    retired = {r.paper_id for r in jobs.retire_missing_papers(spark, root, out).collect()}
    papers = read_table(spark, root, "exam_papers")
    questions = read_table(spark, root, "questions")
    new_papers = spark.read.parquet(os.path.join(out, "exam_papers"))
    new_questions = spark.read.parquet(os.path.join(out, "questions"))
    assert {r.id for r in new_papers.collect()} == {r.id for r in papers.collect()} - retired
    assert {r.id for r in new_questions.collect()} == {r.id for r in questions.collect() if r.paper_id not in retired}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_question_load_rejects(spark, folder):
    root = tables(folder)
    files, papers, questions = _inputs(spark, root)
    docs = _docs(files)
    by_key = {(p["academic_year"], p["code"]) for p in papers}
    result = loading.load_questions(read_table(spark, root, "exam_files"), read_table(spark, root, "exam_papers"),
                                    read_table(spark, root, "questions"))
    rejects = {(r.path, r.reason) for r in result.rejects.collect()}
    for path, _ in files:
        if not path.endswith(".md"):
            continue
        s = path.split("/")
        if path not in docs:
            assert (path, "unreadable") in rejects
        elif (s[-3], s[-2]) not in by_key:
            assert (path, "unregistered") in rejects
    loaded_papers = {r.paper_id for r in result.added.select("paper_id").distinct().collect()}
    assert not loaded_papers & {r[0] for r in result.rejects.select("paper_id").collect() if r[0] is not None}


def test_a_load_reads_file_contents_once_and_creates_absent_tables(spark, tmp_path):
    root = tables("sf0.01")
    os.symlink(os.path.join(root, "exam_files.parquet"), tmp_path / "exam_files.parquet")
    out = str(tmp_path / "out")
    questions = jobs.load_exam_bank(spark, str(tmp_path), out)
    assert read_table(spark, out, "exam_papers").count() == read_table(spark, out, "questions").count() == 0
    assert questions.count() > 0
    files = loading.markdown_documents(jobs.slim_files(spark, root))
    assert "exam_files.parquet" not in "".join(files.inputFiles())
