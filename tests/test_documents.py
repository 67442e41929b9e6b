"""Page slicing, slice coverage and upload admission."""

from __future__ import annotations

import os
import re
import tempfile

import pytest

from examforge.operators import documents as ops
from examforge.plans import checks, documents
from examforge.sources.files import write_files
from examforge.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", ["slice_source_documents", "slice_coverage"])
def test_matches_sql(spark, folder, name):
    root = tables(folder)
    assert_same_rows(getattr(documents, name)(spark, root), checks.statement(name), root)


def test_boundary_pages_and_written_documents(spark):
    pages = spark.createDataFrame([("s", i, f"p{i}") for i in range(1, 9)], "source_id string, page_no int, content string")
    manifest = spark.createDataFrame(
        [("a", "s", 1, 6), ("b", "s", 6, 11), ("c", "s", 5, 3), ("d", "s", 0, 2), ("b", "s", 6, 11)],
        "slice_id string, source_id string, start_page int, end_page int")
    got = sorted((r.slice_id, r.page_no, r.slice_page) for r in ops.slice_pages(pages, manifest).collect())
    assert got == [("a", p, p) for p in range(1, 7)] + [("b", p, p - 5) for p in range(6, 9)]
    rejected = sorted((r.slice_id, r.reason) for r in ops.rejected_slices(manifest).collect())
    assert rejected == [("c", "reversed_range"), ("d", "start_below_1")]
    cov = ops.slice_coverage(pages, manifest.dropDuplicates()).collect()[0]
    assert (cov.n_pages, cov.n_uncovered, cov.n_shared, cov.n_slices, cov.n_invalid, cov.n_overrun) == (8, 0, 1, 4, 2, 1)


def written_files(folder: str) -> dict[str, str]:
    """The visible files of a folder by name, without the folders of the tasks that wrote them."""
    found = {}
    for task in os.listdir(folder):
        assert task.startswith("task-")
        for place, _, names in os.walk(os.path.join(folder, task)):
            for name in names:
                path = os.path.join(place, name)
                with open(path, encoding="utf-8", newline="") as file:
                    assert found.setdefault(os.path.relpath(path, os.path.join(folder, task)), text := file.read()) is text
    return found


@pytest.mark.parametrize("job", [documents.slice_source_documents, documents.source_page_text])
def test_slice_jobs_write_one_file_per_slice(spark, job, tmp_path):
    root, out = tables("sf0.1"), str(tmp_path / "run")
    job(spark, root, out)
    texts = ops.slice_texts(read_table(spark, root, "source_pages"), read_table(spark, root, "slice_manifest")).collect()
    assert written_files(f"{out}/documents") == {f"{row.slice_id}.md": row.content for row in texts}
    rejected = {row.slice_id for row in spark.read.parquet(f"{out}/rejected_slices").collect()}
    assert rejected == {row.slice_id for row in ops.rejected_slices(read_table(spark, root, "slice_manifest")).collect()}


def test_a_failed_write_leaves_no_visible_file(spark, tmp_path):
    good = [(f"a/{i}.md", f"text {i}") for i in range(6)]
    write_files(spark.createDataFrame([*good, ("empty", None)], "name string, content string").repartition(3), str(tmp_path))
    want = {**dict(good), "empty": ""}
    assert written_files(str(tmp_path)) == want
    for name in ("../out.md", "/tmp/out.md", "a/../../out.md", ""):
        with pytest.raises(Exception, match="not a file name"):
            write_files(spark.createDataFrame([("b.md", "b"), (name, "x")], "name string, content string").repartition(2), str(tmp_path))
    visible = [name for name in os.listdir(tmp_path) if not name.startswith("_")]
    assert sum(len(names) for task in visible for _, _, names in os.walk(tmp_path / task)) == len(want)


def plain_admission(name: str, size: int):
    last = name.split("/")[-1]
    m = re.match(r"(?s)^.+(\.[^.]*)$", last)
    suffix = m.group(1).lower() if m else ""
    stem = last[: len(last) - len(suffix)]
    safe = re.sub(r"[^\w-]|_", lambda x: "_" if x.group(0) == "_" else "", stem)
    safe = "".join(ch for ch in safe if ch.isalnum() or ch in "-_") or "output"
    status = 400 if suffix != ".pdf" else (413 if size > 52428800 else 200)
    out = (safe + ".md", f"{safe}/{safe}.md") if status == 200 else (None, None)
    return suffix, status, safe, *out


CASES = [("a.PDF", 52428800), ("a.pdf", 52428801), ("a.txt", 52428801), (".pdf", 10),
         ("Đề thi (v2).pdf", 10), ("!!!.pdf", 10), ("a.b.pdf", 10), ("C:\\Users\\x\\de 1.pdf", 10),
         ("tai-lieu/on_tap-4.pdf", 10), ("noext", 10), ("..pdf", 10)]


def test_admission_cases(spark):
    df = spark.createDataFrame([(i, n, s) for i, (n, s) in enumerate(CASES)], "upload_id long, file_name string, size_bytes long")
    got = {r.upload_id: (r.suffix, r.status_code, r.safe_stem, r.output_file, r.location)
           for r in ops.upload_admission(df).collect()}
    for i, (name, size) in enumerate(CASES):
        assert got[i] == plain_admission(name, size), name
    assert got[4][2] == "Đềthiv2" and got[5][2] == "output" and got[6][2] == "ab"
    assert got[0][1] == 200 and got[1][1] == 413 and got[2][1] == 400 and got[3][1] == 400


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_admission_on_tables(spark, folder):
    root = tables(folder)
    rows = {r.upload_id: r for r in read_table(spark, root, "uploads").collect()}
    got = {r.upload_id: (r.suffix, r.status_code, r.safe_stem, r.output_file, r.location)
           for r in documents.upload_admission(spark, root).collect()}
    assert set(got) == set(rows)
    for uid, r in rows.items():
        assert got[uid] == plain_admission(r.file_name, r.size_bytes), r.file_name


def test_admission_never_reads_content(spark):
    plan = documents.upload_admission(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan


def test_convert_uploads_records_errors(spark):
    # Made-up uploads: one converts, one fails in the converter, one body was not retained.
    df = spark.createDataFrame(
        [(1, "a.pdf", 10, b"%PDF ok"), (2, "b.pdf", 10, b"%PDF bad"), (3, "c.pdf", 10, None), (4, "d.txt", 5, b"x")],
        "upload_id long, file_name string, size_bytes long, content binary")

    def make():
        def convert(data: bytes, name: str) -> str:
            if b"bad" in data:
                raise ValueError("cannot read page 1")
            return "# " + name
        return convert

    got = {r.upload_id: (r.markdown, r.error) for r in ops.convert_uploads(df, make).collect()}
    assert got == {1: ("# a.pdf", None), 2: (None, "cannot read page 1"), 3: (None, "content not retained")}

    def broken():
        raise RuntimeError("no model")

    got = {r.upload_id: r.error for r in ops.convert_uploads(df, broken).collect()}
    assert all(e.startswith("converter failed to load") for e in got.values()) and len(got) == 3


def test_convert_job_writes_documents_and_manifest(spark):
    root = tables("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="convert-"), "run")

    def make():
        # Made-up converter: a heading per file; bodies that are not PDF fail.
        def convert(data: bytes, name: str) -> str:
            if not data.startswith(b"%PDF"):
                raise ValueError("not a PDF")
            return f"# {name}"
        return convert

    manifest = {r.upload_id: r for r in documents.convert_uploads(spark, root, make, out).collect()}
    names = {r.upload_id: r.file_name for r in read_table(spark, root, "uploads").collect()}
    admitted = {r.upload_id: r for r in documents.upload_admission(spark, root).collect() if r.status_code == 200}
    assert set(manifest) == set(admitted)
    for uid, r in manifest.items():
        if r.status == "success":
            assert (r.file, r.location, r.message) == (admitted[uid].output_file, admitted[uid].location, None)
        else:
            assert r.file is None and r.message
    assert written_files(os.path.join(out, "documents")) == {
        f"{uid}/{r.location}": f"# {names[uid]}" for uid, r in manifest.items() if r.status == "success"}


def test_conversion_goes_on_where_it_stopped(spark, tmp_path):
    """A made-up converter that counts its calls, and breaks off the first run."""
    root, out, calls = tables("sf0.01"), str(tmp_path / "run"), tmp_path / "calls"
    calls.write_text("")

    def make():
        def convert(data: bytes, name: str) -> str:
            with open(calls, "a", encoding="utf-8") as file:
                file.write("x")
            return name
        return convert

    def stop():
        os._exit(1)

    whole = {row.upload_id for row in documents.convert_uploads(spark, root, make, str(tmp_path / "whole")).collect()}
    n_calls = len(calls.read_text())
    uploads = read_table(spark, root, "uploads")
    finished = ops.convert_uploads(uploads.where("upload_id % 2 = 0"), make)
    finished.write.parquet(f"{out}/conversions")
    with pytest.raises(Exception):
        documents.convert_uploads(spark, root, stop, out).collect()
    assert {row.upload_id for row in documents.convert_uploads(spark, root, make, out).collect()} == whole
    assert len(calls.read_text()) == 2 * n_calls
    documents.convert_uploads(spark, root, make, out).collect()
    assert len(calls.read_text()) == 2 * n_calls


def test_slice_texts_join_pages_in_order(spark):
    pages = spark.createDataFrame([("s", 1, "a"), ("s", 2, None), ("s", 3, ""), ("s", 4, "b\n"), ("t", 1, None)],
                                  "source_id string, page_no int, content string")
    manifest = spark.createDataFrame([("x", "s", 1, 9), ("y", "t", 1, 1), ("z", "s", 3, 1), ("w", "s", 0, 2), ("v", "s", 8, 9)],
                                     "slice_id string, source_id string, start_page int, end_page int")
    got = {r.slice_id: (r.content, r.n_pages, r.n_text_pages) for r in ops.slice_texts(pages, manifest).collect()}
    assert got == {"x": ("a\nb\n", 4, 2), "y": ("", 1, 0)}
