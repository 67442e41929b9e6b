"""Extraction of headers and question blocks against the plain single-machine rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from examforge.operators import extract
from examforge.plans import documents
from examforge.sources.documents import markdown_documents
from examforge.sources.tables import read_table
from tests import plain_extract as plain
from tests.conftest import tables

# Made-up exam snippets covering marker, option and figure edge cases.
EDGE_TEXTS = [
    "Tiêu đề\nCâu 1: Tính 1+1\nA. 1\nB. 2\nC. 3\nD. 4\n",
    "Câu 2. Chọn A. x B. y",
    "Câu 3. Tự luận",
    "CÂU 4. Hỏi\nA. x",
    "Câu 5. Xem câu 4 rồi chọn\nA. x",
    "Câu 6. Hỏi\nA. tam giác ABC.\nB. y",
    "Câu 7. Hỏi\nA. x\nB. y\nA. z",
    "Câu 8. Hỏi\nA. x\n![](8.png)\n",
    "Câu 9. Hỏi\nA. x\n\n![](9.png)",
    "Câu 10. Hỏi\nA. x\ny\nC. z\nB.\n\n",
    "Câu 11. Hỏi\n\\includegraphics{f}\nA. x\\\\\nB. y",
    "Câu 12. 𝑥𝑦\n\n![h](a.png)\nA. x",
    "Câu 13: Hỏi\nA. 16 .\nB.14.",
    "Không có gì",
    "",
    "Câu 99999999999. Số quá lớn\nA. x",
    "Câu 1.\tA. a\tB. b\tC. c\tD. d\nCâu 1. lặp\nA. y",
]

EXPECTED_EDGE = {
    0: [(0, 1, "Tính 1+1", {"A": "1", "B": "2", "C": "3", "D": "4"}, None)],
    3: [(0, 4, "CÂU 4. Hỏi", {"A": "x"}, None)],
    4: [(0, 5, "Xem", None, None), (1, 4, "câu 4 rồi chọn", {"A": "x"}, None)],
    5: [(0, 6, "Hỏi", {"A": "tam giác AB", "C": "", "B": "y"}, None)],
    7: [(0, 8, "Hỏi", {"A": "x\n![](8.png)"}, ["8.png"])],
    8: [(0, 9, "Hỏi", {"A": "x"}, ["9.png"])],
    12: [(0, 13, "Hỏi", {"A": "16 .", "B": "14."}, None)],
    13: [],
}


def _spark_blocks(spark, texts):
    docs = spark.createDataFrame([(f"/t/{i}.md", t) for i, t in enumerate(texts)], "path string, text string")
    rows = extract.question_blocks(docs).collect()
    out = {}
    for r in rows:
        out.setdefault(r.path, []).append(
            (r.block_index, r.question_number, r.question_content,
             dict(r.options) if r.options is not None else None,
             list(r.image_urls) if r.image_urls is not None else None))
    return {k: sorted(v, key=lambda x: x[0]) for k, v in out.items()}


def test_edge_cases_match_plain_rules(spark):
    got = _spark_blocks(spark, EDGE_TEXTS)
    for i, text in enumerate(EDGE_TEXTS):
        want = plain.blocks(text)
        assert got.get(f"/t/{i}.md", []) == want, text
        if i in EXPECTED_EDGE:
            assert want == EXPECTED_EDGE[i]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_documents_match_plain_rules(spark, folder):
    root = tables(folder)
    files = read_table(spark, root, "exam_files")
    docs = markdown_documents(files).filter("readable").select("path", "text").collect()
    got = {}
    for r in documents.extract_questions(spark, root).collect():
        got.setdefault(r.path, []).append(
            (r.block_index, r.question_number, r.question_content,
             dict(r.options) if r.options is not None else None,
             list(r.image_urls) if r.image_urls is not None else None))
    assert docs
    for d in docs:
        assert sorted(got.get(d.path, [])) == plain.blocks(d.text), d.path


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_headers_match_plain_rules(spark, folder):
    root = tables(folder)
    files = read_table(spark, root, "exam_files").filter(F.col("path").endswith(".md")).collect()
    want = {}
    for f in files:
        try:
            text = plain.normalize(bytes(f.content).decode("utf-8"))
        except UnicodeDecodeError:
            continue
        code, year = plain.header(text)
        want[f.path] = (code, year, 50)
    got = {r.path: (r.code, r.academic_year, r.total_questions)
           for r in documents.extract_paper_headers(spark, root).collect()}
    assert got == want


HEADER_CASES = [
    ("NĂM 2021\nMã đề thi: 205", "205", "2021"),
    ("MÂ ĐỀ: 317", "317", "2025"),
    ("năm 2021 MÃ ĐỀ-1234", "123", "2025"),
    ("NĂM 2022 MÃ ĐỀ THI 007", "007", "2022"),
    ("NĂM 2021 MA DE 101", "Unknown", "2021"),
]


def test_header_cases(spark):
    docs = spark.createDataFrame([(str(i), t) for i, (t, _, _) in enumerate(HEADER_CASES)], "path string, text string")
    got = {r.path: (r.code, r.academic_year) for r in extract.paper_headers(docs).collect()}
    assert got == {str(i): (c, y) for i, (_, c, y) in enumerate(HEADER_CASES)}
