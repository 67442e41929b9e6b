"""The bank's change set and its printed papers: laws, plain versions and a round trip through the load."""

from __future__ import annotations

import json
import os

import pytest

from examforge.operators.changes import apply_changes, table_changes
from examforge.plans import bank, loading, solver
from examforge.schemas import EXAM_PAPERS, QUESTIONS
from examforge.sources.sinks import committed_table
from examforge.sources.tables import read_table
from tests import plain_bank as plain
from tests import plain_extract
from tests.conftest import tables
from tests.test_bank_updates import folder_after, with_values

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_set(spark, folder, tmp_path):
    """Applied once or twice, the changes give what the three jobs give one after the other."""
    root, out = tables(folder), str(tmp_path / "changes")
    changes = bank.bank_change_set(spark, root, out)
    solver.answer_provenance(spark, root, str(tmp_path / "a"))
    second = folder_after(spark, root, str(tmp_path / "a"), ["questions"])
    loading.load_exam_bank(spark, second, str(tmp_path / "b"))
    third = folder_after(spark, second, str(tmp_path / "b"), ["questions", "exam_papers"])
    loading.retire_missing_papers(spark, third, str(tmp_path / "c"))
    for name, own in (("questions", changes), ("exam_papers", committed_table(spark, out, "paper_changes"))):
        old, want = read_table(spark, root, name), with_values(spark.read.parquet(str(tmp_path / "c" / name)).collect())
        once = apply_changes(old, own)
        assert with_values(once.collect()) == want == with_values(apply_changes(once, own).collect())
    old = {row[0]: row for row in with_values(read_table(spark, root, "questions").collect())}
    new = {row[0]: row for row in with_values(spark.read.parquet(str(tmp_path / "c" / "questions")).collect())}
    names = sorted(QUESTIONS.fieldNames())
    want = {id_: ("insert" if id_ not in old else "delete" if id_ not in new else "update",
                  [name for name, a, b in zip(names, old[id_][1:], new[id_][1:]) if a != b] if id_ in old and id_ in new else None)
            for id_ in old.keys() | new.keys() if old.get(id_) != new.get(id_)}
    assert {row.id: (row.change, row.changed_columns) for row in changes.collect()} == want


def test_changes_of_json_text(spark):
    """Made-up rows whose JSON differs in spelling only, in value, or isn't JSON."""
    schema = "id long, options string, image_urls string"
    old = spark.createDataFrame([(1, '{"A":"x","B":"y"}', '["a"]'), (2, "{}", None), (3, "bad", "[1"), (4, None, None)], schema)
    new = spark.createDataFrame([(1, '{"B": "y", "A": "x"}', '[ "a" ]'), (2, None, "[]"), (3, "bad ", "[1"), (5, None, None)], schema)
    assert {row.id: (row.change, row.changed_columns) for row in table_changes(old, new).collect()} == {
        2: ("update", ["image_urls", "options"]), 3: ("update", ["options"]), 4: ("delete", None), 5: ("insert", None)}


def printed(questions, papers) -> dict:
    """Plain version: the text of each paper, and the printed questions that reading it would not give back."""
    found, taken = {}, set()
    for paper in sorted(papers, key=lambda paper: paper.id):
        own = sorted((q for q in questions if q.paper_id == paper.id and q.question_number is not None),
                     key=lambda q: (q.question_number, q.id))
        if not own or paper.academic_year is None or (paper.academic_year, paper.code) in taken:
            continue
        taken.add((paper.academic_year, paper.code))
        text = f"NĂM {paper.academic_year}\nMÃ ĐỀ {paper.code}\n"
        for q in own:
            options, images = plain.parsed(q.options) or {}, plain.parsed(q.image_urls) or []
            text += f"\nCâu {q.question_number}. {q.question_content}\n"
            text += "".join(f"{label}. {options[label]}\n" for label in sorted(options))
            text += "".join(f"\n![]({name})\n" for name in images
                            if not any(f"]({name})" in part for part in (q.question_content, *options.values())))
        blocks = [block[1:] for block in plain_extract.blocks(plain_extract.normalize(text))]
        changed = sorted(q.id for q in own if (q.question_number, q.question_content.strip(), plain.parsed(q.options),
                                               plain.parsed(q.image_urls)) not in [tuple(block) for block in blocks])
        found[paper.id] = (f"{paper.academic_year}/{paper.code}/{paper.code}.md", text, len(own), changed)
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_printed_papers(spark, folder, tmp_path):
    root, out = tables(folder), str(tmp_path / "printed")
    papers = bank.render_exam_papers(spark, root, out).collect()
    questions = read_table(spark, root, "questions").collect()
    want = printed(questions, read_table(spark, root, "exam_papers").collect())
    assert {row.paper_id: (row.path, row.content, row.n_questions, row.changed_ids) for row in papers} == want
    left = spark.read.parquet(f"{out}/left_out")
    assert left.where("id is not null").count() == len(questions) - sum(row.n_questions for row in papers)
    assert left.where("id is null").count() == read_table(spark, root, "exam_papers").count() - len(papers)


def test_printed_papers_load_again(spark, tmp_path):
    """Made-up questions printed and loaded into an empty bank come back with their keys."""
    questions = [(i, 7, i, f"Câu hỏi {i}?", json.dumps({"A": "1", "B": "2", "C": "3", "D": str(i)}), "ABCD"[i % 4], None, None, None, None,
                  "Đại số", '["1.png"]' if i == 2 else None) for i in (1, 2, 3)] + [
                 (9, None, 1, "x", None, None, None, None, None, None, "Đại số", None)]
    spark.createDataFrame(questions, QUESTIONS).write.parquet(str(tmp_path / "bank" / "questions.parquet"))
    spark.createDataFrame([(7, "012", "2019", 50), (8, "012", None, 50)], EXAM_PAPERS).write.parquet(
        str(tmp_path / "bank" / "exam_papers.parquet"))
    papers = bank.render_exam_papers(spark, str(tmp_path / "bank"), str(tmp_path / "out")).collect()
    os.mkdir(tmp_path / "empty")
    again = loading.load_tree(spark, str(tmp_path / "out" / "tree"), str(tmp_path / "empty"), str(tmp_path / "loaded"))
    assert [row.changed_ids for row in papers] == [[]]
    assert [(row.question_content, plain.parsed(row.options), row.correct_answer, row.image_urls)
            for row in again.orderBy("question_number").collect()] == [(q[3], plain.parsed(q[4]), q[5], q[11]) for q in questions[:3]]
    left = spark.read.parquet(str(tmp_path / "out" / "left_out"))
    assert {tuple(row) for row in left.collect()} == {(8, None, "no_year"), (None, 9, "no_printed_paper")}
