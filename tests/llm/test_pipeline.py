"""Stages of the corpus pipeline on small made-up rows: no id, repeated rows, one id with two texts, very short items."""

from __future__ import annotations

import os

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int"
PASSAGE = "the quick brown fox jumps over the lazy dog and then sleeps"


def _documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(key, text, "s", "en", len(text or "")) for key, text in rows], SCHEMA)


def _left(rows) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_contaminated_documents_go(spark, tmp_path):
    items = [("a", PASSAGE, "en"), ("b", "river", "en"), (None, None, "en")]
    spark.createDataFrame(items, "item_id string, text string, lang string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(1, "a river runs"), (2, None), (3, ""), (None, "no id"), (4, "one id, two texts")]
    docs = _documents(spark, [*clean, (None, f"x {PASSAGE} y"), (4, PASSAGE.upper()), (5, f"({PASSAGE})"), (5, f"({PASSAGE})")])
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert _left(left) == sorted(clean, key=str) and left.columns == docs.columns


def test_one_of_each_group_stays(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (3, "something else that nobody has written before"), (None, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, _documents(spark, rows), "")
    assert _left(left) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_credentials_are_replaced(spark):
    """The credential is made up for this test."""
    docs = _documents(spark, [(1, "password=abcdef99 and more"), (None, None), (2, "clean")])
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert left[1] == ("[assign] and more", 17) and left[2] == ("clean", 5) and left[None][0] in (None, "")


def test_segments_decode(spark):
    docs = _documents(spark, [(1, PASSAGE), (2, None), (None, "no id")])
    rows = corpus_pipeline.segment(spark, docs, os.devnull).collect()
    assert {r.doc_id for r in rows} == {1, 2, None} and all(r.exact for r in rows)
