"""Values that the corpus jobs derive from their operators' results, on small made-up tables."""

from __future__ import annotations

import hashlib

from examforge.llm import jobs


def test_archived_pages(spark, tmp_path):
    """Null and empty pages have payloads of length 0; of long repeated ones, the smallest id is the response."""
    long, short = "é" * 60, "x" * 99
    pages = {1: None, 2: "", 3: short, 4: short, 7: long, 5: long, 6: long + "\r\n\r\nWARC/1.1\r\n"}
    table = spark.createDataFrame([(key, f"http://a.b/{key} c", html) for key, html in pages.items()], "page_id long, url string, html string")
    table.write.parquet(str(tmp_path / "pages.parquet"))
    contents = {key: (html or "").encode() for key, html in pages.items()}
    want = {(key, len(data), hashlib.sha256(data).hexdigest(), "revisit" if key == 7 else "response", 5 if key == 7 else None)
            for key, data in contents.items()}
    assert set(map(tuple, jobs.archived_pages(spark, str(tmp_path)).collect())) == want


def test_token_counts_and_round_trips(spark, tmp_path):
    texts = {1: None, 2: "", 3: "a " * 2048, 4: "a " * 2049}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    counts = {row.doc_id: (row.n_bytes, row.n_tokens, row.over_limit) for row in jobs.token_counts(spark, str(tmp_path)).collect()}
    assert counts == {1: (0, 0, False), 2: (0, 0, False), 3: (4096, 2048, False), 4: (4098, 2049, True)}
    for row in jobs.round_trips(spark, str(tmp_path)).collect():
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
        assert texts[row.doc_id] or (row.n_tokens, row.ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
