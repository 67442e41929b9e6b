"""Documents to records: paper headers and question blocks.

Both are narrow transformations of the document rows (a ``posexplode`` and
projections): no shuffle and no Python. A document is one row, so a huge
document is one task's work; parallelism comes from the number of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, ExamFormat
from examforge.functions import questions as q
from examforge.functions.text import header_code, header_year


def paper_headers(docs: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT) -> DataFrame:
    """One record per readable document: (path, code, academic_year, total_questions).

    Year and code come from the document's own text; the total is the declared
    constant, not a count. Documents without a code keep ``Unknown`` here.
    """
    return docs.select(
        "path",
        header_code(F.col("text"), fmt).alias("code"),
        header_year(F.col("text"), fmt).alias("academic_year"),
        F.lit(fmt.default_total_questions).cast("int").alias("total_questions"),
    )


def question_blocks(docs: DataFrame, fmt: ExamFormat = DEFAULT_FORMAT,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per question block of each document.

    ``docs`` needs ``path`` and ``text``; columns named in ``keep`` are carried
    along. Output: path, block_index (from 0), question_number, question_content,
    options (map), image_urls (array), plus ``keep``.
    """
    pieces = q.split_blocks(F.col("text"), fmt)
    with_pieces = docs.select("path", *keep, pieces.alias("pieces"))
    preamble = (~q.is_block(F.element_at(F.col("pieces"), 1), fmt)).cast("int")
    exploded = with_pieces.select(
        "path", *keep, preamble.alias("_skip"),
        F.posexplode("pieces").alias("_pos", "block"))
    blocks = (exploded.filter(q.is_block(F.col("block"), fmt))
              .withColumn("block_index", (F.col("_pos") - F.col("_skip")).cast("int"))
              .withColumn("_head", q.stem_head(F.col("block"), fmt)))
    return blocks.select(
        "path", *keep, "block_index",
        q.question_number(F.col("block"), fmt).alias("question_number"),
        q.clean_stem(F.col("_head"), fmt).alias("question_content"),
        q.parse_options(q.stem_tail(F.col("block"), F.col("_head")), fmt).alias("options"),
        q.image_refs(F.col("block"), fmt).alias("image_urls"),
    )
