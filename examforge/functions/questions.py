"""Column functions that cut a document into questions and parse each block."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, STRIP_PATTERN, ExamFormat
from examforge.functions.text import strip


def split_blocks(text: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Pieces of the text cut before every question marker (the first may be a preamble)."""
    return F.split(text, fmt.block_boundary)


def is_block(piece: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """True for a piece that starts with a question marker."""
    return piece.rlike(fmt.block_number)


def question_number(block: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """The marker's number as int; NULL when it does not fit an int."""
    return F.regexp_extract(block, fmt.block_number, 1).try_cast("int")


def stem_head(block: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """The block before its first option label ``A.`` preceded by white space."""
    return F.regexp_extract(block, fmt.stem_head, 1)


def stem_tail(block: Column, head: Column) -> Column:
    """The block after ``head`` (character offsets on both sides)."""
    return block.substr(F.length(head) + 1, F.greatest(F.length(block), F.lit(1)))


def clean_stem(head: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """The stem without its leading marker, trimmed of white space."""
    return strip(F.regexp_replace(head, fmt.stem_marker, ""))


def parse_options(tail: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Option label -> trimmed text; a repeated label keeps its last value; NULL if none."""
    labels = F.regexp_extract_all(tail, F.lit(fmt.option_pattern), 1)
    values = F.transform(F.regexp_extract_all(tail, F.lit(fmt.option_pattern), 2),
                         lambda v: F.regexp_replace(v, STRIP_PATTERN, ""))
    keys = F.array_distinct(labels)
    reversed_labels = F.reverse(labels)
    last_values = F.transform(
        keys, lambda k: F.element_at(values, (F.size(labels) - F.array_position(reversed_labels, k) + 1).cast("int")))
    return F.when(F.size(keys) > 0, F.map_from_arrays(keys, last_values))


def image_refs(block: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Markdown image targets in order, repeats kept; NULL if none."""
    refs = F.regexp_extract_all(block, F.lit(fmt.image_pattern), 1)
    return F.when(F.size(refs) > 0, refs)
