"""Text helpers for documents: decoding, newlines, header fields and path keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from examforge.formats import DEFAULT_FORMAT, STRIP_PATTERN, ExamFormat


def is_valid_utf8(content: Column) -> Column:
    """True when the bytes decode as UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def normalize_newlines(text: Column) -> Column:
    """CRLF and lone CR become LF, as a text-mode read does."""
    return F.regexp_replace(text, F.lit("\r\n?"), F.lit("\n"))


def strip(text: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only strips spaces)."""
    return F.regexp_replace(text, F.lit(STRIP_PATTERN), F.lit(""))


def first_group(text: Column, pattern: str, default: str | None = None) -> Column:
    """Group 1 of the first match, or ``default`` when there is none."""
    matched = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))
    return F.coalesce(matched, F.lit(default)) if default is not None else matched


def header_year(text: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Year named by the document header, else the default year."""
    return first_group(text, fmt.year_pattern, fmt.default_year)


def header_code(text: Column, fmt: ExamFormat = DEFAULT_FORMAT) -> Column:
    """Paper code named by the document header, else ``Unknown``."""
    return first_group(text, fmt.code_pattern, fmt.unknown_code)


def path_segment(path: Column, from_end: int) -> Column:
    """The n-th '/'-separated segment counted from the end (1 = file name)."""
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def parent_folder(path: Column) -> Column:
    """The path up to its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)
