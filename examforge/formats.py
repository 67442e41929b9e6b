"""The exam format: markers, labels, defaults and patterns of the documents.

Patterns are Java regular expressions, evaluated inside the JVM by Spark's
regexp functions. Flag ``U`` makes ``\\s``, ``\\d``, ``\\w`` and case folding
Unicode-aware; flag ``d`` makes LF the only line terminator. Everything lives in
one frozen dataclass so another numbered-document format can be plugged in.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ExamFormat:
    # Vietnamese vocabulary of the exam papers and reports.
    default_year: str = "2025"          # year when the header names none
    unknown_code: str = "Unknown"       # code when the header names none
    default_total_questions: int = 50   # declared questions per paper
    algebra: str = "Đại số"             # category "algebra", the default
    geometry: str = "Hình học"          # category "geometry"
    unclassified: str = "Chưa phân loại"  # report label for a missing label
    right_label: str = "Đúng"           # report label "right"
    wrong_label: str = "Sai"            # report label "wrong"
    # Difficulty levels in display order: easy, medium, hard, very hard.
    difficulty_levels: tuple[str, ...] = ("Dễ", "Trung bình", "Khó", "Rất khó")
    option_labels: tuple[str, ...] = ("A", "B", "C", "D")

    # Header: year after upper-case "NĂM"; code after "MÃ ĐỀ [THI]" in any case,
    # tolerating the OCR misspelling "MÂ".
    year_pattern: str = r"(?U)NĂM\s+(\d{4})"
    code_pattern: str = r"(?iU)M[ÃÂ]\s+ĐỀ(?:\s+THI)?[:\s-]*(\d{3})"
    # A question starts at "Câu <n>" followed by white space, ':' or '.', any case.
    block_boundary: str = r"(?iU)(?=Câu\s+\d+[\s:.])"
    block_number: str = r"(?iU)^Câu\s+(\d+)[\s:.]"
    # The stem ends at the first "A." preceded by white space.
    stem_head: str = r"(?sU)^(.*?)(?:\n\s*A\.|(?<=\s)A\.|\z)"
    # The leading marker removed from a stem (case-sensitive on purpose).
    stem_marker: str = r"(?U)^Câu\s+\d+[\s:.]+"
    # An option value runs from its label to the next label, a blank line or the end.
    option_pattern: str = r"(?sdU)([A-D])\.\s*(.*?)(?=[A-D]\.|$|\n\n)"
    # Markdown image targets.
    image_pattern: str = r"(?d)!\[.*?\]\((.*?)\)"

    def levels_sql(self) -> str:
        return ", ".join("'" + v.replace("'", "''") + "'" for v in self.difficulty_levels)


# Unicode-aware trim of leading and trailing white space.
STRIP_PATTERN = r"(?U)^\s+|\s+\z"

DEFAULT_FORMAT = ExamFormat()


@dataclass(frozen=True)
class ReplyFormat:
    """Rules for locating and repairing the JSON object in a model reply."""

    # First fenced block, with an optional "json" tag.
    fence_pattern: str = r"(?sU)`{3}(?:json)?\s*(.*?)\s*`{3}"
    # An object that starts with the answer key, single or double quoted.
    anchored_pattern: str = r"(?sU)(\{\s*[\"']correct_answer[\"'].*\})"
    # Any braces, first '{' to last '}'.
    braces_pattern: str = r"(?s)(\{.*\})"
    # A backslash that does not start a JSON escape; valid escape pairs are kept whole.
    backslash_pattern: str = r"\\([\\\"/bfnrtu])|(\\)"
    # Single-quoted keys and one-line single-quoted values.
    quoted_key_pattern: str = r"(?U)'(\w+)'\s*:"
    quoted_value_pattern: str = r"(?dU):\s*'(.*?)'"
    # Reply keys the solver asks for.
    fields: tuple[str, ...] = ("correct_answer", "answer_explanation", "difficulty_level", "category")


@dataclass(frozen=True)
class RetryPolicy:
    """When a failed model call is retried and how long to wait first."""

    # Substrings (case-sensitive) of errors worth retrying: quota and overload.
    retryable_markers: tuple[str, ...] = ("429", "RESOURCE_EXHAUSTED", "503", "UNAVAILABLE", "high demand")
    # Substrings of errors that mean the quota is used up.
    quota_markers: tuple[str, ...] = ("429", "RESOURCE_EXHAUSTED")
    # Substrings that mean the service is unavailable, which waits longer.
    unavailable_markers: tuple[str, ...] = ("503", "UNAVAILABLE")
    default_wait_s: float = 60.0
    unavailable_wait_s: float = 120.0     # times (attempt + 1)
    hint_pattern: str = r"retry in (\d+\.?\d*)s"
    hint_margin_s: float = 2.0
    max_attempts: int = 3


DEFAULT_REPLY_FORMAT = ReplyFormat()
DEFAULT_RETRY_POLICY = RetryPolicy()
