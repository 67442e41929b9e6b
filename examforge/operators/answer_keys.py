"""Answer-key files: per-file headers, line parsing, rejects and de-duplication.

Each key file is read whole (one row per file), split into lines with
``posexplode`` and resolved against its own header, so files with reordered
or differently-cased headers load correctly in one multi-file scan. Bad lines
and bad files come back as reject rows; they never stop the other rows.
The last row per key wins, ``.csv`` before ``.cdv``, then by path and line:
an aggregation with map-side partial ``max_by``, so a hot key is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examforge.functions.text import is_valid_utf8, path_segment, strip

REQUIRED_COLUMNS = ("ma_de", "cau_hoi", "dap_an")   # paper code, question number, answer
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A field behind its comma; commas within double quotes belong to it, and an open quote runs to the end of the line.
# Possessive quantifiers keep long lines from backtracking or deep recursion.
FIELD = r',([^",]*+(?:"[^"]*+"[^",]*+)*+(?:"[^"]*+)?+)'


def csv_fields(line):
    """CSV fields of a line: commas inside double quotes do not split; quotes are removed, "" unescaped."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1),
                       lambda f: F.regexp_replace(F.regexp_replace(f, r'(?s)^\s*"(.*)"\s*$', "$1"), '""', '"'))


def key_file_headers(key_files: DataFrame) -> DataFrame:
    """One row per readable key file with its non-empty lines and header positions.

    Output: path, ext_rank (0 for .csv, 1 for .cdv), lines, n_header and the
    1-based position of each required column in the normalised header (0 when
    absent).
    """
    readable = key_files.filter(is_valid_utf8(F.col("content")))
    # Non-empty lines without CR or a byte-order mark; removing '' skips empty lines without a lambda.
    lines = F.array_remove(F.split(F.regexp_replace(F.col("content").cast("string"), "^\ufeff|\r", ""), "\n"), "")
    with_lines = readable.select(
        "path",
        F.when(F.col("path").endswith(".cdv"), 1).otherwise(0).alias("ext_rank"),
        lines.alias("lines"))
    # Header names: CSV fields, lower-cased and trimmed.
    header = F.try_element_at("lines", F.lit(1))
    names = F.coalesce(F.transform(csv_fields(header), lambda n: F.lower(strip(n))),
                       F.array().cast("array<string>"))
    with_names = with_lines.withColumn("names", names)
    return with_names.select(
        "path", "ext_rank", "lines", F.size("names").alias("n_header"),
        *[F.array_position("names", F.lit(c)).cast("int").alias(f"pos_{c}") for c in REQUIRED_COLUMNS])


def _missing_column():
    return (F.col("pos_ma_de") == 0) | (F.col("pos_cau_hoi") == 0) | (F.col("pos_dap_an") == 0)


def key_file_lines(key_files: DataFrame) -> DataFrame:
    """Data lines of key files that have every required column, with their fields."""
    files = key_file_headers(key_files).filter(~_missing_column())
    exploded = files.select(
        "path", "ext_rank", "n_header", "pos_ma_de", "pos_cau_hoi", "pos_dap_an",
        F.posexplode("lines").alias("_pos", "line"))
    return (exploded.filter(F.col("_pos") > 0)
            .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
            .withColumn("fields", csv_fields(F.col("line")))
            .withColumn("n_fields", F.size("fields"))
            .drop("_pos"))


def _field(position: str):
    return F.try_element_at(F.col("fields"), F.col(position))


def _line_reason():
    number = strip(_field("pos_cau_hoi"))
    bad_number = ~F.coalesce(number.rlike(INTEGER_PATTERN) & number.try_cast("int").isNotNull(),
                             F.lit(False))
    return (F.when(F.col("n_fields") < F.col("n_header"), F.lit("short_line"))
            .when(bad_number, F.lit("bad_number")))


def answer_key_rows(key_files: DataFrame) -> DataFrame:
    """Loadable key rows before de-duplication.

    Output: academic_year (parent folder), code (text, zeros kept),
    question_number, correct_answer (trimmed, empty as NULL), ext_rank, path, line_no.
    """
    lines = key_file_lines(key_files).filter(_line_reason().isNull())
    return lines.select(
        path_segment(F.col("path"), 2).alias("academic_year"),
        strip(_field("pos_ma_de")).alias("code"),
        strip(_field("pos_cau_hoi")).try_cast("int").alias("question_number"),
        F.nullif(strip(_field("pos_dap_an")), F.lit("")).alias("correct_answer"),
        "ext_rank", "path", "line_no",
    )


def _file_reject(df: DataFrame, reason: str) -> DataFrame:
    return df.select("path", F.lit(None).cast("int").alias("line_no"),
                     F.lit(reason).alias("reason"), F.lit(None).cast("string").alias("line"))


def answer_key_rejects(key_files: DataFrame) -> DataFrame:
    """Rejected lines (short_line, bad_number) and files (not_utf8, missing_column)."""
    not_utf8 = _file_reject(key_files.filter(~is_valid_utf8(F.col("content"))), "not_utf8")
    missing = _file_reject(key_file_headers(key_files).filter(_missing_column()), "missing_column")
    bad_lines = (key_file_lines(key_files).withColumn("reason", _line_reason())
                 .filter(F.col("reason").isNotNull())
                 .select("path", "line_no", "reason", "line"))
    return not_utf8.unionByName(missing).unionByName(bad_lines)


KEY = ["academic_year", "code", "question_number"]


def _order():
    return F.struct("ext_rank", "path", "line_no")


def dedupe_answer_keys(rows: DataFrame) -> DataFrame:
    """One answer per (academic_year, code, question_number): the last row wins."""
    return rows.groupBy(*KEY).agg(F.max_by("correct_answer", _order()).alias("correct_answer"))


def answer_key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys given more than once with differing answers, and the answer kept."""
    agg = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("correct_answer")).alias("answers"),
        F.max(F.col("correct_answer").isNull().cast("int")).alias("_has_null"),
        F.max_by("correct_answer", _order()).alias("kept"))
    return (agg.filter((F.col("n_rows") >= 2) & (F.size("answers") + F.col("_has_null") > 1))
            .select(*KEY, "n_rows", "answers", "kept"))
