"""Integrity rules of the bank, as data-quality operators that return offending rows.

Surrogate ids are dense and stable across appends: new rows are numbered
from the largest existing id in a given order, without a single-partition
window. Column rules return an ascending array of rule names per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examforge.sources.sinks import materialize


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest id of a table, 0 when empty (a scalar, the only value taken to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_ids(df: DataFrame, order: list[str], first_id: int, id_col: str = "id",
                     partitions: int | None = None) -> DataFrame:
    """Number rows ``first_id, first_id + 1, ...`` in ``order`` (which must be unique).

    Rows are range-partitioned by ``order`` and written once with their range
    number, so range membership is fixed; a per-range count (one row per range)
    gives each range its offset, and ``row_number`` numbers rows inside it. No
    step gathers all rows into one task.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()),
                         "dense-ids")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order)
    # offsets has one row per partition: a proven bound, so it is broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.lit(first_id) + F.col("_offset") + F.row_number().over(within)).cast("long"))
    return numbered.drop("_part", "_offset")


def rule_names(rules: dict[str, Column]) -> Column:
    """Ascending names of the rules whose condition is true (empty array if none)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(rules.items())]))


def question_rules(df: DataFrame) -> Column:
    """Column rules of a candidate question row before it is written."""
    return rule_names({
        "answer_length": F.coalesce(F.length("correct_answer") > 1, F.lit(False)),
        "content_bytes": F.coalesce(F.octet_length("question_content") > 65535, F.lit(False)),
        "content_empty": F.coalesce(F.col("question_content") == "", F.lit(False)),
        "number_null": F.col("question_number").isNull(),
    })


def orphan_rows(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent row."""
    return (child.filter(F.col(fk).isNotNull())
            .join(parent.select(F.col(pk).alias(fk)), fk, "left_anti"))


def delete_cascade(papers: DataFrame, questions: DataFrame, doomed_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove papers by id and, with them, their questions (``doomed_ids`` has ``paper_id``)."""
    ids = doomed_ids.select("paper_id").distinct()
    new_papers = papers.join(ids.withColumnRenamed("paper_id", "id"), "id", "left_anti")
    new_questions = questions.join(ids, "paper_id", "left_anti")
    return new_papers.select(*papers.columns), new_questions.select(*questions.columns)


# Declared defaults of omitted columns: year, declared question count and category.
PAPER_DEFAULTS = {"academic_year": "2025", "total_questions": 50}
QUESTION_DEFAULTS = {"category": "Đại số"}


def apply_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add each omitted column with its default; an explicit NULL in a present column stays NULL."""
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def check_unique(new: DataFrame, existing: DataFrame | None, keys: list[str],
                 collation: str | None = None) -> DataFrame:
    """Rows of ``new`` whose key repeats within ``new`` or exists in ``existing``.

    Keys with a NULL part never collide. With ``collation`` (for example
    ``UNICODE_CI_AI``) string keys compare under it. Adds ``reason``:
    ``duplicate_in_batch`` or ``exists``.
    """
    def keyed(df: DataFrame) -> DataFrame:
        cols = {f"_k{i}": (F.collate(F.col(k), collation) if collation else F.col(k)) for i, k in enumerate(keys)}
        return df.withColumns(cols)

    knames = [f"_k{i}" for i in range(len(keys))]
    not_null = F.lit(True)
    for k in knames:
        not_null = not_null & F.col(k).isNotNull()
    batch = keyed(new).filter(not_null)
    counts = batch.groupBy(*knames).agg(F.count(F.lit(1)).alias("_n"))
    out = batch.join(counts, knames)
    if existing is not None:
        present = keyed(existing).filter(not_null).select(*knames).distinct().withColumn("_exists", F.lit(True))
        out = out.join(present, knames, "left")
    else:
        out = out.withColumn("_exists", F.lit(None).cast("boolean"))
    reason = (F.when(F.col("_exists"), F.lit("exists"))
              .when(F.col("_n") > 1, F.lit("duplicate_in_batch")))
    return out.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop(*knames, "_n", "_exists")


def paper_rules(df: DataFrame) -> Column:
    """Column rules of a paper row: code present and at most 50 characters, year at most 20."""
    return rule_names({
        "code_length": F.coalesce(F.length("code") > 50, F.lit(False)),
        "code_null": F.col("code").isNull(),
        "year_length": F.coalesce(F.length("academic_year") > 20, F.lit(False)),
    })


def paper_column_violations(papers: DataFrame) -> DataFrame:
    """Paper rows breaking a column rule or sharing a (code, year) ignoring case and accents."""
    rules = papers.select("id", "code", "academic_year", paper_rules(papers).alias("violations"))
    dup = (check_unique(papers, None, ["code", "academic_year"], "UNICODE_CI_AI")
           .select("id", F.lit(True).alias("_dup")))
    out = rules.join(dup, "id", "left").withColumn(
        "violations", F.array_sort(F.array_union(
            "violations", F.when(F.col("_dup"), F.array(F.lit("key_duplicate"))).otherwise(F.array().cast("array<string>")))))
    return out.filter(F.size("violations") > 0).select("id", "code", "academic_year", "violations")
