"""Create the bank's tables if they are absent."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from examforge.schemas import TABLES
from examforge.sources.tables import read_table, table_path


def create_tables(spark: SparkSession, root: str, names: tuple[str, ...] = ("exam_papers", "questions")) -> list[str]:
    """Write an empty table with its schema for each absent name; return the names created."""
    created = []
    for name in names:
        try:
            read_table(spark, root, name)
        except AnalysisException:
            spark.createDataFrame([], TABLES[name]).write.mode("errorifexists").parquet(table_path(root, name))
            created.append(name)
    return created


def read_or_create(spark: SparkSession, root: str, out: str, name: str) -> DataFrame:
    """The table of ``root``; if it has none, the empty one that is created under ``out``."""
    try:
        return read_table(spark, root, name)
    except AnalysisException:
        create_tables(spark, out, (name,))
        return read_table(spark, out, name)
