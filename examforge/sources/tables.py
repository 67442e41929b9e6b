"""Read the bank's Parquet tables with their explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from examforge.schemas import PUBLISHED_BANK, TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table if it exists, else an empty table with its schema (a table created if absent)."""
    try:
        return read_table(spark, root, name)
    except AnalysisException:
        return spark.createDataFrame([], TABLES[name])


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows appended to a folder so far; none if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_published_bank(spark: SparkSession, path: str) -> DataFrame:
    """Read a bank published by year; the schema keeps years as text (no partition type inference)."""
    return spark.read.schema(PUBLISHED_BANK).parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).questions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
