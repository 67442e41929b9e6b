"""Streaming reads of the bank's tables as folders of arriving Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examforge.schemas import TABLES


def _is_single_file(spark: SparkSession, path: str, schema) -> bool:
    """True when ``path`` names one Parquet file rather than a folder of them."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<root>/<name>.parquet``: a folder new files arrive in, or a single file.

    A single file is read as its folder filtered to that file name, since a
    file stream watches folders.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_single_file(spark, path, TABLES[name]):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
