"""Writing tables: new locations only, with a commit marker for resumable jobs.

Nothing here overwrites or deletes. A table is written to a fresh attempt
folder; a tiny marker table, written after the data, names the attempt that
counts. A stopped run leaves at most an uncommitted attempt behind, which
readers never see, and the next run writes a new attempt.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.session import new_output_folder


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet; return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def committed_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The committed attempt of table ``name`` under ``folder``, or None if there is none."""
    try:
        markers = (spark.read.schema("attempt string").option("recursiveFileLookup", "true")
                   .json(f"{folder}/{name}.commit"))
        row = markers.agg(F.min("attempt")).first()
    except AnalysisException:
        return None
    if row is None or row[0] is None:
        return None
    return spark.read.parquet(f"{folder}/{name}/{row[0]}")


def commit_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new attempt of ``name`` and commit it; return the committed table."""
    spark = df.sparkSession
    attempt = uuid.uuid4().hex
    written = write_new(df, f"{folder}/{name}/{attempt}")
    (spark.createDataFrame([(attempt,)], "attempt string").coalesce(1)
     .write.mode("errorifexists").json(f"{folder}/{name}.commit/{attempt}"))
    return written


def committed_or_build(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    """Reuse ``name`` if committed under ``folder``; else build, commit and return it."""
    existing = committed_table(spark, folder, name)
    if existing is not None:
        return existing
    return commit_table(build(), folder, name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a new folder under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint but computes ``df`` only once
    (an eager checkpoint computes it for the count and again for the write).
    """
    path = new_output_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
