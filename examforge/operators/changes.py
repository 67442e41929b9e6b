"""Differences between two versions of a table, as rows that turn one into the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examforge.functions.json_columns import parse_names, parse_options


def _same_options(old: Column, new: Column) -> Column:
    old, new = (F.array_sort(F.map_entries(parse_options(text))) for text in (old, new))
    return old == new


def _same_names(old: Column, new: Column) -> Column:
    return parse_names(old) == parse_names(new)


JSON_COLUMNS = {"options": _same_options, "image_urls": _same_names}


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per ``id`` at which two versions of a table differ.

    ``change`` is 'insert', 'delete' or 'update'; ``changed_columns`` names the columns that an update changes. The other columns
    hold the new row, NULL for deletes. Values compare exactly, but JSON columns by what they say; text that isn't such JSON
    compares as text.
    """
    values = [name for name in new.columns if name != "id"]
    both = (old.select("id", F.struct(*values).alias("_old"))
            .join(new.select("id", F.struct(*values).alias("_new")), "id", "full"))

    def differs(name: str) -> Column:
        before, after = F.col("_old")[name], F.col("_new")[name]
        same = before.eqNullSafe(after)
        return ~(same | F.coalesce(JSON_COLUMNS[name](before, after), F.lit(False)) if name in JSON_COLUMNS else same)

    changed = F.array_compact(F.array(*[F.when(differs(name), F.lit(name)) for name in sorted(values)]))
    change = (F.when(F.col("_old").isNull(), F.lit("insert")).when(F.col("_new").isNull(), F.lit("delete"))
              .when(F.size("_changed") > 0, F.lit("update")))
    return (both.withColumn("_changed", changed).withColumn("change", change).where("change is not null")
            .select("id", "change", F.when(F.col("change") == "update", F.col("_changed")).alias("changed_columns"),
                    *[F.col("_new")[name].alias(name) for name in values]))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The table that ``changes`` lead to; applying them again changes nothing."""
    kept = old.join(changes.select("id"), "id", "left_anti")
    return kept.select(*old.columns).unionByName(changes.where("change <> 'delete'").select(*old.columns))
