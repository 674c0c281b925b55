"""Edits to a stored rules table, merged by (tag, name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize
from tidewater.sources.tables import overwrite_table, table_comment


class ConflictingEditsError(ValueError):
    """Two edits name the same (tag, name)."""


EDIT_OPS = ("upsert", "delete")


def merge_rule_edits(target: DataFrame, edits: DataFrame) -> DataFrame:
    """The rules table after applying ``edits`` (tag, name, constraint, op).

    Rows whose (tag, name) has no edit stay as they are, repeats included.  An 'upsert'
    replaces every row of its (tag, name) by one row with the edit's constraint, inserting it if
    none existed; a 'delete' removes them.  Tags and names match exactly; an edit with a NULL tag
    or name matches nothing and is ignored, so applying the same edits twice changes nothing.
    Raises :class:`ConflictingEditsError` when two edits share a (tag, name).
    """
    usable = edits.where(F.col("tag").isNotNull() & F.col("name").isNotNull())
    bad_ops = usable.where(~F.col("op").isin(*EDIT_OPS) | F.col("op").isNull()).limit(1).collect()
    if bad_ops:
        raise ValueError(f"unknown edit operation {bad_ops[0]['op']!r}")
    conflicts = usable.groupBy("tag", "name").count().where(F.col("count") > 1).limit(5).collect()
    if conflicts:
        names = ", ".join(f"({r['tag']!r}, {r['name']!r})" for r in conflicts)
        raise ConflictingEditsError(f"several edits for {names}")
    keys = usable.select("tag", "name")
    untouched = target.join(
        keys, (target["tag"] == keys["tag"]) & (target["name"] == keys["name"]), "left_anti"
    )
    upserts = usable.where(F.col("op") == "upsert").select("tag", "name", "constraint")
    return untouched.select("tag", "name", "constraint").unionByName(upserts)


def save_rule_edits(spark: SparkSession, table: str, edits: DataFrame) -> None:
    """Apply ``edits`` to the stored rules table ``table``, so that the next refresh uses them.

    The merged rows are written elsewhere first: conflicting edits leave the table as it was."""
    merged = materialize(merge_rule_edits(spark.table(table), edits), "quality-rules")
    overwrite_table(merged, table, comment=table_comment(spark, table))
