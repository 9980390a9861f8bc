"""Keyed upserts with SQL ``MERGE`` semantics.

``merge_upsert`` follows ``MERGE INTO target USING source ON key WHEN MATCHED
THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *``: a matched target row takes
all of the source's non-key values, nulls included; unmatched source rows are
inserted (all of them, duplicates included); other target rows stay; null
keys never match; and two source rows matching one target row is an error.
With a catalog whose tables support row-level operations, Spark's own
``DataFrame.mergeInto`` does the same in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


class AmbiguousMergeError(ValueError):
    """Several source rows match one target row."""


def merge_upsert(target: DataFrame, source: DataFrame, key: str,
                 update_cols: list[str] | None = None) -> DataFrame:
    """The target after merging ``source`` on ``key``.

    The ambiguity check counts source rows per key (combined partially per
    task) and keeps only keys that also occur in the target; a non-empty
    result raises.  The merge itself is a left join of the target to a match
    marker plus the source's unmatched rows, never a full outer join, so
    either side can be broadcast when small.
    """
    cols = target.columns
    update_cols = update_cols or [c for c in cols if c != key]
    dup = (source.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") > 1).join(target.select(key).distinct(), key, "left_semi"))
    if not dup.isEmpty():
        raise AmbiguousMergeError("several source rows match one target row")
    src = source.filter(F.col(key).isNotNull()).select(
        key, F.struct(*[F.col(c) for c in update_cols]).alias("_s"))
    joined = target.join(src, key, "left")
    updated = joined.select(*[
        (F.when(F.col("_s").isNotNull(), F.col(f"_s.{c}")).otherwise(F.col(c)) if c in update_cols
         else F.col(c)).alias(c) for c in cols])
    inserted = source.join(target.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return updated.unionByName(inserted.select(*cols))


def merge_into_table(source: DataFrame, table: str, key: str) -> None:
    """The same upsert, in place, on a catalog table that supports row-level operations.

    Uses Spark's ``DataFrame.mergeInto``; plain Parquet tables do not support
    it, so this path needs a table format with a merge-capable catalog.
    """
    (source.alias("s").mergeInto(table, F.expr(f"s.{key} = {table}.{key}"))
     .whenMatched().updateAll().whenNotMatched().insertAll().merge())
