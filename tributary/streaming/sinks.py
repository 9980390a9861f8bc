"""Micro-batch sinks that are safe to retry.

``foreachBatch`` runs at least once per batch id: a batch whose output was
written but whose checkpoint was not is run again after a restart, with the
same id and the same input.  These sinks key every write by batch id:

* each batch writes only the folder ``_batch=<id>`` of its table, with
  dynamic partition overwrite, so a retry replaces its own output;
* a commit marker is written last; a batch whose marker exists is skipped.

Readers see only batches with a marker, so a half-written batch never shows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators.versions import _exists

BATCH_COL = "_batch"


def drain(batch: DataFrame) -> None:
    """Run every partition of a batch without writing it.

    A skipped (already committed) batch of a stateful stream must still run
    to the end so the state store commits its version for this batch id.
    """
    batch.write.format("noop").mode("overwrite").save()


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    """True when batch ``batch_id`` of the sink at ``root`` has its commit marker."""
    return _exists(spark, f"{root}/_commits/{BATCH_COL}={batch_id}")


def commit_batch(spark: SparkSession, root: str, batch_id: int, counts: dict | None = None) -> None:
    """Write the batch's marker, with its counts, as the last step of the batch."""
    counts = dict(counts or {})
    row = [(int(batch_id), *[int(v) for v in counts.values()])]
    schema = ", ".join(["batch_id bigint"] + [f"{k} bigint" for k in counts])
    (spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite")
     .parquet(f"{root}/_commits/{BATCH_COL}={batch_id}"))


def committed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Commit markers of the sink at ``root``: batch id and the counts recorded with it."""
    if not _exists(spark, f"{root}/_commits"):
        return spark.createDataFrame([], f"{BATCH_COL} bigint")
    return spark.read.option("mergeSchema", "true").parquet(f"{root}/_commits")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write (or on retry, replace) this batch's folder of the table at ``path``."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL, *partition_by).parquet(path))


def _any_batch(spark: SparkSession, path: str) -> bool:
    """Whether any batch wrote rows to the table at ``path``; empty batches leave no folder of their own."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{BATCH_COL}=*")
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders)
    return found is not None and len(found) > 0


def read_committed(spark: SparkSession, root: str, path: str, merge_schema: bool = True) -> DataFrame | None:
    """Rows of committed batches of the table at ``path`` (None when nothing was written)."""
    if not _any_batch(spark, path):
        return None
    df = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    done = committed_batches(spark, root).select(BATCH_COL)
    return df.join(done, BATCH_COL, "left_semi")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode aggregates: each key's row from its latest batch."""
    cols = [c for c in df.columns if c not in keys and c != BATCH_COL]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in cols]))
