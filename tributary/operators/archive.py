"""An archive of raw topic records that each run continues where the last one ended.

A run writes its records, then the next offset of each topic partition, then a commit
marker that makes both count.  A run that fails before that is simply run again: it
gets the same number and overwrites what it had written.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.schemas import RECORD_SCHEMA
from tributary.sources.topics import distinct_records, read_records
from tributary.streaming import sinks as K


def next_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition, the offset after the last one archived."""
    offsets = K.read_committed(spark, root, f"{root}/offsets", merge_schema=False)
    if offsets is None:
        return spark.createDataFrame([], "topic string, partition int, next_offset bigint")
    return offsets.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def archive_records(records: DataFrame, root: str) -> int | None:
    """Archive what ``records`` hold past the offsets of earlier runs; the run's number, or None if nothing is new."""
    spark = records.sparkSession
    last = K.committed_batches(spark, root).agg(F.max(K.BATCH_COL)).first()[0]
    run = int(last or 0) + 1
    # one row for each topic partition
    done = F.broadcast(next_offsets(spark, root))
    new = records.join(done, ["topic", "partition"], "left").filter(
        F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    K.write_batch(distinct_records(new.select(*RECORD_SCHEMA.fieldNames())), f"{root}/records", run)
    written = f"{root}/records/{K.BATCH_COL}={run}"
    if not K._exists(spark, written):
        return None
    ends = spark.read.parquet(written).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    K.write_batch(ends.coalesce(1), f"{root}/offsets", run)
    K.commit_batch(spark, root, run)
    return run


def archive_topics(spark: SparkSession, path: str, root: str, topics: list[str] | None = None,
                   fmt: str = "parquet", options: Mapping[str, str] | None = None) -> int | None:
    """Archive the new records of ``topics``, from landed record files or, with ``fmt="kafka"``, a broker.

    The broker is asked only for offsets past those archived; topics without any are read from their start.
    """
    options = dict(options or {})
    if fmt == "kafka":
        start: dict[str, dict[str, int]] = {}
        for r in next_offsets(spark, root).collect():  # one row for each topic partition
            start.setdefault(r["topic"], {})[str(r["partition"])] = r["next_offset"]
        known = {t: start[t] for t in topics or start if t in start}
        if known and set(known) == set(topics or start):
            options["startingOffsets"] = json.dumps(known)
    return archive_records(read_records(spark, path, topics, fmt, options), root)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """All archived records, each with ``run_no``, the run that archived it."""
    rows = K.read_committed(spark, root, f"{root}/records", merge_schema=False)
    if rows is None:
        return spark.createDataFrame([], RECORD_SCHEMA).withColumn("run_no", F.lit(0))
    return rows.select(*RECORD_SCHEMA.fieldNames(), F.col(K.BATCH_COL).cast("int").alias("run_no"))
