"""Topics as record frames.

A topic is read as rows with the Kafka source's seven columns (key, value,
topic, partition, offset, timestamp, timestampType).  On a cluster with the
Kafka connector the same functions take ``format="kafka"`` options; here
records land as Parquet files with the same columns, so reads are file scans
whose topic and offset filters push down to the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.schemas import RECORD_ID, RECORD_SCHEMA


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Landing can copy a record twice; copies are identical rows (in every
    column derived from them, too), so keeping any one is exact.  While the
    frame still carries whole messages, they are first dealt out by the small
    id and then reduced with ``dropDuplicates``: without that step each task
    would sort all messages of its file split before the shuffle, and a split
    of well compressed messages is many times its size on disk.  Once only
    parsed columns remain, a plain ``distinct`` (a buffer-free hash aggregate,
    no sort) is faster.  Either shuffle spreads evenly even when one message
    key is hot.
    """
    if "value" in records.columns:
        return records.repartition(*RECORD_ID).dropDuplicates(RECORD_ID)
    return records.distinct()


def read_records(spark: SparkSession, path: str, topics: list[str] | None = None,
                 fmt: str = "parquet", options: Mapping[str, str] | None = None) -> DataFrame:
    """Bounded read of landed records, restricted to ``topics`` when given."""
    if fmt == "kafka":
        # Bounded: from the earliest to the latest offset, tolerating offsets lost to retention.
        reader = (spark.read.format("kafka").option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest").option("failOnDataLoss", "false")
                  .options(**(options or {})))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load()
    df = spark.read.schema(RECORD_SCHEMA).parquet(path)
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    return df


def read_records_stream(spark: SparkSession, path: str, topics: list[str] | None = None,
                        fmt: str = "parquet", options: Mapping[str, str] | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a topic from its earliest record, as a streaming record frame."""
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false").options(**(options or {})))
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        return reader.load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    return df


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop records whose value is null (deletion markers of compacted topics)."""
    return records.filter(F.col("value").isNotNull())


def topic_head(records: DataFrame, topic: str, n: int) -> DataFrame:
    """The first ``n`` records of ``topic`` by (offset, partition), keys and values as text.

    The first ``n`` record ids are found from the id columns alone, as a top-k;
    only the messages of those ``n`` records are then read.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    recs = records.filter(F.col("topic") == topic)
    first = recs.select(*RECORD_ID).distinct().orderBy("offset", "partition").limit(n)
    return (distinct_records(recs.join(F.broadcast(first), RECORD_ID, "left_semi")).orderBy("offset", "partition")
            .select("partition", "offset", "timestamp",
                    F.col("key").cast("string").alias("key_text"),
                    F.col("value").cast("string").alias("value_text")))


def offset_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): the smallest offset and one past the largest."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("earliest"), (F.max("offset") + 1).alias("latest")))


def backfill_range(records: DataFrame, topic: str,
                   ranges: Mapping[int, tuple[object, object]] | None = None) -> DataFrame:
    """Records of ``topic`` with start <= offset < end per partition.

    ``ranges`` maps a partition to (start, end); either end may be an offset,
    ``"earliest"`` or ``"latest"``.  Unlisted partitions are read whole and
    gaps inside a range are simply absent.  Numeric bounds become plain
    predicates on (partition, offset) that push down to the scan; named bounds
    need no lookup at all, since earliest/latest bound nothing in a range read.
    """
    ranges = dict(ranges or {})
    recs = records.filter(F.col("topic") == topic)
    cond = None
    listed = []
    for part, (start, end) in ranges.items():
        listed.append(int(part))
        c = F.col("partition") == int(part)
        if start not in (None, "earliest"):
            c = c & (F.col("offset") >= int(start))
        if end not in (None, "latest"):
            c = c & (F.col("offset") < int(end))
        cond = c if cond is None else (cond | c)
    if listed:
        rest = ~F.col("partition").isin(listed)
        recs = recs.filter(cond | rest)
    return distinct_records(recs).select(*RECORD_SCHEMA.fieldNames())


def latest_per_key(records: DataFrame, topic: str) -> DataFrame:
    """Compact ``topic`` to its newest record per key (null keys form one group).

    ``max_by`` over (offset, partition) aggregates partially on each task
    before the shuffle, so a hot key shrinks to one row per task first.
    Tombstones compete like any other value, so a deleted key shows its tombstone.
    Landed copies are identical rows and cannot change the newest record, so
    no separate de-duplication is needed.
    """
    recs = records.filter(F.col("topic") == topic)
    best = F.max_by(F.struct("partition", "offset", "value"), F.struct("offset", "partition"))
    return (recs.groupBy("key").agg(best.alias("w"))
            .select("key", "w.partition", "w.offset", "w.value"))


def with_topic_position(records: DataFrame) -> DataFrame:
    """Assign (partition, offset): the writing task is the partition, offsets count from 0 in it.

    ``monotonically_increasing_id`` holds the task id in its upper bits and
    the row's index within the task in the lower 33, so no shuffle is needed.
    """
    pid = F.spark_partition_id()
    return records.withColumn("partition", pid).withColumn(
        "offset", F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33))


def encode_records(df: DataFrame, topic: str, key: list[str] | None = None) -> DataFrame:
    """Rows as topic records: the row as UTF-8 JSON (nulls written), an optional JSON key."""
    opts = {"ignoreNullFields": "false"}
    value = F.to_json(F.struct(*df.columns), opts).cast("binary")
    k = F.to_json(F.struct(*key), opts).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


def publish_topic(df: DataFrame, path: str, topic: str, key: list[str] | None = None,
                  fmt: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Write rows to ``topic`` as JSON messages: to Kafka, or as landed record files at ``path``."""
    records = encode_records(df, topic, key)
    if fmt == "kafka":
        records.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return
    land_records(records, path)


def land_records(records: DataFrame, path: str) -> None:
    """Append key, value and topic as record files at ``path``, after each partition's last offset."""
    placed = with_topic_position(records)
    spark = records.sparkSession
    files = spark._jvm.org.apache.hadoop.fs.Path(path)
    if files.getFileSystem(spark._jsc.hadoopConfiguration()).exists(files):
        # one row for each partition of the topic
        ends = spark.read.schema(RECORD_SCHEMA).parquet(path).groupBy("topic", "partition") \
            .agg((F.max("offset") + 1).alias("_next"))
        placed = placed.join(F.broadcast(ends), ["topic", "partition"], "left") \
            .withColumn("offset", F.col("offset") + F.coalesce("_next", F.lit(0)))
    placed.withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0)) \
        .select(*RECORD_SCHEMA.fieldNames()).write.mode("append").parquet(path)
