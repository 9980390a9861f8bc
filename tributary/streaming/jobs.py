"""Streaming jobs over topics and the change feed.

Sources are record frames read as streams (Kafka on a cluster, landed
record files here).  Every job keeps a checkpoint of consumed offsets and
writes through a sink that is safe to retry, so a restart resumes where it
stopped without losing or duplicating rows.  Triggers are parameters: a
processing-time interval for continuous runs, or ``available_now`` to catch
up with all available data and stop.

Jobs that append rows keep no state: each row is stored with its record id,
and reading the table drops landed copies of a record.  The windowed counts
must know which records they counted, so they keep the ids in state, which is
exact whatever the arrival order; the RocksDB state store holds it on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from tributary.functions.jsontypes import typed_json
from tributary.operators import cdc as C
from tributary.operators.relational import decode_json
from tributary.plans.topics import split_txn_records
from tributary.schemas import CUSTOMER_COLUMNS, CUSTOMER_ROW_SCHEMA, CUSTOMER_SCHEMA, RECORD_ID, TXN_STREAM_SCHEMA
from tributary.functions.timeparse import wall_clock_time
from tributary.sources.topics import distinct_records
from tributary.streaming import sinks as K

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Columns of the windowed counts.
COUNT_TYPES = {"source_table": "string", "minute": "timestamp", "changes": "bigint", "deletes": "bigint",
               "hour": "timestamp", "purchases": "bigint", "amount_sum": "double"}


def record_stream(spark: SparkSession, source_dir: str, table: str | None, topics: list[str] | None = None,
                  max_files_per_trigger: int | None = None, source_format: str = "parquet",
                  source_options: dict | None = None) -> DataFrame:
    """A landed record table read as a stream of records of ``topics``.

    With ``table``, ``source_dir`` is a data folder and only its
    ``<table>*.parquet`` are read, each a file or a folder of files; without,
    every Parquet file landing in ``source_dir`` is a new batch of records.
    With ``source_format="kafka"`` the topics are read from the brokers named
    in ``source_options`` instead.
    """
    from tributary.schemas import RECORD_SCHEMA
    from tributary.sources.topics import read_records_stream

    if source_format == "kafka":
        return read_records_stream(spark, source_dir, topics, "kafka", source_options)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet" if table else source_dir)
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    return df


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def decode_customers(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Customer messages as typed columns: exact field names; cust_id only from a 64-bit JSON integer."""
    return decode_json(records, CUSTOMER_SCHEMA, keep=list(keep)).select(*keep, *CUSTOMER_COLUMNS)


def decode_transactions(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Transaction messages with the stream schema: amount a JSON number, everything else text."""
    return decode_json(records, TXN_STREAM_SCHEMA, keep=list(keep))


def stream_to_table(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                    topic: str = "dgCustomer", available_now: bool = False, interval: str = "30 seconds",
                    source_format: str = "parquet", source_options: dict | None = None):
    """Append every record of ``topic``, decoded, to the table at ``table_path``.

    A retried batch replaces its own rows, and readers see only committed batches.
    Rows carry their record id; read the table with :func:`read_stream_table`.
    """
    recs = record_stream(spark, source_dir, "topic_records", [topic],
                         source_format=source_format, source_options=source_options)

    def append(batch: DataFrame, batch_id: int) -> None:
        if not K.batch_committed(spark, table_path, batch_id):
            K.write_batch(batch, f"{table_path}/rows", batch_id)
            K.commit_batch(spark, table_path, batch_id)

    w = decode_customers(recs, RECORD_ID).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The customer rows of a streamed table, one for each record."""
    rows = K.read_committed(spark, table_path, f"{table_path}/rows", merge_schema=False)
    if rows is None:
        return spark.createDataFrame([], CUSTOMER_SCHEMA).select(*CUSTOMER_COLUMNS)
    return rows.dropDuplicates(RECORD_ID).select(*CUSTOMER_COLUMNS)


def stream_preview(spark: SparkSession, source_dir: str, checkpoint: str, topic: str,
                   out_dir: str | None = None, available_now: bool = False,
                   interval: str = "6 seconds", show_rows: int = 20,
                   source_format: str = "parquet", source_options: dict | None = None):
    """Decode ``topic`` and expose each micro-batch whole under ``out_dir``, by default the
    checkpoint's path with ``-rows``; ``show_rows`` of its rows are printed too (0 for none)."""
    out_dir = out_dir or f"{checkpoint.rstrip('/')}-rows"
    recs = record_stream(spark, source_dir, "topic_records", [topic],
                         source_format=source_format, source_options=source_options)
    rows = (decode_transactions if topic == "dgTxn" else decode_customers)(recs, RECORD_ID)

    def show(batch: DataFrame, batch_id: int) -> None:
        if K.batch_committed(spark, out_dir, batch_id):
            K.drain(batch)
            return
        K.write_batch(batch, f"{out_dir}/rows", batch_id)
        K.commit_batch(spark, out_dir, batch_id)
        shown = f"{out_dir}/rows/{K.BATCH_COL}={batch_id}"
        if show_rows and K._exists(spark, shown):
            spark.read.parquet(shown).show(show_rows, truncate=False)

    w = rows.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_preview(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All committed preview batches, one row for each record, with the columns of ``schema``."""
    df = K.read_committed(spark, out_dir, f"{out_dir}/rows")
    if df is None:
        return spark.createDataFrame([], schema)
    return df.dropDuplicates(RECORD_ID).select(*schema.fieldNames())


def history_batch(spark: SparkSession, root: str):
    """The foreachBatch function of the history stream: one retry-safe write per batch, plus counts."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if K.batch_committed(spark, root, batch_id):
            K.drain(batch)
            return
        # parsed first: the audit rows are a small part of the messages that would be shuffled otherwise
        rows = C.history_rows(C.decode_changes(batch, CUSTOMER_ROW_SCHEMA), RECORD_ID)
        written = Observation("history")
        rows = distinct_records(rows.repartition(*RECORD_ID)).observe(
            written, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("type").isin(C.UPSERT_OPS)).alias("upserts"),
            F.count_if(F.col("type") == "d").alias("deletes"))
        K.write_batch(rows, f"{root}/history", batch_id)
        counts = {name: written.get.get(name, 0) for name in ("rows", "upserts", "deletes")}
        K.commit_batch(spark, root, batch_id, counts)

    return run


def stream_history(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                   topic: str = "pgfeed.datagen.customer", available_now: bool = False,
                   interval: str = "60 seconds", max_files_per_trigger: int | None = None,
                   table: str | None = "cdc_records",
                   source_format: str = "parquet", source_options: dict | None = None):
    """Append one audit row per customer change to ``<root>/history``, once per micro-batch."""
    recs = record_stream(spark, source_dir, table, [topic], max_files_per_trigger,
                         source_format=source_format, source_options=source_options)
    w = recs.writeStream.foreachBatch(history_batch(spark, root)).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table: rows of committed batches only, one for each record."""
    df = K.read_committed(spark, root, f"{root}/history")
    cols = ["type", "event_ts", "tx_id"] + CUSTOMER_COLUMNS
    if df is None:
        return spark.createDataFrame([], C.history_rows(
            C.decode_changes(spark.createDataFrame([], "value binary, partition int, offset bigint"),
                             CUSTOMER_ROW_SCHEMA)).schema)
    return df.dropDuplicates(RECORD_ID).select(*cols)


def read_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per committed batch: rows written, upserts and deletes."""
    return K.committed_batches(spark, root)


def change_rate_per_minute(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                           available_now: bool = False, interval: str = "60 seconds",
                           max_files_per_trigger: int | None = None, table: str | None = "cdc_records",
                           source_format: str = "parquet", source_options: dict | None = None):
    """Count distinct changes per source table and commit minute, updated every micro-batch.

    Replays share (topic, key, lsn) and are dropped by a streaming
    de-duplication before the windowed count; each batch's updated counts
    are written retry-safely and the latest per (table, minute) wins on read.
    """
    _use_rocksdb(spark)
    from tributary.plans.cdc import SOURCE_ONLY

    recs = record_stream(spark, source_dir, table, None, max_files_per_trigger,
                         source_format=source_format, source_options=source_options)
    env = recs.select("topic", "key", typed_json(F.col("value").cast("string"), SOURCE_ONLY).alias("_env"))
    ch = (env.select("topic", "key", "_env.payload.op", "_env.payload.source.lsn",
                     F.col("_env.payload.source.table").alias("source_table"), "_env.payload.source.ts_ms")
          .filter(F.col("op").isin(C.OPS)).dropDuplicates(["topic", "key", "lsn"]))
    counts = (ch.groupBy("source_table", F.date_trunc("minute", F.timestamp_millis("ts_ms")).alias("minute"))
              .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("op") == "d").alias("deletes")))
    return _upsert_stream(spark, counts, root, checkpoint, available_now, interval)


def purchases_per_hour(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                       available_now: bool = False, interval: str = "60 seconds",
                       max_files_per_trigger: int | None = None, table: str | None = "topic_records",
                       source_format: str = "parquet", source_options: dict | None = None):
    """Count good purchases and add their amounts per transaction hour, updated every micro-batch."""
    _use_rocksdb(spark)
    recs = record_stream(spark, source_dir, table, ["dgTxn"], max_files_per_trigger,
                         source_format=source_format, source_options=source_options)
    recs = recs.dropDuplicates(RECORD_ID).filter(F.col("value").isNotNull())
    split = split_txn_records(recs)
    ts = wall_clock_time(F.col("transaction_date"))
    good = split.filter(F.col("good") & F.col("amount").isNotNull() & ts.isNotNull())
    counts = (good.groupBy(F.date_trunc("hour", ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount_sum")))
    return _upsert_stream(spark, counts, root, checkpoint, available_now, interval)


def _upsert_stream(spark: SparkSession, counts: DataFrame, root: str, checkpoint: str,
                   available_now: bool, interval: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        if K.batch_committed(spark, root, batch_id):
            K.drain(batch)
            return
        K.write_batch(batch, f"{root}/counts", batch_id)
        K.commit_batch(spark, root, batch_id)

    w = (counts.writeStream.outputMode("update").foreachBatch(run)
         .option("checkpointLocation", checkpoint))
    return _trigger(w, available_now, interval).start()


def read_counts(spark: SparkSession, root: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current counts of an update-mode aggregate: each key as of its latest committed batch."""
    df = K.read_committed(spark, root, f"{root}/counts", merge_schema=False)
    if df is None:
        return spark.createDataFrame([], ", ".join(f"{c} {COUNT_TYPES[c]}" for c in columns))
    return K.latest_per_key(df, keys).select(*columns)
