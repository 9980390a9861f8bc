"""Topic jobs: previews, compaction, backfills, quarantine, ids and delivery health.

Topics are read as record frames from landed records (see
:mod:`tributary.sources.topics`); every job first reduces landed copies to
one row per (topic, partition, offset).
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tributary.functions.jsontypes import typed_json
from tributary.functions import jsontypes as J
from tributary.functions.ids import stable_row_id, with_ingest_time
from tributary.functions.timeparse import as_timestamp
from tributary.operators.schema_infer import infer_paths, paths_to_struct, round_trip
from tributary.schemas import RECORD_ID, RECORD_SCHEMA, TXN_STREAM_SCHEMA
from tributary.session import new_run_dir, use_utc
from tributary.sources import topics as S
from tributary.sources.files import distinct_lines
from tributary.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str, tables=("topic_records", "cdc_records")) -> DataFrame:
    use_utc(spark)
    out = None
    for t in tables:
        df = read_table(spark, data_dir, t).select(*RECORD_SCHEMA.fieldNames())
        out = df if out is None else out.unionByName(df)
    return out.withColumn("timestamp", as_timestamp("timestamp"))


def topic_head(spark: SparkSession, data_dir: str, topic: str = "dgCustomer", n: int = 20) -> DataFrame:
    """The first ``n`` records of ``topic`` by (offset, partition), key and value as text."""
    return S.topic_head(_records(spark, data_dir), topic, n)


def topic_latest_per_key(spark: SparkSession, data_dir: str,
                         topic: str = "pgfeed.datagen.customer") -> DataFrame:
    """``topic`` compacted to its newest record per key, tombstones included."""
    return S.latest_per_key(_records(spark, data_dir), topic)


def topic_backfill_range(spark: SparkSession, data_dir: str, topic: str = "pgfeed.datagen.customer",
                         ranges: Mapping[int, tuple] | None = None) -> DataFrame:
    """Records of ``topic`` between start (inclusive) and end (exclusive) offsets per partition.

    The default slice reads partition 0 from offset 100 to the end and
    partition 1 from the start to offset 200; other partitions whole.
    """
    if ranges is None:
        ranges = {0: (100, "latest"), 1: ("earliest", 200)}
    return S.backfill_range(_records(spark, data_dir), topic, ranges)


def split_txn_records(records: DataFrame) -> DataFrame:
    """Decode transaction records; flag those that are not an object or hold a non-numeric amount.

    One parse yields both the typed row and whether each present field takes
    its type (only ``amount`` can fail, every other field is text).
    """
    df = records.select("partition", "offset", "value",
                        typed_json(F.col("value").cast("string"), TXN_STREAM_SCHEMA, fits="_fits").alias("_j"))
    good = F.coalesce(F.col("_j._fits"), F.lit(False))
    return df.select("partition", "offset", good.alias("good"),
                     F.when(~good, F.col("value").cast("string")).alias("bad_text"),
                     *[F.col(f"_j.{f.name}").alias(f.name) for f in TXN_STREAM_SCHEMA.fields])


def topic_quarantine_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the dgTxn topic into typed good records and quarantined raw bad ones.

    Both sides are written (good rows to ``good/``, bad rows with their raw
    text to ``quarantine/``) and the returned frame is read back from them.
    """
    recs = S.drop_tombstones(S.distinct_records(_records(spark, data_dir, ("topic_records",))
                                                .filter(F.col("topic") == "dgTxn")))
    split = split_txn_records(recs)
    out_dir = out_dir or new_run_dir(spark, "quarantine")
    (split.filter("good").drop("good", "bad_text").write.mode("overwrite").parquet(f"{out_dir}/good"))
    (split.filter(~F.col("good")).select("partition", "offset", "bad_text")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    good = spark.read.parquet(f"{out_dir}/good").select(
        "partition", "offset", F.lit(True).alias("good"), F.lit(None).cast("string").alias("bad_text"))
    bad = spark.read.parquet(f"{out_dir}/quarantine").select(
        "partition", "offset", F.lit(False).alias("good"), "bad_text")
    return good.unionByName(bad)


def record_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A UUID-shaped id per record, derived from (topic, partition, offset) only."""
    recs = S.distinct_records(_records(spark, data_dir, ("topic_records",)).select(*RECORD_ID))
    return recs.select("topic", "partition", "offset",
                       stable_row_id("topic", "partition", "offset").alias("row_id"))


def ingest_time_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record tagged with its processing time (one value per query)."""
    recs = S.distinct_records(_records(spark, data_dir, ("topic_records",)).select(*RECORD_ID))
    return with_ingest_time(recs.select("topic", "partition", "offset"))


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, record and tombstone counts, time range."""
    recs = S.distinct_records(_records(spark, data_dir).select(
        "topic", "partition", "offset", "timestamp", F.col("value").isNull().alias("_tomb")))
    return recs.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.count_if("_tomb").alias("null_values"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def topic_lag_per_partition(spark: SparkSession, data_dir: str,
                            at: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Per topic partition, how many records a reader that stands at the UTC time ``at`` has yet to read.

    It stands at the first offset whose record is from then or later.  Times do not
    rise steadily with offsets, so every record from that offset on counts.
    """
    recs = S.distinct_records(_records(spark, data_dir).select(*RECORD_ID, "timestamp"))
    reached = F.unix_micros("timestamp") >= F.lit(int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
    stand = recs.groupBy("topic", "partition").agg(
        F.min(F.when(reached, F.col("offset"))).alias("next_offset"), F.max("offset").alias("newest_offset"))
    # one row for each topic partition on this side
    return (recs.join(F.broadcast(stand), ["topic", "partition"])
            .groupBy("topic", "partition", "next_offset", "newest_offset")
            .agg(F.count_if(F.col("offset") >= F.col("next_offset")).alias("records_behind")))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records whose key and value repeat an earlier record of the same partition.

    Counting per (topic, partition, key, value) finds repeats without
    ordering: every copy after the first in its group is a repeat.  Digests
    stand for keys and values, so no shuffle carries messages.
    """
    recs = S.distinct_records(S.drop_tombstones(_records(spark, data_dir)).select(
        *RECORD_ID, F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("digest")))
    per_part = recs.groupBy("topic", "partition", "key", "digest").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_part.groupBy("topic", "key", "digest").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"))
    return per_pair.groupBy("topic").agg(
        F.sum("n").alias("records"), F.sum("repeats").alias("repeats"),
        F.count(F.lit(1)).alias("distinct_values"))


def discover_topic_schema(records: DataFrame, topic: str):
    """Paths and types of ``topic``'s messages, from the latest value per key.

    Returns (paths DataFrame, dropped non-object values DataFrame).
    """
    recs = S.drop_tombstones(S.distinct_records(records.filter(F.col("topic") == topic)))
    keyed = recs.filter(F.col("key").isNotNull())
    latest = (keyed.groupBy("key").agg(F.max_by(F.struct("partition", "offset", "value"),
                                                F.struct("offset", "partition")).alias("w"))
              .select("w.partition", "w.offset", "w.value"))
    kept = latest.unionByName(recs.filter(F.col("key").isNull()).select("partition", "offset", "value"))
    text = F.col("value").cast("string")
    docs = kept.select("partition", "offset", text.alias("text"), J.parse_object(text).alias("doc"))
    dropped = docs.filter(F.col("doc").isNull()).select("partition", "offset", "text")
    objs = docs.filter(F.col("doc").isNotNull()).select(
        F.struct("partition", "offset").alias("_id"), "doc")
    return infer_paths(objs, "_id", "doc"), dropped


def topic_schema_discovery(spark: SparkSession, data_dir: str, topic: str = "dgTxn") -> DataFrame:
    """``topic``'s message schema as field paths and types."""
    paths, _ = discover_topic_schema(_records(spark, data_dir), topic)
    return paths.drop("steps")


def topic_schema(paths: DataFrame):
    """The discovered paths as a reusable StructType, after a JSON round trip."""
    # One row per distinct field path: bounded by the schema, not the data.
    return round_trip(paths_to_struct(paths.collect()))


def infer_file_schema(spark: SparkSession, data_dir: str, table: str = "purchase_files"):
    """Paths, types and line counts of landed JSON-lines files; also the count of non-object lines."""
    use_utc(spark)
    lines = distinct_lines(read_table(spark, data_dir, table))
    docs = lines.select(F.struct("file_name", "line_no").alias("_id"), J.parse_object(F.col("line")).alias("doc"))
    left_out = docs.filter(F.col("doc").isNull())
    paths = infer_paths(docs.filter(F.col("doc").isNotNull()), "_id", "doc", count_docs=True)
    return paths, left_out


def file_schema_inference(spark: SparkSession, data_dir: str, table: str = "purchase_files") -> DataFrame:
    """Field paths, types and line counts inferred over a landed file table."""
    paths, _ = infer_file_schema(spark, data_dir, table)
    return paths.drop("steps")


# Reference SQL (DuckDB) for jobs whose result plain SQL states exactly; the
# tests compare the Spark jobs with it over the same Parquet tables.
TOPIC_LAG_PER_PARTITION_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp" AS ts
             FROM (SELECT * FROM topic_records UNION ALL SELECT * FROM cdc_records)),
stand AS (SELECT topic, partition, min("offset") FILTER (WHERE ts >= TIMESTAMP '2026-04-01') AS next_offset,
                 max("offset") AS newest_offset FROM rec GROUP BY topic, partition)
SELECT topic, partition, next_offset, newest_offset,
       count(*) FILTER (WHERE "offset" >= next_offset) AS records_behind
FROM rec JOIN stand USING (topic, partition) GROUP BY ALL
"""

TOPIC_OFFSET_RANGES_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM
             (SELECT * FROM topic_records UNION ALL SELECT * FROM cdc_records))
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM rec GROUP BY topic, partition
"""

TOPIC_HEAD_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM
             (SELECT * FROM topic_records UNION ALL SELECT * FROM cdc_records))
SELECT partition, "offset", "timestamp", decode(key) AS key_text,
       decode(value) AS value_text
FROM rec WHERE topic = 'dgCustomer' ORDER BY "offset", partition LIMIT 20
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM
             (SELECT * FROM topic_records UNION ALL SELECT * FROM cdc_records)),
v AS (SELECT * FROM rec WHERE value IS NOT NULL),
p AS (SELECT topic, partition, key, value, count(*) AS n FROM v GROUP BY ALL)
SELECT topic, CAST(sum(n) AS BIGINT) AS records, CAST(sum(n - 1) AS BIGINT) AS repeats,
       count(DISTINCT (coalesce(decode(key), '<null>'), decode(value))) AS distinct_values
FROM p GROUP BY topic
"""

TOPIC_LATEST_PER_KEY_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM
             (SELECT * FROM topic_records UNION ALL SELECT * FROM cdc_records)
             WHERE topic = 'pgfeed.datagen.customer'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
           FROM rec)
SELECT key, partition, "offset", value FROM ranked WHERE rn = 1
"""

TOPIC_BACKFILL_RANGE_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM
             (SELECT * FROM topic_records UNION ALL SELECT * FROM cdc_records)
             WHERE topic = 'pgfeed.datagen.customer')
SELECT key, value, topic, partition, "offset", "timestamp", timestampType FROM rec
WHERE (partition = 0 AND "offset" >= 100) OR (partition = 1 AND "offset" < 200)
   OR partition NOT IN (0, 1)
"""
