"""Jobs over the change feed: decode, flatten, replicate, audit and reconcile.

The feed is a set of change topics (one per source table) landed as record
frames.  Every job first reduces landed copies to one row per record
(topic, partition, offset), then works on the decoded payload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from tributary.functions.jsontypes import typed_json
from tributary.operators import cdc as C
from tributary.operators.ordered import with_neighbors, with_prior_max
from tributary.schemas import (CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, CUSTOMER_ROW_SCHEMA,
                               LOYALTY_CARD_ROW_SCHEMA, PREFERRED_CHANNEL, RECORD_ID, REPLICA_PREFIX, SOURCE_SCHEMA)
from tributary.session import checkpointed, new_run_dir, use_utc
from tributary.sources.tables import read_table
from tributary.sources.topics import distinct_records
from tributary.streaming import replicate as R

CUSTOMER_TOPIC = "pgfeed.datagen.customer"
CARD_TOPIC = "pgfeed.datagen.loyalty_card"
ROW_COLUMNS = CUSTOMER_COLUMNS + [PREFERRED_CHANNEL]


def _records(spark: SparkSession, data_dir: str, topics: list[str] | None = None,
             dedupe: bool = True) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, data_dir, "cdc_records")
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    return distinct_records(df) if dedupe else df


def customer_changes(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Decoded customer changes; ``dedupe=False`` keeps landed copies (see :func:`customer_replica`)."""
    return C.decode_changes(_records(spark, data_dir, [CUSTOMER_TOPIC], dedupe), CUSTOMER_ROW_SCHEMA)


def card_changes(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Decoded loyalty-card changes; ``dedupe=False`` keeps landed copies."""
    return C.decode_changes(_records(spark, data_dir, [CARD_TOPIC], dedupe), LOYALTY_CARD_ROW_SCHEMA)


def cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer change envelopes as a typed change frame keeping partition and offset."""
    ch = customer_changes(spark, data_dir).filter(F.col("value").isNotNull())
    img = [F.col(f"p.{side}.{c}").alias(f"{side}_{c}") for side in ("before", "after") for c in ROW_COLUMNS]
    return ch.select(
        "partition", "offset", F.col("p.op").alias("op"), F.col("p.ts_ms").alias("ts_ms"), *img,
        F.col("p.source.ts_ms").alias("source_ts_ms"), F.col("p.source.db").alias("source_db"),
        F.col("p.source.schema").alias("source_schema"), F.col("p.source.table").alias("source_table"),
        F.col("p.source.txId").alias("tx_id"), F.col("p.source.lsn").alias("lsn"),
        F.col("p.source.snapshot").alias("snapshot"))


SOURCE_ONLY = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("source", SOURCE_SCHEMA), T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType())]))])


def _source_columns(records: DataFrame) -> DataFrame:
    """Record id, key, timestamp, tombstone flag and the parsed ``s`` (payload.source), ``op``, ``ts_ms``."""
    kept = ["topic", "partition", "offset", "key", "timestamp", "_tomb"]
    return records.select(
        "topic", "partition", "offset", "key", F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("value").isNull().alias("_tomb"),
        typed_json(F.col("value").cast("string"), SOURCE_ONLY).alias("_env"),
    ).select(*kept, F.col("_env.payload.source").alias("s"), "_env.payload.op", "_env.payload.ts_ms")


def _sources(records: DataFrame) -> DataFrame:
    """One row per record: id, key, timestamp, tombstone flag, ``s`` (payload.source), ``op``, ``ts_ms``.

    Only the source block and op are parsed, and landed copies are removed
    after parsing: copies are identical, so the result is the same, but the
    de-duplication shuffle carries these few columns instead of whole messages.
    """
    return distinct_records(_source_columns(records))


def cdc_table_filter(spark: SparkSession, data_dir: str, schemas: list[str] | None = None,
                     tables: list[str] | None = None) -> DataFrame:
    """Changes of a mixed feed whose source schema and table are both listed (exact match)."""
    schemas = ["datagen"] if schemas is None else schemas
    tables = ["customer"] if tables is None else tables
    s = _sources(_records(spark, data_dir, dedupe=False))
    return (s.filter(F.col("s.schema").isin(schemas) & F.col("s.table").isin(tables))
            .select("topic", "partition", "offset", F.col("s.schema").alias("source_schema"),
                    F.col("s.table").alias("source_table")))


def cdc_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer changes flattened to rows with operation, table, source time, database and delete flag."""
    return C.unwrap(customer_changes(spark, data_dir), CUSTOMER_ROW_SCHEMA)


def cdc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit rows of the customer feed (batch form of the history stream)."""
    return C.history_rows(customer_changes(spark, data_dir))


def history_to_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers from the change history: newest change per key, deletes hidden."""
    rep = C.apply_changes(customer_changes(spark, data_dir, dedupe=False), CUSTOMER_ROW_SCHEMA, "cust_id")
    return rep.filter(~F.col("__deleted")).select(*CUSTOMER_COLUMNS)


REPLICA_COLUMNS = ROW_COLUMNS + ["__op", "__table", "__source_ts_ms", "__db", "__deleted", "__lsn"]
CARD_COLUMNS = LOYALTY_CARD_ROW_SCHEMA.fieldNames() + [
    "__op", "__table", "__source_ts_ms", "__db", "__deleted", "__lsn"]


def customer_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch customer replica: one row per key, deletes kept flagged.

    Landed copies of a record are identical rows, so they cannot change a
    newest-wins result: the record-level de-duplication (a shuffle of whole
    messages) is skipped, and the per-key aggregation absorbs the copies.
    """
    rep = C.apply_changes(customer_changes(spark, data_dir, dedupe=False), CUSTOMER_ROW_SCHEMA, "cust_id")
    return rep.select(*REPLICA_COLUMNS)


def card_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty cards computed from the feed alone: one row per card, deleted cards kept flagged."""
    rep = C.apply_changes(card_changes(spark, data_dir, dedupe=False), LOYALTY_CARD_ROW_SCHEMA, "card_id")
    return rep.select(*CARD_COLUMNS)


def loyalty_card_replica(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The stored loyalty-card replica: one row per card, deleted cards kept flagged.

    The replica table is created below ``root`` from the schema embedded in the feed, and
    filled in one batch; a batch that ``root`` already holds is not applied again.
    """
    use_utc(spark)
    root = root or new_run_dir(spark, "replicas")
    records = _records(spark, data_dir, [CARD_TOPIC], dedupe=False)
    R.create_tables(spark, C.row_columns(records), root, batch_id=0)
    R.replicate_batch(spark, records, 1, root, REPLICA_PREFIX)
    table = f"{REPLICA_PREFIX}{CARD_TOPIC.replace('.', '_')}"
    return R.read_replica(spark, root, table, LOYALTY_CARD_ROW_SCHEMA).select(*CARD_COLUMNS)


def card_holders_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live loyalty cards with their live owners, from both replicas."""
    cards = card_replica(spark, data_dir).filter(~F.col("__deleted"))
    owners = customer_replica(spark, data_dir).filter(~F.col("__deleted"))
    return (cards.select("card_id", "tier", "points", "cust_id")
            .join(owners.select("cust_id", "first_name", "last_name"), "cust_id")
            .select("card_id", "tier", "points", "cust_id", "first_name", "last_name"))


def _customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid customer changes, one per (cust_id, lsn): replays and landed copies collapse."""
    v = C.valid_changes(customer_changes(spark, data_dir, dedupe=False))
    img = {f.name: c for f, c in zip(CUSTOMER_ROW_SCHEMA.fields, C.row_image(CUSTOMER_ROW_SCHEMA))}
    rows = v.select(*[img[c] for c in ROW_COLUMNS], F.col("p.op").alias("op"),
                    F.col("p.source.lsn").alias("lsn"), F.col("p.source.ts_ms").alias("src_ms"),
                    "offset", "partition")
    keep = F.max_by(F.struct(*[c for c in rows.columns if c not in ("cust_id", "lsn")]),
                    F.struct("offset", "partition"))
    return (rows.filter(F.col("cust_id").isNotNull()).groupBy("cust_id", "lsn").agg(keep.alias("w"))
            .select("cust_id", "lsn", "w.*"))


def customer_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 customer dimension: one row per version, valid until the key's next change."""
    ch = checkpointed(_customer_versions(spark, data_dir))
    nb = with_neighbors(ch, ["cust_id"], "lsn", ["src_ms"])
    out = nb.filter(F.col("op").isin(C.UPSERT_OPS)).select(
        "cust_id", F.col("lsn").alias("version_lsn"), *CUSTOMER_ATTRIBUTES, PREFERRED_CHANNEL,
        F.timestamp_millis("src_ms").alias("valid_from"),
        F.timestamp_millis(F.col("_next.src_ms")).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"))
    return out


def customer_point_in_time(spark: SparkSession, data_dir: str,
                           at: dt.datetime | None = None) -> DataFrame:
    """The customer table as it stood at ``at`` (default: the middle of the feed's time span).

    Changes committed after ``at`` are filtered out before the newest-wins
    aggregation, so they can never affect the result.
    """
    ch = C.valid_changes(customer_changes(spark, data_dir, dedupe=False))
    if at is None:
        span = ch.agg(F.min("p.source.ts_ms").alias("lo"), F.max("p.source.ts_ms").alias("hi")).first()
        cut_ms = (span["lo"] + span["hi"]) // 2
    else:
        cut_ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    ch = ch.filter(F.col("p.source.ts_ms") <= F.lit(cut_ms))
    row = F.struct(*C.row_image(CUSTOMER_ROW_SCHEMA), F.col("p.op").alias("_op"))
    keyed = ch.withColumn("_k", F.when(F.col("p.op") == "d", F.col("p.before.cust_id"))
                          .otherwise(F.col("p.after.cust_id")))
    latest = (keyed.filter(F.col("_k").isNotNull()).groupBy("_k")
              .agg(F.max_by(row, F.struct(F.col("p.source.lsn"), F.col("offset"))).alias("w"))
              .select("w.*"))
    return latest.filter(F.col("_op") != "d").select(
        "cust_id", *CUSTOMER_ATTRIBUTES, PREFERRED_CHANNEL)


def _changes_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid changes of both topics, one per (topic, key, lsn): replays and landed copies count once."""
    s = _source_columns(_records(spark, data_dir, dedupe=False)).filter(F.col("op").isin(C.OPS))
    return s.withColumn("lsn", F.col("s.lsn")).dropDuplicates(["topic", "key", "lsn"])


def cdc_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source transaction: commit time, change counts by op and the tables touched."""
    ch = _changes_by_id(spark, data_dir)
    return ch.groupBy(F.col("s.txId").alias("tx_id")).agg(
        F.timestamp_millis(F.min("s.ts_ms")).alias("commit_ts"),
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "r").alias("reads"),
        F.count_if(F.col("op") == "c").alias("inserts"),
        F.count_if(F.col("op") == "u").alias("updates"),
        F.count_if(F.col("op") == "d").alias("deletes"),
        F.array_sort(F.collect_set("s.table")).alias("tables"))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change topic: all records, upserts and deletes (replays count again)."""
    s = _sources(_records(spark, data_dir, dedupe=False))
    return s.groupBy("topic").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("op").isin(C.UPSERT_OPS)).alias("upserts"),
        F.count_if(F.col("op") == "d").alias("deletes"))


def replica_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's initial snapshot with the operational table, key by key."""
    use_utc(spark)
    crm = read_table(spark, data_dir, "crm_customer").select(*CUSTOMER_COLUMNS)
    snap = (C.filter_ops(customer_changes(spark, data_dir, dedupe=False), ["r"])
            .select(*[F.col(f"p.after.{c}").alias(c) for c in CUSTOMER_COLUMNS])
            .filter(F.col("cust_id").isNotNull()).distinct())
    s = snap.select("cust_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("_s"))
    o = crm.select("cust_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("_o"), F.lit(True).alias("_in_crm"))
    j = o.join(s, "cust_id", "full_outer")
    both = F.col("_s").isNotNull() & F.col("_in_crm").isNotNull()
    # One flag per column, combined with max(): bounded per key, and partial before the shuffle.
    flags = [F.max(both & ~F.col(f"_s.{c}").eqNullSafe(F.col(f"_o.{c}"))).alias(c) for c in CUSTOMER_ATTRIBUTES]
    per_key = j.groupBy("cust_id").agg(
        F.max(F.col("_in_crm").isNotNull()).alias("in_crm"), F.count("_s").alias("images"), *flags)
    cols = F.filter(F.array(*[F.when(F.col(c), F.lit(c)) for c in sorted(CUSTOMER_ATTRIBUTES)]),
                    lambda x: x.isNotNull())
    status = (F.when(F.col("images") == 0, F.lit("missing_in_feed"))
              .when(~F.col("in_crm"), F.lit("extra_in_feed"))
              .when((F.col("images") == 1) & (F.size(cols) == 0), F.lit("match"))
              .otherwise(F.lit("differs")))
    return per_key.select("cust_id", status.alias("status"),
                          F.when(status == "differs", cols)
                          .otherwise(F.array().cast("array<string>")).alias("diff_columns"))


def _key_id(key_col: str = "key"):
    payload = F.from_json(F.col(key_col).cast("string"),
                          "payload map<string,bigint>").getField("payload")
    return F.element_at(F.map_values(payload), 1)


def hot_key_changes_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per change topic, the ``top`` keys with the most changes and their share.

    The rank filter plans as a window group limit: each task keeps only its
    local top rows per topic before the shuffle.
    """
    ch = _changes_by_id(spark, data_dir).withColumn("key_id", _key_id())
    per_key = ch.groupBy("topic", "key_id").agg(F.count(F.lit(1)).alias("changes"))
    totals = ch.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("changes").desc(), F.col("key_id").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return (ranked.join(totals, "topic")
            .select("topic", "rank", "key_id", "changes",
                    (F.col("changes") / F.col("_total")).alias("share")))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change topic and UTC day: exact change count and approximate distinct keys."""
    ch = _changes_by_id(spark, data_dir).withColumn("key_id", _key_id())
    day = F.to_date(F.timestamp_millis(F.col("s.ts_ms")))
    return (ch.groupBy("topic", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.approx_count_distinct("key_id", 0.01).alias("distinct_keys")))


def cdc_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change topic: record count and approximate p50/p95/p99 of capture-to-topic lag (ms)."""
    s = _sources(_records(spark, data_dir, dedupe=False)).filter(F.col("s").isNotNull() & F.col("s.ts_ms").isNotNull())
    lag = F.unix_millis(F.col("timestamp")) - F.col("s.ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    return (s.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("topic", "records", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records delivered after a newer (or equal, a replay) change of the same key."""
    s = _sources(_records(spark, data_dir, dedupe=False)).filter(F.col("s").isNotNull())
    s = s.select("topic", "partition", "offset", "key", F.col("s.lsn").alias("lsn"))
    s = checkpointed(s)
    m = with_prior_max(s, ["topic", "partition", "key"], "offset", "lsn")
    late = F.coalesce(F.col("_prior_max") >= F.col("lsn"), F.lit(False))
    per_key = m.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"))
    return per_key.groupBy("topic").agg(
        F.sum("n").alias("records"), F.sum("late").alias("out_of_order"),
        F.count_if(F.col("late") > 0).alias("keys"))


def tombstone_pairing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: deletes not followed by a tombstone and tombstones not following a delete."""
    s = _sources(_records(spark, data_dir, dedupe=False))
    s = s.select("topic", "partition", "offset", "key",
                 (F.coalesce(F.col("op"), F.lit("")) == "d").alias("is_delete"),
                 F.col("_tomb").alias("is_tomb"))
    s = checkpointed(s)
    nb = with_neighbors(s, ["topic", "partition", "key"], "offset", ["is_delete", "is_tomb"])
    orphan_del = F.col("is_delete") & ~F.coalesce(F.col("_next.is_tomb"), F.lit(False))
    orphan_tomb = F.col("is_tomb") & ~F.coalesce(F.col("_prev.is_delete"), F.lit(False))
    return nb.groupBy("topic").agg(
        F.count_if("is_delete").alias("deletes"), F.count_if("is_tomb").alias("tombstones"),
        F.count_if(orphan_del).alias("orphan_deletes"), F.count_if(orphan_tomb).alias("orphan_tombstones"))


SCHEMA_AND_SOURCE = T.StructType([
    T.StructField("schema", C.ROW_SCHEMA_FIELDS["schema"].dataType),
    T.StructField("payload", T.StructType([T.StructField("source", T.StructType([
        T.StructField("ts_ms", T.LongType())]))]))])


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change topic, each distinct row schema with its record count, time range and added fields."""
    recs = _records(spark, data_dir, dedupe=False).filter(F.col("value").isNotNull())
    env = recs.select(*RECORD_ID, typed_json(F.col("value").cast("string"), SCHEMA_AND_SOURCE).alias("_env"))
    fields = F.array_sort(F.transform(C.row_member_fields("_env.schema.fields"), lambda f: f.getField("field")))
    df = distinct_records(env.select(*RECORD_ID, fields.alias("fields"), F.col("_env.payload.source.ts_ms").alias("ts")))
    df = df.filter(F.col("fields").isNotNull())
    g = df.groupBy("topic", "fields").agg(
        F.count(F.lit(1)).alias("records"), F.timestamp_millis(F.min("ts")).alias("first_ts"),
        F.timestamp_millis(F.max("ts")).alias("last_ts"))
    w = Window.partitionBy("topic").orderBy("first_ts", "fields")
    prev = F.lag("fields").over(w)
    return g.select("topic", "fields", "records", "first_ts", "last_ts",
                    F.when(prev.isNull(), F.array().cast("array<string>"))
                    .otherwise(F.array_except("fields", prev)).alias("added"))


def cdc_route_tables(spark: SparkSession, data_dir: str, prefix: str = REPLICA_PREFIX,
                     root: str | None = None) -> DataFrame:
    """Replica table name and required columns per change topic; the tables are created below ``root``."""
    use_utc(spark)
    columns = checkpointed(C.row_columns(read_table(spark, data_dir, "cdc_records")))
    R.create_tables(spark, columns, root or new_run_dir(spark, "replicas"), prefix)
    return C.replica_columns(columns, prefix)


# Reference SQL (DuckDB) for jobs whose result plain SQL states exactly; the
# tests compare the Spark jobs with it over the same Parquet tables.
REPLICA_INCLUDE_LIST_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key, "offset", decode(value) AS v FROM cdc_records),
ch AS (SELECT topic, decode(key) AS k, "offset", v, json_extract_string(v, '$.payload.op') AS op,
              json_extract_string(v, '$.payload.source.schema') AS source_schema,
              json_extract_string(v, '$.payload.source.table') AS source_table,
              CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS lsn
       FROM rec WHERE CASE WHEN v IS NULL THEN false ELSE json_valid(v) END),
ok AS (SELECT *, source_schema = 'datagen' AND source_table = 'customer' AS included
       FROM ch WHERE op IN ('r', 'c', 'u', 'd')),
newest AS (SELECT DISTINCT ON (source_schema, source_table, key_json) source_schema, source_table, op
           FROM (SELECT *, CAST(json_extract(k, '$.payload') AS VARCHAR) AS key_json FROM ok WHERE included)
           ORDER BY source_schema, source_table, key_json, lsn DESC, "offset" DESC),
counts AS (SELECT source_schema, source_table, count(*) FILTER (WHERE op <> 'd') AS live_rows,
                  count(*) FILTER (WHERE op = 'd') AS deleted_rows FROM newest GROUP BY ALL),
names AS (SELECT source_schema, source_table, list_sort(list_distinct(flatten(list(json_keys(
                 CASE WHEN op = 'd' THEN json_extract(v, '$.payload.before')
                      ELSE json_extract(v, '$.payload.after') END))))) AS columns
          FROM ok WHERE included GROUP BY ALL),
tables AS (SELECT source_schema, source_table, included, max(topic) AS topic FROM ok GROUP BY ALL)
SELECT source_schema, source_table, included,
       CASE WHEN included THEN 'debeziumcdc_' || replace(topic, '.', '_') END AS replica_table,
       columns, live_rows, deleted_rows
FROM tables LEFT JOIN names USING (source_schema, source_table) LEFT JOIN counts USING (source_schema, source_table)
"""

CHANGE_COUNTS_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, decode(value) AS v
             FROM cdc_records),
ops AS (SELECT topic, CASE WHEN v IS NOT NULL AND json_valid(v)
                           THEN json_extract_string(v, '$.payload.op') END AS op FROM rec)
SELECT topic, count(*) AS total,
       count(*) FILTER (WHERE op IN ('r', 'c', 'u')) AS upserts,
       count(*) FILTER (WHERE op = 'd') AS deletes
FROM ops GROUP BY topic
"""

CDC_TABLE_FILTER_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
                    decode(value) AS v FROM cdc_records),
src AS (SELECT topic, partition, "offset",
               CASE WHEN v IS NOT NULL AND json_valid(v)
                    THEN json_extract_string(v, '$.payload.source.schema') END AS source_schema,
               CASE WHEN v IS NOT NULL AND json_valid(v)
                    THEN json_extract_string(v, '$.payload.source.table') END AS source_table
        FROM rec)
SELECT * FROM src WHERE source_schema IN ('datagen') AND source_table IN ('customer')
"""

CDC_TRANSACTION_SUMMARY_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key, decode(value) AS v
             FROM cdc_records),
ch AS (SELECT topic, key, json_extract_string(v, '$.payload.op') AS op,
              CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS lsn,
              CAST(json_extract(v, '$.payload.source.txId') AS BIGINT) AS tx_id,
              CAST(json_extract(v, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms,
              json_extract_string(v, '$.payload.source.table') AS tbl
       FROM rec WHERE v IS NOT NULL AND json_valid(v)),
d AS (SELECT DISTINCT ON (topic, key, lsn) * FROM ch WHERE op IN ('r', 'c', 'u', 'd'))
SELECT tx_id, make_timestamp(min(ts_ms) * 1000) AS commit_ts, count(*) AS changes,
       count(*) FILTER (WHERE op = 'r') AS reads, count(*) FILTER (WHERE op = 'c') AS inserts,
       count(*) FILTER (WHERE op = 'u') AS updates, count(*) FILTER (WHERE op = 'd') AS deletes,
       list_sort(list_distinct(list(tbl))) AS tables
FROM d GROUP BY tx_id
"""

HOT_KEY_CHANGES_TOP_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key, decode(value) AS v
             FROM cdc_records),
ch AS (SELECT topic, key, json_extract_string(v, '$.payload.op') AS op,
              CAST(json_extract(v, '$.payload.source.lsn') AS BIGINT) AS lsn
       FROM rec WHERE v IS NOT NULL AND json_valid(v)),
d AS (SELECT DISTINCT ON (topic, key, lsn) topic, key FROM ch WHERE op IN ('r', 'c', 'u', 'd')),
k AS (SELECT topic, CAST(json_extract(decode(key), '$.payload.*')[1] AS BIGINT) AS key_id FROM d),
c AS (SELECT topic, key_id, count(*) AS changes, sum(count(*)) OVER (PARTITION BY topic) AS total
      FROM k GROUP BY topic, key_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY topic ORDER BY changes DESC, key_id) AS INTEGER) AS rank FROM c)
SELECT topic, rank, key_id, changes, changes / total AS share FROM r WHERE rank <= 10
"""



# Reference SQL (DuckDB) for the change-feed jobs; the tests compare the Spark jobs with it.
# The customer changes: one row per record of the customer topic whose value is JSON with an op
# of r, c, u or d; the row image is the after image, or the before image for d.
CUSTOMER_CHANGES_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key,
                    decode(value) AS v
             FROM cdc_records WHERE topic = 'pgfeed.datagen.customer'),
ok AS MATERIALIZED (SELECT * FROM rec WHERE CASE WHEN v IS NULL THEN false ELSE json_valid(v) END),
parsed AS (SELECT *, try(json_extract_string(v, '$.payload.op')) AS op,
                  CASE WHEN try(json_type(v, '$.payload.after.cust_id')) IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(try(json_extract(v, '$.payload.after.cust_id')) AS BIGINT) END AS acid,
                  CASE WHEN try(json_type(v, '$.payload.before.cust_id')) IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(try(json_extract(v, '$.payload.before.cust_id')) AS BIGINT) END AS bcid
           FROM ok),
changes AS (
  SELECT partition, "offset", op,
         TRY_CAST(try(json_extract(v, '$.payload.ts_ms')) AS BIGINT) AS ts_ms,
         TRY_CAST(try(json_extract(v, '$.payload.source.ts_ms')) AS BIGINT) AS src_ms,
         TRY_CAST(try(json_extract(v, '$.payload.source.lsn')) AS BIGINT) AS lsn,
         TRY_CAST(try(json_extract(v, '$.payload.source.txId')) AS BIGINT) AS tx,
         try(json_extract_string(v, '$.payload.source.db')) AS db,
         try(json_extract_string(v, '$.payload.source.table')) AS tbl,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.first_name'))
              ELSE try(json_extract_string(v, '$.payload.after.first_name')) END AS first_name,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.last_name'))
              ELSE try(json_extract_string(v, '$.payload.after.last_name')) END AS last_name,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.street_address'))
              ELSE try(json_extract_string(v, '$.payload.after.street_address')) END AS street_address,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.city'))
              ELSE try(json_extract_string(v, '$.payload.after.city')) END AS city,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.state'))
              ELSE try(json_extract_string(v, '$.payload.after.state')) END AS state,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.zip_code'))
              ELSE try(json_extract_string(v, '$.payload.after.zip_code')) END AS zip_code,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.home_phone'))
              ELSE try(json_extract_string(v, '$.payload.after.home_phone')) END AS home_phone,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.mobile'))
              ELSE try(json_extract_string(v, '$.payload.after.mobile')) END AS mobile,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.email'))
              ELSE try(json_extract_string(v, '$.payload.after.email')) END AS email,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.ssn'))
              ELSE try(json_extract_string(v, '$.payload.after.ssn')) END AS ssn,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.job_title'))
              ELSE try(json_extract_string(v, '$.payload.after.job_title')) END AS job_title,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.create_date'))
              ELSE try(json_extract_string(v, '$.payload.after.create_date')) END AS create_date,
         CASE WHEN op = 'd' THEN try(json_extract_string(v, '$.payload.before.preferred_channel'))
              ELSE try(json_extract_string(v, '$.payload.after.preferred_channel')) END AS preferred_channel,
         CASE WHEN op = 'd' THEN bcid ELSE acid END AS cust_id
  FROM parsed WHERE op IN ('r', 'c', 'u', 'd'))
"""

CDC_UNWRAP_SQL = CUSTOMER_CHANGES_SQL + """
SELECT partition, "offset", first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date, cust_id,
       preferred_channel, op AS __op, tbl AS __table, make_timestamp(src_ms * 1000) AS __source_ts_ms,
       db AS __db, op = 'd' AS __deleted
FROM changes
"""

CDC_HISTORY_SQL = CUSTOMER_CHANGES_SQL + """
SELECT op AS type, ts_ms AS event_ts, CAST(tx AS VARCHAR) AS tx_id,
       first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date, cust_id
FROM changes
"""

CUSTOMER_REPLICA_SQL = CUSTOMER_CHANGES_SQL + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY lsn DESC NULLS LAST,
                                          "offset" DESC, partition DESC) AS rn
             FROM changes WHERE cust_id IS NOT NULL)
SELECT first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date, cust_id,
       preferred_channel, op AS __op, tbl AS __table, make_timestamp(src_ms * 1000) AS __source_ts_ms,
       db AS __db, op = 'd' AS __deleted, lsn AS __lsn
FROM ranked WHERE rn = 1
"""

HISTORY_TO_CURRENT_SQL = CUSTOMER_CHANGES_SQL + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY lsn DESC NULLS LAST,
                                          "offset" DESC, partition DESC) AS rn
             FROM changes WHERE cust_id IS NOT NULL)
SELECT first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date, cust_id
FROM ranked WHERE rn = 1 AND op <> 'd'
"""

CUSTOMER_SCD2_HISTORY_SQL = CUSTOMER_CHANGES_SQL + """
, versions AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id, lsn
                                                           ORDER BY "offset" DESC, partition DESC) AS rn
                              FROM changes WHERE cust_id IS NOT NULL) WHERE rn = 1),
linked AS (SELECT *, lead(src_ms) OVER (PARTITION BY cust_id ORDER BY lsn) AS next_ms,
                  lead(lsn) OVER (PARTITION BY cust_id ORDER BY lsn) AS next_lsn
           FROM versions)
SELECT cust_id, lsn AS version_lsn, first_name, last_name, street_address, city, state, zip_code,
       home_phone, mobile, email, ssn, job_title, create_date, preferred_channel,
       make_timestamp(src_ms * 1000) AS valid_from, make_timestamp(next_ms * 1000) AS valid_to,
       next_lsn IS NULL AS is_current
FROM linked WHERE op IN ('r', 'c', 'u')
"""

CUSTOMER_POINT_IN_TIME_SQL = CUSTOMER_CHANGES_SQL + """
, cut AS (SELECT (min(src_ms) + max(src_ms)) // 2 AS t FROM changes),
ranked AS (SELECT c.*, row_number() OVER (PARTITION BY cust_id ORDER BY lsn DESC NULLS LAST,
                                          "offset" DESC) AS rn
           FROM changes c JOIN cut ON c.src_ms <= cut.t WHERE c.cust_id IS NOT NULL)
SELECT cust_id, first_name, last_name, street_address, city, state, zip_code, home_phone, mobile,
       email, ssn, job_title, create_date, preferred_channel
FROM ranked WHERE rn = 1 AND op <> 'd'
"""

CDC_DECODE_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", decode(value) AS raw
             FROM cdc_records WHERE topic = 'pgfeed.datagen.customer' AND value IS NOT NULL),
guarded AS MATERIALIZED (SELECT partition, "offset",
                                CASE WHEN json_valid(raw) THEN raw END AS v FROM rec)
SELECT partition, "offset",
         try(json_extract_string(v, '$.payload.op')) AS op,
         TRY_CAST(try(json_extract(v, '$.payload.ts_ms')) AS BIGINT) AS ts_ms,
         try(json_extract_string(v, '$.payload.before.first_name')) AS before_first_name,
         try(json_extract_string(v, '$.payload.before.last_name')) AS before_last_name,
         try(json_extract_string(v, '$.payload.before.street_address')) AS before_street_address,
         try(json_extract_string(v, '$.payload.before.city')) AS before_city,
         try(json_extract_string(v, '$.payload.before.state')) AS before_state,
         try(json_extract_string(v, '$.payload.before.zip_code')) AS before_zip_code,
         try(json_extract_string(v, '$.payload.before.home_phone')) AS before_home_phone,
         try(json_extract_string(v, '$.payload.before.mobile')) AS before_mobile,
         try(json_extract_string(v, '$.payload.before.email')) AS before_email,
         try(json_extract_string(v, '$.payload.before.ssn')) AS before_ssn,
         try(json_extract_string(v, '$.payload.before.job_title')) AS before_job_title,
         try(json_extract_string(v, '$.payload.before.create_date')) AS before_create_date,
         CASE WHEN try(json_type(v, '$.payload.before.cust_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(v, '$.payload.before.cust_id')) AS BIGINT) END AS before_cust_id,
         try(json_extract_string(v, '$.payload.before.preferred_channel')) AS before_preferred_channel,
         try(json_extract_string(v, '$.payload.after.first_name')) AS after_first_name,
         try(json_extract_string(v, '$.payload.after.last_name')) AS after_last_name,
         try(json_extract_string(v, '$.payload.after.street_address')) AS after_street_address,
         try(json_extract_string(v, '$.payload.after.city')) AS after_city,
         try(json_extract_string(v, '$.payload.after.state')) AS after_state,
         try(json_extract_string(v, '$.payload.after.zip_code')) AS after_zip_code,
         try(json_extract_string(v, '$.payload.after.home_phone')) AS after_home_phone,
         try(json_extract_string(v, '$.payload.after.mobile')) AS after_mobile,
         try(json_extract_string(v, '$.payload.after.email')) AS after_email,
         try(json_extract_string(v, '$.payload.after.ssn')) AS after_ssn,
         try(json_extract_string(v, '$.payload.after.job_title')) AS after_job_title,
         try(json_extract_string(v, '$.payload.after.create_date')) AS after_create_date,
         CASE WHEN try(json_type(v, '$.payload.after.cust_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(v, '$.payload.after.cust_id')) AS BIGINT) END AS after_cust_id,
         try(json_extract_string(v, '$.payload.after.preferred_channel')) AS after_preferred_channel,
         TRY_CAST(try(json_extract(v, '$.payload.source.ts_ms')) AS BIGINT) AS source_ts_ms,
         try(json_extract_string(v, '$.payload.source.db')) AS source_db,
         try(json_extract_string(v, '$.payload.source.schema')) AS source_schema,
         try(json_extract_string(v, '$.payload.source.table')) AS source_table,
         TRY_CAST(try(json_extract(v, '$.payload.source.txId')) AS BIGINT) AS tx_id,
         TRY_CAST(try(json_extract(v, '$.payload.source.lsn')) AS BIGINT) AS lsn,
         try(json_extract_string(v, '$.payload.source.snapshot')) AS snapshot
FROM guarded
"""

REPLICA_SNAPSHOT_RECONCILE_SQL = CUSTOMER_CHANGES_SQL + """
, snap AS (SELECT DISTINCT first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date, cust_id
           FROM changes WHERE op = 'r' AND cust_id IS NOT NULL),
keys AS (SELECT cust_id FROM crm_customer UNION SELECT cust_id FROM snap),
pairs AS (SELECT k.cust_id, c.cust_id IS NOT NULL AS in_crm, s.cust_id IS NOT NULL AS in_snap,
                 list_value(
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.first_name IS DISTINCT FROM c.first_name THEN 'first_name' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.last_name IS DISTINCT FROM c.last_name THEN 'last_name' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.street_address IS DISTINCT FROM c.street_address THEN 'street_address' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.city IS DISTINCT FROM c.city THEN 'city' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.state IS DISTINCT FROM c.state THEN 'state' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.zip_code IS DISTINCT FROM c.zip_code THEN 'zip_code' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.home_phone IS DISTINCT FROM c.home_phone THEN 'home_phone' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.mobile IS DISTINCT FROM c.mobile THEN 'mobile' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.email IS DISTINCT FROM c.email THEN 'email' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.ssn IS DISTINCT FROM c.ssn THEN 'ssn' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.job_title IS DISTINCT FROM c.job_title THEN 'job_title' END,
                   CASE WHEN s.cust_id IS NOT NULL AND c.cust_id IS NOT NULL
                        AND s.create_date IS DISTINCT FROM c.create_date THEN 'create_date' END) AS d
          FROM keys k LEFT JOIN crm_customer c USING (cust_id) LEFT JOIN snap s USING (cust_id)),
per AS (SELECT cust_id, bool_or(in_crm) AS in_crm, count(*) FILTER (WHERE in_snap) AS images,
               list_sort(list_distinct(flatten(list(list_filter(d, lambda x: x IS NOT NULL))))) AS cols
        FROM pairs GROUP BY cust_id)
SELECT cust_id,
       CASE WHEN images = 0 THEN 'missing_in_feed' WHEN NOT in_crm THEN 'extra_in_feed'
            WHEN images = 1 AND len(cols) = 0 THEN 'match' ELSE 'differs' END AS status,
       CASE WHEN images > 0 AND in_crm AND NOT (images = 1 AND len(cols) = 0) THEN cols
            ELSE CAST([] AS VARCHAR[]) END AS diff_columns
FROM per
"""

# The loyalty-card changes, as CTEs to place after a WITH (or after other CTEs).
CARD_CHANGES_CTES = """
card_rec AS (SELECT DISTINCT ON (topic, partition, "offset") partition, "offset", decode(value) AS v
             FROM cdc_records WHERE topic = 'pgfeed.datagen.loyalty_card'),
card_ok AS MATERIALIZED (SELECT * FROM card_rec WHERE CASE WHEN v IS NULL THEN false ELSE json_valid(v) END),
card_parsed AS (SELECT *, try(json_extract_string(v, '$.payload.op')) AS op,
                       CASE WHEN try(json_extract_string(v, '$.payload.op')) = 'd' THEN '$.payload.before'
                            ELSE '$.payload.after' END AS img
                FROM card_ok),
card_changes AS (
  SELECT partition, "offset", op,
         TRY_CAST(try(json_extract(v, '$.payload.source.ts_ms')) AS BIGINT) AS src_ms,
         TRY_CAST(try(json_extract(v, '$.payload.source.lsn')) AS BIGINT) AS lsn,
         try(json_extract_string(v, '$.payload.source.db')) AS db,
         try(json_extract_string(v, '$.payload.source.table')) AS tbl,
         CASE WHEN try(json_type(v, img || '.card_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(v, img || '.card_id')) AS BIGINT) END AS card_id,
         CASE WHEN try(json_type(v, img || '.cust_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(v, img || '.cust_id')) AS BIGINT) END AS cust_id,
         try(json_extract_string(v, img || '.tier')) AS tier,
         CASE WHEN try(json_type(v, img || '.points')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(v, img || '.points')) AS BIGINT) END AS points,
         try(json_extract_string(v, img || '.issued')) AS issued
  FROM card_parsed WHERE op IN ('r', 'c', 'u', 'd')),
card_replica AS (
  SELECT card_id, cust_id, tier, points, issued, op AS __op, tbl AS __table,
         make_timestamp(src_ms * 1000) AS __source_ts_ms, db AS __db, op = 'd' AS __deleted, lsn AS __lsn
  FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY lsn DESC NULLS LAST, "offset" DESC,
                                     partition DESC) AS rn
        FROM card_changes WHERE card_id IS NOT NULL) WHERE rn = 1)
"""

LOYALTY_CARD_REPLICA_SQL = "WITH " + CARD_CHANGES_CTES + """
SELECT * FROM card_replica
"""

CUSTOMER_REPLICA_CTE = """
, customer_replica AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY lsn DESC NULLS LAST,
                                               "offset" DESC, partition DESC) AS rn
                 FROM changes WHERE cust_id IS NOT NULL) WHERE rn = 1)
"""

CARD_HOLDERS_CURRENT_SQL = CUSTOMER_CHANGES_SQL + CUSTOMER_REPLICA_CTE + ", " + CARD_CHANGES_CTES + """
SELECT c.card_id, c.tier, c.points, c.cust_id, o.first_name, o.last_name
FROM card_replica c JOIN customer_replica o ON o.cust_id = c.cust_id AND o.op <> 'd'
WHERE NOT c.__deleted
"""

OUT_OF_ORDER_CHANGES_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, decode(value) AS raw
             FROM cdc_records WHERE value IS NOT NULL),
ok AS MATERIALIZED (SELECT topic, partition, "offset", key, raw AS v FROM rec
                    WHERE CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END),
src AS (SELECT topic, partition, "offset", key,
               TRY_CAST(try(json_extract(v, '$.payload.source.lsn')) AS BIGINT) AS lsn
        FROM ok WHERE try(json_type(v, '$.payload.source')) = 'OBJECT'),
prior AS (SELECT *, max(lsn) OVER (PARTITION BY topic, partition, key ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM src),
flagged AS (SELECT topic, key, coalesce(prior_max >= lsn, false) AS late FROM prior)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE late) AS out_of_order,
       count(DISTINCT key) FILTER (WHERE late) AS keys
FROM flagged GROUP BY topic
"""

TOMBSTONE_PAIRING_CHECK_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key,
                    decode(value) AS raw FROM cdc_records),
ok AS MATERIALIZED (SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN raw END AS v FROM rec),
flags AS (SELECT topic, partition, "offset", key,
                 coalesce(try(json_extract_string(v, '$.payload.op')), '') = 'd' AS is_delete,
                 raw IS NULL AS is_tomb FROM ok),
around AS (SELECT *, lead(is_tomb) OVER w AS next_tomb, lag(is_delete) OVER w AS prev_delete
           FROM flags WINDOW w AS (PARTITION BY topic, partition, key ORDER BY "offset"))
SELECT topic, count(*) FILTER (WHERE is_delete) AS deletes, count(*) FILTER (WHERE is_tomb) AS tombstones,
       count(*) FILTER (WHERE is_delete AND NOT coalesce(next_tomb, false)) AS orphan_deletes,
       count(*) FILTER (WHERE is_tomb AND NOT coalesce(prev_delete, false)) AS orphan_tombstones
FROM around GROUP BY topic
"""

# Row schemas embedded in the change envelopes: per record, the fields (name, type) of the after
# member, or of the before member when after is absent.
EMBEDDED_ROW_FIELDS_CTES = """
erec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", decode(value) AS raw
         FROM cdc_records WHERE value IS NOT NULL),
eok AS MATERIALIZED (SELECT topic, partition, "offset", raw AS v FROM erec
                     WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'),
emembers AS (SELECT topic, partition, "offset",
                    TRY_CAST(try(json_extract(v, '$.payload.source.ts_ms')) AS BIGINT) AS src_ms,
                    try(from_json(json_extract(v, '$.schema.fields'),
                                  '[{"field": "VARCHAR", "fields": [{"field": "VARCHAR", "type": "VARCHAR"}]}]'))
                      AS members
             FROM eok),
erows AS (SELECT topic, partition, "offset", src_ms,
                 coalesce(list_filter(members, lambda m: m.field = 'after')[1].fields,
                          list_filter(members, lambda m: m.field = 'before')[1].fields) AS fields
          FROM emembers)
"""

CDC_ROUTE_TABLES_SQL = "WITH " + EMBEDDED_ROW_FIELDS_CTES + """
, cols AS (SELECT topic, f.field AS "column", arg_max(f.type, ("offset", partition)) AS t
           FROM (SELECT topic, partition, "offset", unnest(fields) AS f FROM erows)
           GROUP BY topic, f.field),
typed AS (SELECT topic, "column",
                 CASE t WHEN 'int8' THEN 'tinyint' WHEN 'int16' THEN 'smallint' WHEN 'int32' THEN 'int'
                        WHEN 'int64' THEN 'bigint' WHEN 'float32' THEN 'float' WHEN 'float64' THEN 'double'
                        WHEN 'boolean' THEN 'boolean' WHEN 'bytes' THEN 'binary' ELSE 'string' END AS column_type
          FROM cols),
meta AS (SELECT DISTINCT c.topic, m."column", m.column_type FROM cols c,
         (VALUES ('__op', 'string'), ('__table', 'string'), ('__source_ts_ms', 'timestamp'),
                 ('__db', 'string'), ('__deleted', 'boolean')) m("column", column_type))
SELECT topic, '""" + REPLICA_PREFIX + """' || replace(topic, '.', '_') AS target_table, "column", column_type
FROM (SELECT * FROM typed UNION ALL SELECT * FROM meta)
"""

SCHEMA_CHANGE_LOG_SQL = "WITH " + EMBEDDED_ROW_FIELDS_CTES + """
, named AS (SELECT topic, src_ms, list_sort(list_transform(fields, lambda f: f.field)) AS fields
            FROM erows WHERE fields IS NOT NULL),
grouped AS (SELECT topic, fields, count(*) AS records, make_timestamp(min(src_ms) * 1000) AS first_ts,
                   make_timestamp(max(src_ms) * 1000) AS last_ts
            FROM named GROUP BY topic, fields),
linked AS (SELECT *, lag(fields) OVER (PARTITION BY topic ORDER BY first_ts, fields) AS prev FROM grouped)
SELECT topic, fields, records, first_ts, last_ts,
       CASE WHEN prev IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter(fields, lambda x: NOT list_contains(prev, x)) END AS added
FROM linked
"""


def card_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loyalty tier: live cards held by live customers, their holders and points.

    Built on the two batch replicas (deleted cards and cards of deleted or
    unknown customers are left out): cards, distinct holders, total, average
    and largest points per tier.
    """
    held = card_holders_current(spark, data_dir)
    return held.groupBy("tier").agg(
        F.count(F.lit(1)).alias("cards"), F.countDistinct("cust_id").alias("holders"),
        F.sum("points").alias("total_points"), F.avg("points").alias("avg_points"),
        F.max("points").alias("max_points"))


CARD_TIER_SUMMARY_SQL = CUSTOMER_CHANGES_SQL + CUSTOMER_REPLICA_CTE + ", " + CARD_CHANGES_CTES + """
, held AS (SELECT c.card_id, c.tier, c.points, c.cust_id
           FROM card_replica c JOIN customer_replica o ON o.cust_id = c.cust_id AND o.op <> 'd'
           WHERE NOT c.__deleted)
SELECT tier, count(*) AS cards, count(DISTINCT cust_id) AS holders, CAST(sum(points) AS BIGINT) AS total_points,
       avg(points) AS avg_points, max(points) AS max_points
FROM held GROUP BY tier
"""
