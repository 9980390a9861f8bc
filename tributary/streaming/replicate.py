"""Replicate a change feed into current-state tables, one per source table.

Each micro-batch is routed by topic: the target table is ``prefix`` plus the
topic with dots as underscores, created when its first change arrives.  Row
columns come from the schema embedded in each envelope, so a column added
upstream simply appears; older rows read null for it.  Values are stored as
sent, as text, beside the type declared with each batch, and take the newest
declared type when read: a type may change at any time, and a value that does
not fit it reads as null but is kept (see :func:`unfit_values`).

All tables share three folders, so a batch is one write however many tables it
touches: ``rows`` (partitioned by batch and table), ``columns`` (the columns
seen, with declared types) and ``sources`` (every source table met, replicated
or not).  Within a batch only the newest change per key is kept, by (source
lsn, offset); reading a table takes the newest row per key across committed
batches.  Newest-wins is idempotent and order-free, so the result is the same
under any batching, replay, duplicate delivery or retried batch; retries also
overwrite their own folder only.  Deleted keys stay as rows flagged
``__deleted``, so a late older update can never bring them back.
:func:`compact_replica` folds the batches of a table when reads grow long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tributary.functions.jsontypes import typed_json
from tributary.operators.cdc import OPS, row_member_fields, topic_table_name
from tributary.schemas import CONNECT_TYPE_TO_SQL, REPLICA_PREFIX
from tributary.streaming import sinks as K
from tributary.streaming.jobs import _trigger, record_stream

SOURCE = T.StructType([T.StructField(name, T.StringType()) for name in ("db", "schema", "table")]
                      + [T.StructField(name, T.LongType()) for name in ("ts_ms", "lsn")])
IMAGE = T.MapType(T.StringType(), T.StringType())
#: The embedded schema stays text: it is most of a change, and the same on nearly all changes of a table.
ENVELOPE = T.StructType([
    T.StructField("schema", T.StructType([T.StructField("fields", T.StringType())])),
    T.StructField("payload", T.StructType([
        T.StructField("before", IMAGE), T.StructField("after", IMAGE),
        T.StructField("source", SOURCE), T.StructField("op", T.StringType())]))])
#: What tells whether a change is wanted, read before the rest of the envelope.
ENVELOPE_HEAD = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("source", SOURCE), T.StructField("op", T.StringType())]))])
#: What that text holds: the members of the envelope, with the columns of the row images.
SCHEMA_MEMBERS = "array<struct<field:string,fields:array<struct<field:string,type:string>>>>"

KEY_PAYLOAD = "payload map<string,string>"
META = ["__op", "__table", "__source_ts_ms", "__db", "__deleted", "__lsn"]
ORDER = ["__lsn", "__offset", "__partition"]


def _listed(column: str, names: Sequence[str] | None):
    return F.lit(True) if names is None else F.coalesce(F.col(column).isin(list(names)), F.lit(False))


def parse_feed(records: DataFrame, prefix: str, schemas: Sequence[str] | None = None,
               tables: Sequence[str] | None = None) -> DataFrame:
    """Valid changes of a mixed feed: source and target table, and for included tables the row,
    the fields of its embedded schema as text and the ordering columns.

    With a list of source ``schemas`` or ``tables``, only the head of each change is
    parsed first, and the rest only where both names are listed.
    """
    value = F.col("value").cast("string")
    target = topic_table_name(prefix, F.col("topic")).alias("target_table")
    kept = ["target_table", "key", "offset", "partition"]
    df = records.select(target, "key", "offset", "partition", value.alias("_value"))
    listed = schemas is not None or tables is not None
    if listed:
        df = (df.select("*", typed_json("_value", ENVELOPE_HEAD).alias("_head"))
              .filter(F.col("_head.payload.op").isin(OPS))
              .select(*kept, "_value", F.col("_head.payload.source").alias("_source")))
        included = _listed("_source.schema", schemas) & _listed("_source.table", tables)
        df = df.withColumn("included", included).withColumn("_value", F.when(F.col("included"), F.col("_value")))
        kept += ["_source", "included"]
    df = df.select(*kept, typed_json("_value", ENVELOPE).alias("_env")).select(
        *kept, F.col("_env.payload").alias("p"), F.col("_env.schema.fields").alias("_fields"))
    if not listed:
        df = df.filter(F.col("p.op").isin(OPS)).withColumn("_source", F.col("p.source")) \
            .withColumn("included", F.lit(True))
    image = F.when(F.col("p.op") == "d", F.col("p.before")).otherwise(F.col("p.after"))
    key = F.to_json(F.from_json(F.col("key").cast("string"), KEY_PAYLOAD).getField("payload"))
    return df.select(
        F.col("_source.schema").alias("source_schema"), F.col("_source.table").alias("source_table"),
        "included", "target_table", key.alias("_key"), image.alias("_row"), "_fields",
        F.col("p.op").alias("__op"), F.col("_source.table").alias("__table"),
        F.timestamp_millis(F.col("_source.ts_ms")).alias("__source_ts_ms"), F.col("_source.db").alias("__db"),
        (F.col("p.op") == "d").alias("__deleted"), F.col("_source.lsn").alias("__lsn"),
        F.col("offset").alias("__offset"), F.col("partition").alias("__partition"))


def _columns_seen(changes: DataFrame) -> DataFrame:
    """Per target table and column: its place, newest declared type, and whether a row image held it.

    A table's changes repeat few schemas and few lists of names, so only the different
    ones are taken apart.
    """
    schemas = (changes.groupBy("target_table", "_fields").agg(F.max("__lsn").alias("__lsn"))
               .select("target_table", "__lsn", F.from_json("_fields", SCHEMA_MEMBERS).alias("_members")))
    fields = schemas.select("target_table", "__lsn", F.posexplode(row_member_fields("_members")).alias("pos", "f"))
    declared = fields.select(
        "target_table", "pos", F.col("f.field").alias("column"), F.lit(False).alias("sent"),
        F.when(F.col("f.type").isNotNull(), F.struct("__lsn", F.col("f.type").alias("type"))).alias("declared"))
    # a change without an embedded schema still shows its fields, of a type yet to be declared
    names = changes.select("target_table", F.map_keys("_row").alias("_names")).distinct()
    sent = names.select("target_table", F.posexplode("_names").alias("pos", "column")).select(
        "target_table", "pos", "column", F.lit(True).alias("sent"))
    return (declared.unionByName(sent, allowMissingColumns=True).groupBy("target_table", "column")
            .agg(F.min("pos").alias("pos"), F.max("declared").alias("declared"), F.max("sent").alias("sent")))


def replicate_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, prefix: str,
                    schemas: Sequence[str] | None = None, tables: Sequence[str] | None = None) -> None:
    """Route one batch of records to its replica tables; skip it if already committed."""
    if K.batch_committed(spark, root, batch_id):
        K.drain(batch)
        return
    # Landed copies are identical rows; the newest-wins aggregation absorbs them.
    parsed = parse_feed(batch, prefix, schemas, tables).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changes = parsed.filter("included")
        best = F.max_by(F.struct("_row", *META, "__offset", "__partition"), F.struct(*ORDER))
        winners = changes.groupBy("target_table", "_key").agg(best.alias("w")).select("target_table", "_key", "w.*")
        K.write_batch(winners.hint("rebalance", "target_table"), f"{root}/rows", batch_id, ["target_table"])
        K.write_batch(_columns_seen(changes).coalesce(1), f"{root}/columns", batch_id)
        sources = parsed.select("source_schema", "source_table", "included",
                                F.when(F.col("included"), F.col("target_table")).alias("target_table")).distinct()
        K.write_batch(sources.coalesce(1), f"{root}/sources", batch_id)
        K.commit_batch(spark, root, batch_id)
    finally:
        parsed.unpersist()


def create_tables(spark: SparkSession, columns: DataFrame, root: str, prefix: str = REPLICA_PREFIX,
                  batch_id: int = 0) -> None:
    """Create the replica table of each topic, or add the columns it lacks, without rows.

    ``columns`` (topic, column, pos, type) are those of :func:`tributary.operators.cdc.row_columns`.
    """
    if K.batch_committed(spark, root, batch_id):
        return
    # any change that declares the column's type later is newer
    declared = F.when(F.col("type").isNotNull(), F.struct(F.lit(-1).cast("bigint").alias("__lsn"), "type"))
    K.write_batch(columns.select(topic_table_name(prefix, F.col("topic")).alias("target_table"), "column", "pos",
                                 declared.alias("declared"), F.lit(False).alias("sent")).coalesce(1),
                  f"{root}/columns", batch_id)
    K.commit_batch(spark, root, batch_id)


def stream_replicate(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                     prefix: str = REPLICA_PREFIX, available_now: bool = False,
                     interval: str = "60 seconds", max_files_per_trigger: int | None = None,
                     table: str | None = "cdc_records", topics: list[str] | None = None,
                     schemas: Sequence[str] | None = None, tables: Sequence[str] | None = None,
                     source_format: str = "parquet", source_options: dict | None = None):
    """Keep replica tables under ``root`` current from the change feed landed in ``source_dir``.

    Only ``topics`` are read if given, else all.  Of those, only source tables whose
    schema and name are on the include lists ``schemas`` and ``tables`` are replicated,
    if given; the others are only reported (see :func:`source_tables`).
    """
    recs = record_stream(spark, source_dir, table, topics, max_files_per_trigger,
                         source_format=source_format, source_options=source_options)

    def run(batch: DataFrame, batch_id: int) -> None:
        replicate_batch(spark, batch, batch_id, root, prefix, schemas, tables)

    w = recs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def _compacted_through(spark: SparkSession, root: str, table: str) -> int | None:
    """The last batch folded into the latest compaction of ``table`` (None if never compacted)."""
    path = f"{root}/compacted/{table}/through"
    if not K._exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("through").alias("t")).first()["t"]


def table_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every replica table's columns: place in the row, SQL type, and whether a row image ever held it.

    A column takes its newest declared type; text where none was ever declared.
    """
    seen = K.read_committed(spark, root, f"{root}/columns", merge_schema=False)
    if seen is None:
        return spark.createDataFrame([], "target_table string, column string, pos int, type string, sent boolean")
    sql_type = F.create_map(*[F.lit(x) for pair in CONNECT_TYPE_TO_SQL.items() for x in pair])
    return (seen.groupBy("target_table", "column")
            .agg(F.min("pos").alias("pos"), F.max("declared").alias("d"), F.max("sent").alias("sent"))
            .select("target_table", "column", "pos",
                    F.coalesce(F.try_element_at(sql_type, F.col("d.type")), F.lit("string")).alias("type"), "sent"))


def _types(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    # one row for each column of the table
    rows = table_columns(spark, root).filter(F.col("target_table") == table).collect()
    if not rows:
        raise ValueError(f"replica table {table} does not exist")
    return {r["column"]: r["type"] for r in sorted(rows, key=lambda r: (r["pos"], r["column"]))}


def _stored_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = K.read_committed(spark, root, f"{root}/rows", merge_schema=False)
    if rows is None:
        return spark.createDataFrame([], (
            "_key string, _row map<string,string>, __op string, __table string, __source_ts_ms timestamp, __db string, "
            "__deleted boolean, __lsn bigint, __offset bigint, __partition int, _batch bigint, target_table string"))
    return rows.withColumn("target_table", F.col("target_table").cast("string"))


def _newest(rows: DataFrame, keys: list[str],
            columns: Sequence[str] = ("_row", *META, "__offset", "__partition")) -> DataFrame:
    """``columns`` of the newest row per key; only these and the order are read and shuffled."""
    best = F.max_by(F.struct(*columns), F.struct(*ORDER))
    return rows.groupBy(*keys).agg(best.alias("w")).select(*keys, "w.*")


def _current_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Newest row per key as a map of texts, ordering columns included."""
    rows = _stored_rows(spark, root).filter(F.col("target_table") == table)
    through = _compacted_through(spark, root, table)
    if through is not None:
        folded = spark.read.parquet(f"{root}/compacted/{table}/rows/through={through}")
        rows = folded.unionByName(rows.filter(F.col(K.BATCH_COL) > through).select(*folded.columns))
    return _newest(rows, ["_key"])


def read_replica(spark: SparkSession, root: str, table: str, expected: T.StructType | None = None) -> DataFrame:
    """Current rows of a replica table: the newest committed row per key, with its metadata.

    Columns of ``expected`` take its types and are null where the table never had them.

    Reads start from the latest compaction, when there is one, and add only
    the batches committed after it.
    """
    if expected is None:
        types = _types(spark, root, table)
    else:
        types = {f.name: f.dataType.simpleString() for f in expected.fields}
    return _current_rows(spark, root, table).select(
        *[F.col("_row")[c].try_cast(t).alias(c) for c, t in types.items()], *META)


def unfit_values(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current values that do not fit their column's type: the row's key, the column and the text sent."""
    unfit = [F.when(F.col("_row")[c].isNotNull() & F.col("_row")[c].try_cast(t).isNull(),
                    F.struct(F.lit(c).alias("column"), F.col("_row")[c].alias("value")))
             for c, t in _types(spark, root, table).items()]
    return (_current_rows(spark, root, table)
            .select("_key", F.explode(F.array_compact(F.array(*unfit))).alias("u")).select("_key", "u.*"))


def source_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every source table met in the feed, and for the included ones the replica's name, columns and row counts."""
    seen = K.read_committed(spark, root, f"{root}/sources", merge_schema=False)
    if seen is None:
        return spark.createDataFrame([], (
            "source_schema string, source_table string, included boolean, replica_table string, "
            "columns array<string>, live_rows bigint, deleted_rows bigint"))
    # one row for each source table, on either side of the joins
    seen = seen.groupBy("source_schema", "source_table").agg(
        F.max("included").alias("included"), F.max("target_table").alias("target_table"))
    columns = (table_columns(spark, root).filter("sent").groupBy("target_table")
               .agg(F.array_sort(F.collect_set("column")).alias("columns")))
    rows = (_newest(_stored_rows(spark, root), ["target_table", "_key"], ["__deleted"]).groupBy("target_table")
            .agg(F.count_if(~F.col("__deleted")).alias("live_rows"), F.count_if("__deleted").alias("deleted_rows")))
    return (seen.join(columns, "target_table", "left").join(rows, "target_table", "left")
            .select("source_schema", "source_table", "included", F.col("target_table").alias("replica_table"),
                    "columns", "live_rows", "deleted_rows"))


def compact_replica(spark: SparkSession, root: str, table: str) -> int:
    """Fold every committed batch of ``table`` into one compacted copy; returns the last batch folded.

    The copy is written under its own folder and only then recorded, so readers
    switch to it atomically; the batch folders stay, and later batches keep
    landing beside it.
    """
    done = K.committed_batches(spark, root).agg(F.max(K.BATCH_COL).alias("b")).first()["b"]
    if done is None:
        raise ValueError("nothing to compact")
    _current_rows(spark, root, table).write.mode("overwrite").parquet(
        f"{root}/compacted/{table}/rows/through={done}")
    spark.createDataFrame([(int(done),)], "through bigint").coalesce(1).write.mode("append").parquet(
        f"{root}/compacted/{table}/through")
    return int(done)
