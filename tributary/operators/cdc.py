"""Change-data-capture envelopes: decode, filter, flatten, apply and produce.

A change envelope is ``{"schema": ..., "payload": {before, after, source,
op, ts_ms, transaction}}`` with op ``r`` (snapshot read), ``c``, ``u`` or
``d``.  Decoding declares only the payload, so the embedded schema is not
materialised.  A *change frame* is the record columns plus the payload as
struct ``p``.

Ordering: a key's changes are ordered by the source log position
(``p.source.lsn``), ties broken by the record offset.  Newest-wins is a
``max_by`` aggregation, which combines partially on every task, so the
result is the same under any batching, replay or delivery order, and a hot
key never lands whole in one task.
"""

from __future__ import annotations

import json

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tributary.functions.jsontypes import typed_json
from tributary.schemas import (CONNECT_TYPE_TO_SQL, CUSTOMER_COLUMNS,
                               CUSTOMER_ROW_SCHEMA, RECORD_ID, REPLICA_META_COLUMNS, REPLICA_META_TYPES,
                               envelope_payload_schema)

OPS = ["r", "c", "u", "d"]
UPSERT_OPS = ["r", "c", "u"]


def decode_changes(records: DataFrame, row_schema: T.StructType) -> DataFrame:
    """Record columns plus ``p``, the parsed payload (null for tombstones and bad JSON)."""
    env = typed_json(F.col("value").cast("string"), envelope_payload_schema(row_schema))
    return records.select("*", env.alias("_env")).select(*records.columns, F.col("_env.payload").alias("p"))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes with a parsed payload and an op of r, c, u or d (exact match)."""
    return changes.filter(F.col("p.op").isin(OPS))


def filter_ops(changes: DataFrame, ops: list[str]) -> DataFrame:
    """Keep changes whose op is one of ``ops``; a null op never passes."""
    return changes.filter(F.col("p.op").isin(ops))


def row_image(row_schema: T.StructType) -> list[Column]:
    """Row columns from the after image, or the before image for deletes."""
    return [F.when(F.col("p.op") == "d", F.col(f"p.before.{f.name}"))
            .otherwise(F.col(f"p.after.{f.name}")).alias(f.name) for f in row_schema.fields]


def replica_meta() -> list[Column]:
    """The five replica metadata columns: __op, __table, __source_ts_ms (UTC), __db, __deleted."""
    return [F.col("p.op").alias("__op"), F.col("p.source.table").alias("__table"),
            F.timestamp_millis(F.col("p.source.ts_ms")).alias("__source_ts_ms"),
            F.col("p.source.db").alias("__db"), (F.col("p.op") == "d").alias("__deleted")]


def unwrap(changes: DataFrame, row_schema: T.StructType) -> DataFrame:
    """Flatten valid changes to the row plus __op, __table, __source_ts_ms, __db, __deleted."""
    return valid_changes(changes).select("partition", "offset", *row_image(row_schema), *replica_meta())


def history_rows(changes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One audit row per valid customer change: ``keep``, type, event_ts, tx_id and the row image."""
    cols = {f.name: c for f, c in zip(CUSTOMER_ROW_SCHEMA.fields, row_image(CUSTOMER_ROW_SCHEMA))}
    return valid_changes(changes).select(
        *keep, F.col("p.op").alias("type"), F.col("p.ts_ms").alias("event_ts"),
        F.col("p.source.txId").cast("string").alias("tx_id"),
        *[cols[c] for c in CUSTOMER_COLUMNS])


def change_order() -> Column:
    """Newest-first ordering of a key's changes: log position, then record offset."""
    return F.struct(F.col("p.source.lsn").alias("lsn"), F.col("offset"), F.col("partition"))


def apply_changes(changes: DataFrame, row_schema: T.StructType, key: str) -> DataFrame:
    """Current replica rows: the newest valid change per key, deletes kept as flagged rows.

    Columns: the row (after image, before image for deletes), the five
    replica metadata columns and ``__lsn``.
    """
    v = valid_changes(changes)
    row = F.struct(*row_image(row_schema), *replica_meta(), F.col("p.source.lsn").alias("__lsn"))
    keyed = v.withColumn("_k", F.when(F.col("p.op") == "d", F.col(f"p.before.{key}"))
                         .otherwise(F.col(f"p.after.{key}")))
    return (keyed.filter(F.col("_k").isNotNull()).groupBy("_k")
            .agg(F.max_by(row, change_order()).alias("w")).select("w.*"))


def merge_replica(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Fold newer replica rows into a replica: per key the higher (__lsn, __offset) wins.

    Both inputs carry ``__offset``; the union is reduced with one partial
    aggregation, so re-applying rows already present changes nothing.
    """
    both = current.unionByName(incoming, allowMissingColumns=True)
    cols = [c for c in both.columns]
    return (both.groupBy(key)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]),
                          F.struct("__lsn", "__offset")).alias("w"))
            .select(key, "w.*").select(*cols))


def snapshot_changes(rows: DataFrame, db: str = "datagen", schema: str = "datagen",
                     table: str = "customer", lsn: Column | None = None,
                     ts_ms: Column | None = None) -> DataFrame:
    """Each existing row as an ``r`` change, all at one log position and capture time."""
    ts = ts_ms if ts_ms is not None else F.unix_millis(F.current_timestamp())
    pos = lsn if lsn is not None else ts
    return rows.select(*rows.columns, F.lit("r").alias("op"), F.lit(db).alias("source_db"),
                       F.lit(schema).alias("source_schema"), F.lit(table).alias("source_table"),
                       pos.cast("bigint").alias("lsn"), ts.cast("bigint").alias("ts_ms"))


# Spark types written into an embedded schema, by connector type name.
_SPARK_TO_CONNECT = {T.ByteType(): "int8", T.ShortType(): "int16", T.IntegerType(): "int32",
                     T.LongType(): "int64", T.FloatType(): "float32", T.DoubleType(): "float64",
                     T.BooleanType(): "boolean", T.StringType(): "string", T.BinaryType(): "bytes"}


def _connect_type(dt: T.DataType) -> str:
    return _SPARK_TO_CONNECT.get(dt, "string")


def connect_schema_json(row_schema: T.StructType, name: str, key: str) -> tuple[str, str]:
    """The embedded key and value schemas of an envelope, as JSON text."""
    fields = [{"type": _connect_type(f.dataType), "optional": f.name != key, "field": f.name}
              for f in row_schema.fields]
    row = {"type": "struct", "fields": fields, "optional": True, "name": f"{name}.Value"}
    source = {"type": "struct", "optional": False, "field": "source", "fields": [
        {"type": "string", "optional": False, "field": "db"},
        {"type": "string", "optional": False, "field": "schema"},
        {"type": "string", "optional": False, "field": "table"},
        {"type": "int64", "optional": True, "field": "lsn"},
        {"type": "int64", "optional": False, "field": "ts_ms"}]}
    value = {"type": "struct", "optional": False, "name": f"{name}.Envelope", "fields": [
        dict(row, field="before"), dict(row, field="after"), source,
        {"type": "string", "optional": False, "field": "op"},
        {"type": "int64", "optional": True, "field": "ts_ms"}]}
    keyf = [f for f in fields if f["field"] == key]
    key_schema = {"type": "struct", "fields": keyf, "optional": False, "name": f"{name}.Key"}
    return json.dumps(key_schema, separators=(",", ":")), json.dumps(value, separators=(",", ":"))


def encode_envelopes(changes: DataFrame, row_schema: T.StructType, key: str,
                     topic: str) -> DataFrame:
    """Change rows (row columns, op, source_*, lsn, ts_ms) as key/value envelope records.

    Nulls are written explicitly, so decoding returns every value, nulls included.
    """
    key_schema, value_schema = connect_schema_json(row_schema, topic, key)
    opts = {"ignoreNullFields": "false"}
    row = F.struct(*[F.col(f.name) for f in row_schema.fields])
    null_row = F.lit(None).cast(row_schema)
    payload = F.struct(
        F.when(F.col("op") == "d", row).otherwise(null_row).alias("before"),
        F.when(F.col("op") != "d", row).otherwise(null_row).alias("after"),
        F.struct(F.col("source_db").alias("db"), F.col("source_schema").alias("schema"),
                 F.col("source_table").alias("table"), F.col("lsn"), F.col("ts_ms")).alias("source"),
        F.col("op"), F.col("ts_ms"))
    value = F.concat(F.lit('{"schema":' + value_schema + ',"payload":'), F.to_json(payload, opts), F.lit("}"))
    keyv = F.concat(F.lit('{"schema":' + key_schema + ',"payload":'),
                    F.to_json(F.struct(F.col(key)), opts), F.lit("}"))
    return changes.select(keyv.cast("binary").alias("key"), value.cast("binary").alias("value"),
                          F.lit(topic).alias("topic"))


def diff_states(old: DataFrame, new: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Net c/u/d changes between two keyed table states; unchanged keys give no row.

    A full outer join on the key: both sides shuffle once by key.  Nulls
    compare equal to each other and text compares exactly.
    """
    o = old.select(key, F.struct(*attributes).alias("_o"))
    n = new.select(key, F.struct(*attributes).alias("_n"))
    j = o.join(n, key, "full_outer")
    op = (F.when(F.col("_o").isNull(), F.lit("c")).when(F.col("_n").isNull(), F.lit("d"))
          .when(~F.col("_o").eqNullSafe(F.col("_n")), F.lit("u")))
    return (j.withColumn("op", op).filter(F.col("op").isNotNull())
            .select(key, "op", *[F.col(f"_n.{a}").alias(a) for a in attributes]))


def topic_table_name(prefix: str, topic: Column) -> Column:
    """Replica table name: prefix plus the topic with every '.' turned into '_'."""
    return F.concat(F.lit(prefix), F.regexp_replace(topic, r"\.", "_"))


ROW_SCHEMA_FIELDS = T.StructType([T.StructField("schema", T.StructType([
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("field", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("field", T.StringType()),
            T.StructField("type", T.StringType())])))])))]))])


def row_member_fields(members) -> Column:
    """Fields (name, type) of the row member (after, else before) of an embedded value schema."""
    m = F.col(members) if isinstance(members, str) else members
    after = F.filter(m, lambda f: f.getField("field") == "after")
    before = F.filter(m, lambda f: f.getField("field") == "before")
    return F.coalesce(F.get(after, 0), F.get(before, 0)).getField("fields")


def row_columns(records: DataFrame) -> DataFrame:
    """Per topic: each column of its row, its place and its type in the embedded schemas.

    All records count, so a column added mid-feed appears.  For a column seen with
    several types, the newest record's type is used.  Landed copies are identical,
    so the aggregation absorbs them.
    """
    parsed = records.filter(F.col("value").isNotNull()).select(
        *RECORD_ID, typed_json(F.col("value").cast("string"), ROW_SCHEMA_FIELDS).alias("_s"))
    fields = parsed.select(*RECORD_ID, F.posexplode(row_member_fields("_s.schema.fields")).alias("pos", "f"))
    return (fields.groupBy("topic", F.col("f.field").alias("column"))
            .agg(F.min("pos").alias("pos"), F.max_by(F.col("f.type"), F.struct("offset", "partition")).alias("type")))


def replica_columns(columns: DataFrame, prefix: str) -> DataFrame:
    """Per topic: target table name and the columns its replica must have, with SQL types.

    ``columns`` are those of :func:`row_columns`; the five replica metadata columns are added.
    """
    mapping = F.create_map(*[x for k, v in CONNECT_TYPE_TO_SQL.items() for x in (F.lit(k), F.lit(v))])
    cols = columns.select("topic", "column", F.coalesce(F.try_element_at(mapping, F.col("type")), F.lit("string"))
                          .alias("column_type"))
    meta = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(REPLICA_META_TYPES[c]).alias("column_type"))
                     for c in REPLICA_META_COLUMNS])
    topics = cols.select("topic").distinct()
    metas = topics.select("topic", F.explode(meta).alias("m")).select("topic", "m.column", "m.column_type")
    return (cols.unionByName(metas)
            .select("topic", topic_table_name(prefix, F.col("topic")).alias("target_table"),
                    "column", "column_type"))


__all__ = ["apply_changes", "decode_changes", "diff_states",
           "encode_envelopes", "filter_ops", "history_rows",
           "merge_replica", "replica_columns", "row_columns", "row_member_fields", "snapshot_changes", "topic_table_name", "unwrap",
           "valid_changes"]
