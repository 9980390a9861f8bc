"""Schemas of the operational customer table, purchases, topics and change envelopes."""

from __future__ import annotations

from pyspark.sql import types as T

# Customer attribute columns in the lake table's order; cust_id comes last.
CUSTOMER_ATTRIBUTES = [
    "first_name", "last_name", "street_address", "city", "state", "zip_code",
    "home_phone", "mobile", "email", "ssn", "job_title", "create_date",
]
CUSTOMER_COLUMNS = CUSTOMER_ATTRIBUTES + ["cust_id"]

# The operational table's varchar limits: 50 characters, except these two.
CUSTOMER_MAX_LENGTH = {name: 50 for name in CUSTOMER_ATTRIBUTES}
CUSTOMER_MAX_LENGTH["street_address"] = 100
CUSTOMER_MAX_LENGTH["ssn"] = 25

# Column added upstream part-way through the change feed.
PREFERRED_CHANNEL = "preferred_channel"

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CUSTOMER_ATTRIBUTES]
    + [T.StructField("cust_id", T.LongType())])

# Purchase columns in the lake transactions table's order; amount is text there.
PURCHASE_COLUMNS = ["transact_id", "transaction_date", "item_desc", "barcode",
                    "category", "amount", "cust_id"]
PURCHASE_TEXT_FIELDS = ["transact_id", "transaction_date", "item_desc", "barcode", "category"]

# The transaction stream's declared schema: amount a double, cust_id text.
TXN_STREAM_SCHEMA = T.StructType([
    T.StructField("transact_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("barcode", T.StringType()),
    T.StructField("item_desc", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("cust_id", T.StringType()),
])

# A topic read as rows: the columns of Spark's Kafka source.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_ID = ["topic", "partition", "offset"]

SOURCE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("txId", T.LongType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("xmin", T.LongType()),
])

TRANSACTION_BLOCK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("total_order", T.LongType()),
    T.StructField("data_collection_order", T.LongType()),
])

CUSTOMER_ROW_SCHEMA = T.StructType(
    CUSTOMER_SCHEMA.fields + [T.StructField(PREFERRED_CHANNEL, T.StringType())])

LOYALTY_CARD_ROW_SCHEMA = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("tier", T.StringType()),
    T.StructField("points", T.LongType()),
    T.StructField("issued", T.StringType()),
])


def payload_schema(row_schema: T.StructType) -> T.StructType:
    """The envelope's payload for one row schema.

    Only the payload is declared: the embedded ``schema`` member is never
    needed for typed decoding, and leaving it out spares the parser the work.
    """
    return T.StructType([
        T.StructField("before", row_schema),
        T.StructField("after", row_schema),
        T.StructField("source", SOURCE_SCHEMA),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", TRANSACTION_BLOCK_SCHEMA),
    ])


def envelope_payload_schema(row_schema: T.StructType) -> T.StructType:
    """The envelope with only its payload declared (see :func:`payload_schema`)."""
    return T.StructType([T.StructField("payload", payload_schema(row_schema))])


# Default prefix of replica table names: the replica of topic a.b.c is <prefix>a_b_c.
REPLICA_PREFIX = "debeziumcdc_"

# Replica metadata columns added to every replicated row.
REPLICA_META_COLUMNS = ["__op", "__table", "__source_ts_ms", "__db", "__deleted"]
REPLICA_META_TYPES = {"__op": "string", "__table": "string", "__source_ts_ms": "timestamp",
                      "__db": "string", "__deleted": "boolean"}

# Types of the embedded connector schema mapped to Spark SQL type names.
CONNECT_TYPE_TO_SQL = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint",
    "float32": "float", "float64": "double", "boolean": "boolean", "string": "string",
    "bytes": "binary",
}
