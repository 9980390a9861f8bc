"""Purchases joined to customers while both arrive, whichever comes first.

Each micro-batch stores its purchases and customers, then writes the joined rows
that it settles: its own purchases with what is known of their customers, and
earlier purchases whose customer is new or has changed.  Reading takes each
purchase's latest row, so a purchase may wait for its customer however long.

Earlier purchases are stored by bucket of their customer, and a batch reads only the
buckets of customers that changed.  Nothing is held in streaming state; a retried
batch overwrites its own folders, and its commit marker comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tributary.functions.jsontypes import typed_json
from tributary.plans.topics import split_txn_records
from tributary.sources.topics import distinct_records
from tributary.streaming import sinks as K
from tributary.streaming.jobs import _trigger, decode_customers, record_stream

#: Folders over which stored purchases are spread by customer.
BUCKETS = 64
SHOWN = ["first_name", "last_name", "state"]
PURCHASE = ["partition", "offset", "transact_id", "cust_id", "amount"]
CUST_ID = T.StructType([T.StructField("cust_id", T.LongType())])


def _bucket(key: str = "cust_id"):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int").alias("_bucket")


def purchases_of(records: DataFrame) -> DataFrame:
    """Good purchase records; cust_id is a JSON integer or a text of digits within 64 bits, else null."""
    good = split_txn_records(records.filter(F.col("value").isNotNull())).filter("good").select(
        "partition", "offset", "transact_id", F.col("cust_id").alias("_text"), "amount")
    number = records.select("partition", "offset", typed_json(F.col("value").cast("string"), CUST_ID).alias("_n"))
    digits = F.when(F.col("_text").rlike("^[0-9]+$"), F.col("_text").try_cast("bigint"))
    return good.join(number.select("partition", "offset", "_n.cust_id"), ["partition", "offset"], "left").select(
        "partition", "offset", "transact_id", F.coalesce("cust_id", digits).alias("cust_id"), "amount")


def newest_customers(rows: DataFrame) -> DataFrame:
    """Per customer, the row with the highest timestamp, then offset, then partition."""
    order = F.struct("timestamp", "offset", "partition")
    return (rows.groupBy("cust_id").agg(F.max_by(F.struct(*SHOWN, "timestamp", "offset", "partition"), order).alias("w"))
            .select("cust_id", "w.*"))


def _written(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What this batch wrote below ``path``: no rows if it had none."""
    folder = f"{path}/{K.BATCH_COL}={batch_id}"
    return spark.read.schema(schema).parquet(folder) if K._exists(spark, folder) else spark.createDataFrame([], schema)


def enrich_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one batch of purchase and customer records and write the joined rows that it settles."""
    if K.batch_committed(spark, root, batch_id):
        K.drain(batch)
        return
    records = distinct_records(batch)
    bought = purchases_of(records.filter(F.col("topic") == "dgTxn")).select(*PURCHASE, _bucket())
    K.write_batch(bought, f"{root}/purchases", batch_id, ["_bucket"])
    people = decode_customers(records.filter(F.col("topic") == "dgCustomer"), ["timestamp", "offset", "partition"])
    people = newest_customers(people.filter(F.col("cust_id").isNotNull()))
    K.write_batch(people, f"{root}/customers", batch_id)

    bought = _written(spark, f"{root}/purchases", batch_id, bought.schema)
    people = _written(spark, f"{root}/customers", batch_id, people.schema)
    before = K.read_committed(spark, root, f"{root}/customers", merge_schema=False)
    known = people.limit(0) if before is None else newest_customers(before)
    now = newest_customers(known.unionByName(people))
    # customers of this batch whose shown columns are not what earlier rows say
    was = known.select("cust_id", F.struct(*SHOWN).alias("_was"))
    changed = (now.join(people.select("cust_id"), "cust_id", "left_semi").join(was, "cust_id", "left")
               .filter(F.col("_was").isNull() | (F.struct(*SHOWN) != F.col("_was"))).select("cust_id", *SHOWN))
    settled = bought.join(now.select("cust_id", *SHOWN), "cust_id", "left").select(*PURCHASE, *SHOWN)
    earlier = K.read_committed(spark, root, f"{root}/purchases", merge_schema=False)
    if earlier is not None:
        # at most BUCKETS numbers, so that only their folders are read
        buckets = [r["_bucket"] for r in changed.select(_bucket()).distinct().collect()]
        again = earlier.filter(F.col("_bucket").isin(buckets)).join(changed, "cust_id")
        settled = settled.unionByName(again.select(*PURCHASE, *SHOWN))
    K.write_batch(settled, f"{root}/joined", batch_id)
    K.commit_batch(spark, root, batch_id)


def enrich_purchases(spark: SparkSession, source_dir: str, root: str, checkpoint: str, available_now: bool = False,
                     interval: str = "60 seconds", max_files_per_trigger: int | None = None,
                     table: str | None = "topic_records", source_format: str = "parquet",
                     source_options: dict | None = None):
    """Keep the purchases below ``root`` joined to their customers, from both live topics."""
    recs = record_stream(spark, source_dir, table, ["dgTxn", "dgCustomer"], max_files_per_trigger,
                         source_format=source_format, source_options=source_options)

    def run(batch: DataFrame, batch_id: int) -> None:
        enrich_batch(spark, batch, batch_id, root)

    w = recs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase record once, with its customer's name and state as far as they are known."""
    rows = K.read_committed(spark, root, f"{root}/joined", merge_schema=False)
    if rows is None:
        return spark.createDataFrame([], "partition int, offset bigint, transact_id string, cust_id bigint, "
                                         "amount double, first_name string, last_name string, state string")
    return K.latest_per_key(rows, ["partition", "offset"])
