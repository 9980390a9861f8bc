"""Erasure of customers who were deleted at the source, from every table that holds their data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.operators import versions as V
from tributary.operators.erase import erase_rows
from tributary.plans import cdc, lake, streams
from tributary.schemas import CUSTOMER_ROW_SCHEMA, REPLICA_PREFIX
from tributary.session import checkpointed, new_run_dir, use_utc
from tributary.streaming import jobs as J
from tributary.streaming import replicate as R
from tributary.streaming import sinks as K

KEY = "cust_id"


def erase_customers(spark: SparkSession, keys: DataFrame, customer: str, history: str, stream: str) -> DataFrame:
    """Erase the customers in ``keys`` and report the rows that each table lost, per customer.

    ``customer`` is the versioned lake table, whose earlier versions lose the rows too;
    ``history`` and ``stream`` are the change history and the streamed customer table.
    A second run removes nothing and reports zeros.  Quarantined lines, which have no
    valid key, and working files below ``spark.checkpoint.dir`` are not searched.
    """
    keys = checkpointed(keys.select(KEY).filter(F.col(KEY).isNotNull()).distinct())
    tables = {"customer_rows": V.read_version(spark, customer, KEY), "history_rows": J.read_history(spark, history),
              "stream_rows": J.read_stream_table(spark, stream)}
    marked = [rows.join(keys, KEY, "left_semi").select(KEY, *[F.lit(int(t == table)).alias(t) for t in tables])
              for table, rows in {**tables, "": keys}.items()]
    report = checkpointed(reduce(DataFrame.unionAll, marked).groupBy(KEY).agg(*[F.sum(t).alias(t) for t in tables]))
    V.erase(spark, customer, KEY, keys)
    for path in (f"{history}/history", f"{stream}/rows"):
        if K._any_batch(spark, path):
            erase_rows(spark.read.parquet(path), path, K.BATCH_COL, KEY, keys)
    return report


def deleted_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per customer whose row was deleted at the source and not inserted again."""
    use_utc(spark)
    run = new_run_dir(spark, "erasure")
    customer = lake.build_customer_lake(spark, data_dir, f"{run}/customer")
    for query in (J.stream_history(spark, data_dir, f"{run}/history", f"{run}/checkpoints/history", available_now=True),
                  J.stream_to_table(spark, data_dir, f"{run}/stream", f"{run}/checkpoints/stream", available_now=True),
                  R.stream_replicate(spark, data_dir, f"{run}/replicas", f"{run}/checkpoints/replicas",
                                     REPLICA_PREFIX, available_now=True)):
        streams._run(query)
    replica = R.read_replica(spark, f"{run}/replicas", f"{REPLICA_PREFIX}pgfeed_datagen_customer",
                             CUSTOMER_ROW_SCHEMA)
    return erase_customers(spark, replica.filter(F.col("__deleted").cast("boolean")), customer,
                           f"{run}/history", f"{run}/stream")


# Reference SQL (DuckDB): what each table holds of the deleted customers before the erasure.
DELETED_CUSTOMER_ERASURE_SQL = f"""
WITH gone AS (SELECT cust_id FROM ({cdc.CUSTOMER_REPLICA_SQL}) WHERE CAST(__deleted AS BOOLEAN)),
c AS (SELECT cust_id, count(*) AS n FROM ({lake.LAKE_CUSTOMER_MERGE_SQL}) GROUP BY cust_id),
h AS (SELECT cust_id, count(*) AS n FROM ({cdc.CDC_HISTORY_SQL}) GROUP BY cust_id),
s AS (SELECT cust_id, count(*) AS n FROM ({streams.CUSTOMER_TOPIC_TO_LAKE_SQL}) GROUP BY cust_id)
SELECT cust_id, coalesce(c.n, 0) AS customer_rows, coalesce(h.n, 0) AS history_rows, coalesce(s.n, 0) AS stream_rows
FROM gone LEFT JOIN c USING (cust_id) LEFT JOIN h USING (cust_id) LEFT JOIN s USING (cust_id)
"""
