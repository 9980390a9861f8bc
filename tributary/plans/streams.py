"""Streaming jobs run to completion over a data folder.

Each function starts its stream over the landed record table with an
``available now`` trigger, which processes everything present and stops,
then reads the sink back.  Checkpoints and sinks go to a fresh run folder
under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tributary.schemas import (CUSTOMER_COLUMNS, CUSTOMER_ROW_SCHEMA, CUSTOMER_SCHEMA, PREFERRED_CHANNEL,
                               REPLICA_PREFIX, TXN_STREAM_SCHEMA)
from tributary.session import new_run_dir, use_utc
from tributary.streaming import enrich as E
from tributary.streaming import jobs as J
from tributary.streaming import replicate as R


REPLICA_COLUMNS = CUSTOMER_COLUMNS + [PREFERRED_CHANNEL, "__op", "__table", "__source_ts_ms", "__db",
                                     "__deleted", "__lsn"]


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    query.stop()
    if error is not None:
        raise error


def customer_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream_customer table after streaming the dgCustomer topic from its earliest offset."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(J.stream_to_table(spark, data_dir, f"{run}/stream_customer", f"{run}/checkpoint",
                           available_now=True))
    return J.read_stream_table(spark, f"{run}/stream_customer")


def customer_topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every micro-batch of the decoded dgCustomer stream, as exposed by the preview."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(J.stream_preview(spark, data_dir, f"{run}/checkpoint", "dgCustomer", f"{run}/preview",
                          available_now=True))
    return J.read_preview(spark, f"{run}/preview", CUSTOMER_SCHEMA)


def txn_topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every micro-batch of the decoded dgTxn stream, as exposed by the preview."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(J.stream_preview(spark, data_dir, f"{run}/checkpoint", "dgTxn", f"{run}/preview",
                          available_now=True))
    return J.read_preview(spark, f"{run}/preview", TXN_STREAM_SCHEMA)


def cdc_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The append-only customer history table after streaming the whole change feed."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(J.stream_history(spark, data_dir, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return J.read_history(spark, f"{run}/sink")


def cdc_replica_stream(spark: SparkSession, data_dir: str, prefix: str = REPLICA_PREFIX) -> DataFrame:
    """The customer replica after streaming the whole change feed into replica tables."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(R.stream_replicate(spark, data_dir, f"{run}/replicas", f"{run}/checkpoint", prefix,
                            available_now=True))
    rep = R.read_replica(spark, f"{run}/replicas", f"{prefix}pgfeed_datagen_customer", CUSTOMER_ROW_SCHEMA)
    return rep.select(*REPLICA_COLUMNS)


def replica_include_list_stream(spark: SparkSession, data_dir: str, schemas: Sequence[str] = ("datagen",),
                                tables: Sequence[str] = ("customer",), prefix: str = REPLICA_PREFIX) -> DataFrame:
    """Every source table of the feed, and the replicas of those on the include lists.

    Changes of other tables are told by their head alone and never stored.
    """
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(R.stream_replicate(spark, data_dir, f"{run}/replicas", f"{run}/checkpoint", prefix,
                            available_now=True, schemas=schemas, tables=tables))
    return R.source_tables(spark, f"{run}/replicas")


def purchase_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases of the live topic with their customer's name and state, whichever arrived first."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(E.enrich_purchases(spark, data_dir, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return E.read_enriched(spark, f"{run}/sink")


def change_rate_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct changes and deletes per source table and commit minute, from the streamed feed."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(J.change_rate_per_minute(spark, data_dir, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return J.read_counts(spark, f"{run}/sink", ["source_table", "minute"],
                         ["source_table", "minute", "changes", "deletes"])


def purchases_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good purchases and their amount per transaction hour, from the streamed dgTxn topic."""
    use_utc(spark)
    run = new_run_dir(spark, "stream")
    _run(J.purchases_per_hour(spark, data_dir, f"{run}/sink", f"{run}/checkpoint", available_now=True))
    return J.read_counts(spark, f"{run}/sink", ["hour"], ["hour", "purchases", "amount_sum"])


# Reference SQL (DuckDB) for the streaming jobs' final results; the tests compare with it.
DECODED_TOPIC_CTE = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", decode(value) AS raw
             FROM topic_records),
objs AS MATERIALIZED (SELECT topic, partition, "offset", raw,
                             CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT'
                                  THEN raw END AS v
                      FROM rec)
"""

CUSTOMER_TOPIC_TO_LAKE_SQL = DECODED_TOPIC_CTE + """
SELECT
         CASE WHEN try(json_type(v, '$.first_name')) = 'VARCHAR' THEN try(json_extract_string(v, '$.first_name'))
              WHEN try(json_type(v, '$.first_name')) <> 'NULL' THEN CAST(try(json_extract(v, '$.first_name')) AS VARCHAR)
              END AS first_name,
         CASE WHEN try(json_type(v, '$.last_name')) = 'VARCHAR' THEN try(json_extract_string(v, '$.last_name'))
              WHEN try(json_type(v, '$.last_name')) <> 'NULL' THEN CAST(try(json_extract(v, '$.last_name')) AS VARCHAR)
              END AS last_name,
         CASE WHEN try(json_type(v, '$.street_address')) = 'VARCHAR' THEN try(json_extract_string(v, '$.street_address'))
              WHEN try(json_type(v, '$.street_address')) <> 'NULL' THEN CAST(try(json_extract(v, '$.street_address')) AS VARCHAR)
              END AS street_address,
         CASE WHEN try(json_type(v, '$.city')) = 'VARCHAR' THEN try(json_extract_string(v, '$.city'))
              WHEN try(json_type(v, '$.city')) <> 'NULL' THEN CAST(try(json_extract(v, '$.city')) AS VARCHAR)
              END AS city,
         CASE WHEN try(json_type(v, '$.state')) = 'VARCHAR' THEN try(json_extract_string(v, '$.state'))
              WHEN try(json_type(v, '$.state')) <> 'NULL' THEN CAST(try(json_extract(v, '$.state')) AS VARCHAR)
              END AS state,
         CASE WHEN try(json_type(v, '$.zip_code')) = 'VARCHAR' THEN try(json_extract_string(v, '$.zip_code'))
              WHEN try(json_type(v, '$.zip_code')) <> 'NULL' THEN CAST(try(json_extract(v, '$.zip_code')) AS VARCHAR)
              END AS zip_code,
         CASE WHEN try(json_type(v, '$.home_phone')) = 'VARCHAR' THEN try(json_extract_string(v, '$.home_phone'))
              WHEN try(json_type(v, '$.home_phone')) <> 'NULL' THEN CAST(try(json_extract(v, '$.home_phone')) AS VARCHAR)
              END AS home_phone,
         CASE WHEN try(json_type(v, '$.mobile')) = 'VARCHAR' THEN try(json_extract_string(v, '$.mobile'))
              WHEN try(json_type(v, '$.mobile')) <> 'NULL' THEN CAST(try(json_extract(v, '$.mobile')) AS VARCHAR)
              END AS mobile,
         CASE WHEN try(json_type(v, '$.email')) = 'VARCHAR' THEN try(json_extract_string(v, '$.email'))
              WHEN try(json_type(v, '$.email')) <> 'NULL' THEN CAST(try(json_extract(v, '$.email')) AS VARCHAR)
              END AS email,
         CASE WHEN try(json_type(v, '$.ssn')) = 'VARCHAR' THEN try(json_extract_string(v, '$.ssn'))
              WHEN try(json_type(v, '$.ssn')) <> 'NULL' THEN CAST(try(json_extract(v, '$.ssn')) AS VARCHAR)
              END AS ssn,
         CASE WHEN try(json_type(v, '$.job_title')) = 'VARCHAR' THEN try(json_extract_string(v, '$.job_title'))
              WHEN try(json_type(v, '$.job_title')) <> 'NULL' THEN CAST(try(json_extract(v, '$.job_title')) AS VARCHAR)
              END AS job_title,
         CASE WHEN try(json_type(v, '$.create_date')) = 'VARCHAR' THEN try(json_extract_string(v, '$.create_date'))
              WHEN try(json_type(v, '$.create_date')) <> 'NULL' THEN CAST(try(json_extract(v, '$.create_date')) AS VARCHAR)
              END AS create_date,
         CASE WHEN try(json_type(v, '$.cust_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(v, '$.cust_id')) AS BIGINT) END AS cust_id
FROM objs WHERE topic = 'dgCustomer'
"""

TXN_TOPIC_PREVIEW_SQL = DECODED_TOPIC_CTE + """
SELECT
         CASE WHEN try(json_type(v, '$.transact_id')) = 'VARCHAR' THEN try(json_extract_string(v, '$.transact_id'))
              WHEN try(json_type(v, '$.transact_id')) <> 'NULL' THEN CAST(try(json_extract(v, '$.transact_id')) AS VARCHAR)
              END AS transact_id,
         CASE WHEN try(json_type(v, '$.category')) = 'VARCHAR' THEN try(json_extract_string(v, '$.category'))
              WHEN try(json_type(v, '$.category')) <> 'NULL' THEN CAST(try(json_extract(v, '$.category')) AS VARCHAR)
              END AS category,
         CASE WHEN try(json_type(v, '$.barcode')) = 'VARCHAR' THEN try(json_extract_string(v, '$.barcode'))
              WHEN try(json_type(v, '$.barcode')) <> 'NULL' THEN CAST(try(json_extract(v, '$.barcode')) AS VARCHAR)
              END AS barcode,
         CASE WHEN try(json_type(v, '$.item_desc')) = 'VARCHAR' THEN try(json_extract_string(v, '$.item_desc'))
              WHEN try(json_type(v, '$.item_desc')) <> 'NULL' THEN CAST(try(json_extract(v, '$.item_desc')) AS VARCHAR)
              END AS item_desc,
         CASE WHEN try(json_type(v, '$.amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN TRY_CAST(try(json_extract(v, '$.amount')) AS DOUBLE) END AS amount,
         CASE WHEN try(json_type(v, '$.transaction_date')) = 'VARCHAR' THEN try(json_extract_string(v, '$.transaction_date'))
              WHEN try(json_type(v, '$.transaction_date')) <> 'NULL' THEN CAST(try(json_extract(v, '$.transaction_date')) AS VARCHAR)
              END AS transaction_date,
         CASE WHEN try(json_type(v, '$.cust_id')) = 'VARCHAR' THEN try(json_extract_string(v, '$.cust_id'))
              WHEN try(json_type(v, '$.cust_id')) <> 'NULL' THEN CAST(try(json_extract(v, '$.cust_id')) AS VARCHAR)
              END AS cust_id
FROM objs WHERE topic = 'dgTxn'
"""

TOPIC_QUARANTINE_SPLIT_SQL = DECODED_TOPIC_CTE + """
, flagged AS (SELECT partition, "offset", raw,
                     v IS NOT NULL AND coalesce(try(json_type(v, '$.amount')), 'NULL')
                       IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS good
              FROM objs WHERE topic = 'dgTxn' AND raw IS NOT NULL)
SELECT partition, "offset", good, CASE WHEN NOT good THEN raw END AS bad_text FROM flagged
"""

PURCHASE_ENRICHMENT_SQL = DECODED_TOPIC_CTE + """
, people AS (SELECT DISTINCT ON (cust_id) * FROM (
    SELECT TRY_CAST(try(json_extract(v, '$.cust_id')) AS BIGINT) AS cust_id, r."timestamp" AS ts, o."offset", o.partition,
           json_extract_string(v, '$.first_name') AS first_name, json_extract_string(v, '$.last_name') AS last_name,
           json_extract_string(v, '$.state') AS state
    FROM objs o JOIN (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_records) r
         USING (topic, partition, "offset")
    WHERE topic = 'dgCustomer' AND try(json_type(v, '$.cust_id')) IN ('BIGINT', 'UBIGINT'))
  WHERE cust_id IS NOT NULL ORDER BY cust_id, ts DESC, "offset" DESC, partition DESC),
bought AS (
    SELECT partition, "offset", json_extract_string(v, '$.transact_id') AS transact_id,
           CASE WHEN try(json_type(v, '$.cust_id')) IN ('BIGINT', 'UBIGINT')
                  OR (try(json_type(v, '$.cust_id')) = 'VARCHAR'
                      AND regexp_full_match(json_extract_string(v, '$.cust_id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(v, '$.cust_id') AS BIGINT) END AS cust_id,
           TRY_CAST(try(json_extract(v, '$.amount')) AS DOUBLE) AS amount
    FROM objs WHERE topic = 'dgTxn' AND v IS NOT NULL
      AND coalesce(try(json_type(v, '$.amount')), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT b.partition, b."offset", transact_id, cust_id, amount, first_name, last_name, state
FROM bought b LEFT JOIN people p USING (cust_id)
"""

PURCHASES_PER_HOUR_SQL = DECODED_TOPIC_CTE + """
, good AS (SELECT TRY_CAST(try(json_extract(v, '$.amount')) AS DOUBLE) AS amount,
                  try_strptime(CASE WHEN try(json_type(v, '$.transaction_date')) = 'VARCHAR'
                                    THEN try(json_extract_string(v, '$.transaction_date'))
                                    ELSE CAST(try(json_extract(v, '$.transaction_date')) AS VARCHAR) END,
                               '%Y-%m-%d %H:%M:%S') AS ts
           FROM objs
           WHERE topic = 'dgTxn' AND try(json_type(v, '$.amount')) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT date_trunc('hour', ts) AS hour, count(*) AS purchases, sum(amount) AS amount_sum
FROM good WHERE ts IS NOT NULL GROUP BY 1
"""

CHANGE_RATE_PER_MINUTE_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key, decode(value) AS raw FROM cdc_records),
ok AS MATERIALIZED (SELECT topic, key, raw AS v FROM rec
                    WHERE CASE WHEN raw IS NULL THEN false ELSE json_valid(raw) END),
ch AS (SELECT topic, key, try(json_extract_string(v, '$.payload.op')) AS op,
              TRY_CAST(try(json_extract(v, '$.payload.source.lsn')) AS BIGINT) AS lsn,
              try(json_extract_string(v, '$.payload.source.table')) AS source_table,
              TRY_CAST(try(json_extract(v, '$.payload.source.ts_ms')) AS BIGINT) AS ts_ms
       FROM ok),
d AS (SELECT DISTINCT ON (topic, key, lsn) * FROM ch WHERE op IN ('r', 'c', 'u', 'd'))
SELECT source_table, date_trunc('minute', make_timestamp(ts_ms * 1000)) AS minute, count(*) AS changes,
       count(*) FILTER (WHERE op = 'd') AS deletes
FROM d GROUP BY 1, 2
"""
