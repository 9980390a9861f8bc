"""Jobs over the operational customer table and customer documents.

The operational table is the source of truth that change capture mirrors:
it can be extracted in parallel key ranges, profiled, captured as an initial
snapshot, published to a topic, updated from JSON documents and compared
with a later state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tributary.functions import jsontypes as J
from tributary.operators import cdc as C
from tributary.operators import generate as G
from tributary.operators.landed import customer_line_reasons
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, CUSTOMER_MAX_LENGTH, CUSTOMER_SCHEMA
from tributary.session import checkpointed, new_run_dir, use_utc
from tributary.sources.files import distinct_lines
from tributary.sources.jdbc import read_key_ranges
from tributary.sources.topics import land_records, publish_topic
from tributary.sources.tables import read_table

SOURCE_ORDER = ["cust_id"] + CUSTOMER_ATTRIBUTES


def _crm(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "crm_customer")


def customer_constraint_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed customer lines checked against the source table's key and length rules.

    Passing lines are written onward and failing ones, with reasons, to a quarantine.
    """
    use_utc(spark)
    checked = customer_line_reasons(read_table(spark, data_dir, "customer_files"))
    checked = checkpointed(checked)
    out_dir = out_dir or new_run_dir(spark, "constraints")
    checked.filter("ok").select("file_name", "line_no", "cust_id", "line").write.mode("overwrite").parquet(
        f"{out_dir}/passed")
    checked.filter(~F.col("ok")).select("file_name", "line_no", "cust_id", "reasons", "line").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    return checked.select("file_name", "line_no", "cust_id", "ok", "reasons")


def customer_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute column: nulls, blanks, distinct values, length range and non-ASCII values.

    The table is unpivoted to (column, value) so one aggregation profiles
    every column; distinct counts are exact.
    """
    crm = _crm(spark, data_dir)
    long = crm.unpivot("cust_id", CUSTOMER_ATTRIBUTES, "column_name", "value")
    v = F.col("value")
    return long.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(v.isNotNull() & (F.regexp_replace(v, r"^\s+|\s+$", "") == "")).alias("blanks"),
        F.countDistinct(v).alias("distinct_values"),
        F.min(F.char_length(v)).alias("min_len"), F.max(F.char_length(v)).alias("max_len"),
        F.count_if(v.rlike("[^\\x00-\\x7F]")).alias("non_ascii"))


def crm_customer_extract(spark: SparkSession, data_dir: str, partitions: int = 8,
                         out_dir: str | None = None) -> DataFrame:
    """The whole operational table read in ``partitions`` key ranges and written as a lake table."""
    src = read_key_ranges(_crm(spark, data_dir), "cust_id", partitions)
    path = out_dir or f"{new_run_dir(spark, 'extract')}/crm_customer"
    src.select(*SOURCE_ORDER).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_customer_documents(lines: DataFrame) -> DataFrame:
    """Customer documents with their key, attribute text and a rejection reason (null if accepted).

    The key may be a JSON integer or a string of digits within 64 bits;
    attributes take a string's text or the JSON text of any other value.
    """
    df = distinct_lines(lines).select("*", J.parse_object("line").alias("_obj"))
    kt = J.field_type("_obj", "cust_id")
    key_text = J.string_field("_obj", "cust_id")
    key = (F.when(kt == "BIGINT", J.int64_field("_obj", "cust_id"))
           .when((kt == "STRING") & key_text.rlike("^[0-9]+$"), F.expr("try_cast(_kt as bigint)")))
    df = df.withColumn("_kt", key_text).withColumn("cust_id", key)
    attrs = [J.text_or_json("_obj", c).alias(c) for c in CUSTOMER_ATTRIBUTES]
    df = df.select("file_name", "line_no", "line", "landed_at", "_obj", "cust_id", *attrs)
    too_long = [F.when(F.char_length(c) > CUSTOMER_MAX_LENGTH[c], F.lit(f"too_long:{c}"))
                for c in CUSTOMER_ATTRIBUTES]
    reason = (F.when(F.col("_obj").isNull(), F.lit("not_json"))
              .when(F.col("cust_id").isNull(), F.lit("bad_key"))
              .otherwise(F.coalesce(*too_long)))
    return df.withColumn("reason", reason).drop("_obj")


def upsert_documents(table: DataFrame, docs: DataFrame) -> DataFrame:
    """Apply accepted documents in (landed_at, file_name, line_no) order: last per key wins.

    The last document per key is a ``max_by`` aggregation (partial before the
    shuffle); one full outer join on the key then replaces all attributes of
    existing rows and inserts new keys.
    """
    last = (docs.filter(F.col("reason").isNull()).groupBy("cust_id")
            .agg(F.max_by(F.struct(*CUSTOMER_ATTRIBUTES), F.struct("landed_at", "file_name", "line_no"))
                 .alias("_d")))
    t = table.select("cust_id", F.struct(*CUSTOMER_ATTRIBUTES).alias("_t"))
    j = t.join(last, "cust_id", "full_outer")
    return j.select("cust_id", *[F.when(F.col("_d").isNotNull(), F.col(f"_d.{c}"))
                                 .otherwise(F.col(f"_t.{c}")).alias(c) for c in CUSTOMER_ATTRIBUTES])


def db_upsert_from_json(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """The operational table after applying every customer document; rejects written with a reason."""
    docs = parse_customer_documents(read_table(spark, data_dir, "customer_files"))
    docs = checkpointed(docs)
    rejects = rejects or f"{new_run_dir(spark, 'upsert')}/rejected"
    docs.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line") \
        .write.mode("overwrite").parquet(rejects)
    return upsert_documents(_crm(spark, data_dir).select(*SOURCE_ORDER), docs)


def cdc_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net insert, update and delete changes from the operational table to its upserted state."""
    old = _crm(spark, data_dir).select(*SOURCE_ORDER)
    new = db_upsert_from_json(spark, data_dir)
    return C.diff_states(old, new, "cust_id", CUSTOMER_ATTRIBUTES)


def snapshot_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operational table as ``r`` changes at one log position (not published)."""
    return C.snapshot_changes(_crm(spark, data_dir).select(*SOURCE_ORDER))


def cdc_snapshot_capture(spark: SparkSession, data_dir: str, prefix: str = "pgfeed",
                         topic_dir: str | None = None) -> DataFrame:
    """The operational table as one snapshot change set, also published as envelopes."""
    snap = checkpointed(snapshot_capture(spark, data_dir))
    topic = f"{prefix}.datagen.customer"
    env = C.encode_envelopes(snap, CUSTOMER_SCHEMA, "cust_id", topic)
    land_records(env, topic_dir or f"{new_run_dir(spark, 'topics')}/{topic}")
    return snap


def cdc_envelope_encode(spark: SparkSession, data_dir: str, prefix: str = "pgfeed") -> DataFrame:
    """Snapshot changes of the operational table as schema-plus-payload envelope records."""
    return C.encode_envelopes(snapshot_capture(spark, data_dir), CUSTOMER_SCHEMA, "cust_id",
                              f"{prefix}.datagen.customer")


def customer_topic_publish(spark: SparkSession, data_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Every operational customer row published to dgCustomer as a keyless JSON message."""
    crm = _crm(spark, data_dir).select(*CUSTOMER_COLUMNS)
    path = topic_dir or f"{new_run_dir(spark, 'topics')}/dgCustomer"
    publish_topic(crm, path, "dgCustomer")
    return spark.read.parquet(path).select("key", "value", "topic", "partition", "offset")


DEFAULT_AS_OF = dt.datetime(2026, 5, 1)


def synthetic_customers(spark: SparkSession, data_dir: str, count: int = 1000, seed: int = 42,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``count`` reproducible synthetic customers keyed after the largest existing key."""
    top = _crm(spark, data_dir).agg(F.max("cust_id").alias("m")).first()["m"] or 0
    return G.customers(spark, top + 1, count, seed, as_of).select(*CUSTOMER_COLUMNS)


def synthetic_transactions(spark: SparkSession, data_dir: str, seed: int = 42,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Zero to five reproducible synthetic transactions per operational customer."""
    return G.transactions(_crm(spark, data_dir).select("cust_id"), seed, as_of)


# Reference SQL (DuckDB) for jobs whose result plain SQL states exactly; the
# tests compare the Spark jobs with it over the same Parquet tables.
CRM_CUSTOMER_EXTRACT_SQL = """
SELECT cust_id, first_name, last_name, street_address, city, state, zip_code, home_phone, mobile,
       email, ssn, job_title, create_date
FROM crm_customer
"""

CUSTOMER_FIELD_PROFILE_SQL = """
WITH long AS (
  SELECT column_name, value FROM crm_customer UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn,
    job_title, create_date)))
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_replace(value, '^\\s+|\\s+$', '', 'g') = '') AS blanks,
       count(DISTINCT value) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_len, CAST(max(length(value)) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE regexp_matches(value, '[^\\x00-\\x7F]')) AS non_ascii
FROM long GROUP BY column_name
"""


# Reference SQL (DuckDB) for the customer-document jobs; the tests compare the Spark jobs with it.
CUSTOMER_CONSTRAINT_CHECK_SQL = """
WITH lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM customer_files),
objs AS MATERIALIZED (SELECT file_name, line_no,
                             CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
                      FROM lines),
keyed AS (SELECT *, CASE WHEN try(json_type(j, '$.cust_id')) IN ('BIGINT', 'UBIGINT')
                         THEN TRY_CAST(try(json_extract(j, '$.cust_id')) AS BIGINT) END AS cust_id FROM objs),
counted AS (SELECT *, CASE WHEN cust_id IS NOT NULL
                           THEN count(*) OVER (PARTITION BY file_name, cust_id) END AS n FROM keyed),
coded AS (SELECT file_name, line_no, cust_id,
                 CASE WHEN j IS NULL THEN ['not_json']
                      ELSE list_sort(list_filter(list_value(
                        CASE WHEN cust_id IS NULL THEN 'null_key' END,
                        CASE WHEN n > 1 THEN 'duplicate_key' END,
                        CASE WHEN try(json_type(j, '$.first_name')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.first_name'))) > 50
                             THEN 'too_long:first_name' END,
                        CASE WHEN try(json_type(j, '$.last_name')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.last_name'))) > 50
                             THEN 'too_long:last_name' END,
                        CASE WHEN try(json_type(j, '$.street_address')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.street_address'))) > 100
                             THEN 'too_long:street_address' END,
                        CASE WHEN try(json_type(j, '$.city')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.city'))) > 50
                             THEN 'too_long:city' END,
                        CASE WHEN try(json_type(j, '$.state')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.state'))) > 50
                             THEN 'too_long:state' END,
                        CASE WHEN try(json_type(j, '$.zip_code')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.zip_code'))) > 50
                             THEN 'too_long:zip_code' END,
                        CASE WHEN try(json_type(j, '$.home_phone')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.home_phone'))) > 50
                             THEN 'too_long:home_phone' END,
                        CASE WHEN try(json_type(j, '$.mobile')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.mobile'))) > 50
                             THEN 'too_long:mobile' END,
                        CASE WHEN try(json_type(j, '$.email')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.email'))) > 50
                             THEN 'too_long:email' END,
                        CASE WHEN try(json_type(j, '$.ssn')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.ssn'))) > 25
                             THEN 'too_long:ssn' END,
                        CASE WHEN try(json_type(j, '$.job_title')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.job_title'))) > 50
                             THEN 'too_long:job_title' END,
                        CASE WHEN try(json_type(j, '$.create_date')) = 'VARCHAR'
                              AND length(try(json_extract_string(j, '$.create_date'))) > 50
                             THEN 'too_long:create_date' END), lambda x: x IS NOT NULL)) END AS reasons
          FROM counted)
SELECT file_name, line_no, cust_id, len(reasons) = 0 AS ok, reasons FROM coded
"""

# The operational table after applying every accepted customer document, last one per key winning.
CUSTOMER_DOCUMENTS_CTES = """
lines AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line, landed_at FROM customer_files),
objs AS MATERIALIZED (SELECT file_name, line_no, landed_at,
                             CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS j
                      FROM lines),
docs AS (
  SELECT file_name, line_no, landed_at, j,
         CASE WHEN try(json_type(j, '$.cust_id')) IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(try(json_extract(j, '$.cust_id')) AS BIGINT)
              WHEN try(json_type(j, '$.cust_id')) = 'VARCHAR'
                   AND regexp_full_match(try(json_extract_string(j, '$.cust_id')), '[0-9]+')
              THEN TRY_CAST(try(json_extract_string(j, '$.cust_id')) AS BIGINT) END AS cust_id,
         CASE WHEN try(json_type(j, '$.first_name')) = 'VARCHAR' THEN try(json_extract_string(j, '$.first_name'))
              WHEN try(json_type(j, '$.first_name')) <> 'NULL' THEN CAST(try(json_extract(j, '$.first_name')) AS VARCHAR)
              END AS first_name,
         CASE WHEN try(json_type(j, '$.last_name')) = 'VARCHAR' THEN try(json_extract_string(j, '$.last_name'))
              WHEN try(json_type(j, '$.last_name')) <> 'NULL' THEN CAST(try(json_extract(j, '$.last_name')) AS VARCHAR)
              END AS last_name,
         CASE WHEN try(json_type(j, '$.street_address')) = 'VARCHAR' THEN try(json_extract_string(j, '$.street_address'))
              WHEN try(json_type(j, '$.street_address')) <> 'NULL' THEN CAST(try(json_extract(j, '$.street_address')) AS VARCHAR)
              END AS street_address,
         CASE WHEN try(json_type(j, '$.city')) = 'VARCHAR' THEN try(json_extract_string(j, '$.city'))
              WHEN try(json_type(j, '$.city')) <> 'NULL' THEN CAST(try(json_extract(j, '$.city')) AS VARCHAR)
              END AS city,
         CASE WHEN try(json_type(j, '$.state')) = 'VARCHAR' THEN try(json_extract_string(j, '$.state'))
              WHEN try(json_type(j, '$.state')) <> 'NULL' THEN CAST(try(json_extract(j, '$.state')) AS VARCHAR)
              END AS state,
         CASE WHEN try(json_type(j, '$.zip_code')) = 'VARCHAR' THEN try(json_extract_string(j, '$.zip_code'))
              WHEN try(json_type(j, '$.zip_code')) <> 'NULL' THEN CAST(try(json_extract(j, '$.zip_code')) AS VARCHAR)
              END AS zip_code,
         CASE WHEN try(json_type(j, '$.home_phone')) = 'VARCHAR' THEN try(json_extract_string(j, '$.home_phone'))
              WHEN try(json_type(j, '$.home_phone')) <> 'NULL' THEN CAST(try(json_extract(j, '$.home_phone')) AS VARCHAR)
              END AS home_phone,
         CASE WHEN try(json_type(j, '$.mobile')) = 'VARCHAR' THEN try(json_extract_string(j, '$.mobile'))
              WHEN try(json_type(j, '$.mobile')) <> 'NULL' THEN CAST(try(json_extract(j, '$.mobile')) AS VARCHAR)
              END AS mobile,
         CASE WHEN try(json_type(j, '$.email')) = 'VARCHAR' THEN try(json_extract_string(j, '$.email'))
              WHEN try(json_type(j, '$.email')) <> 'NULL' THEN CAST(try(json_extract(j, '$.email')) AS VARCHAR)
              END AS email,
         CASE WHEN try(json_type(j, '$.ssn')) = 'VARCHAR' THEN try(json_extract_string(j, '$.ssn'))
              WHEN try(json_type(j, '$.ssn')) <> 'NULL' THEN CAST(try(json_extract(j, '$.ssn')) AS VARCHAR)
              END AS ssn,
         CASE WHEN try(json_type(j, '$.job_title')) = 'VARCHAR' THEN try(json_extract_string(j, '$.job_title'))
              WHEN try(json_type(j, '$.job_title')) <> 'NULL' THEN CAST(try(json_extract(j, '$.job_title')) AS VARCHAR)
              END AS job_title,
         CASE WHEN try(json_type(j, '$.create_date')) = 'VARCHAR' THEN try(json_extract_string(j, '$.create_date'))
              WHEN try(json_type(j, '$.create_date')) <> 'NULL' THEN CAST(try(json_extract(j, '$.create_date')) AS VARCHAR)
              END AS create_date
  FROM objs),
reasoned AS (
  SELECT *, CASE WHEN j IS NULL THEN 'not_json' WHEN cust_id IS NULL THEN 'bad_key'
              WHEN length(first_name) > 50 THEN 'too_long:first_name'
              WHEN length(last_name) > 50 THEN 'too_long:last_name'
              WHEN length(street_address) > 100 THEN 'too_long:street_address'
              WHEN length(city) > 50 THEN 'too_long:city'
              WHEN length(state) > 50 THEN 'too_long:state'
              WHEN length(zip_code) > 50 THEN 'too_long:zip_code'
              WHEN length(home_phone) > 50 THEN 'too_long:home_phone'
              WHEN length(mobile) > 50 THEN 'too_long:mobile'
              WHEN length(email) > 50 THEN 'too_long:email'
              WHEN length(ssn) > 25 THEN 'too_long:ssn'
              WHEN length(job_title) > 50 THEN 'too_long:job_title'
              WHEN length(create_date) > 50 THEN 'too_long:create_date'
              END AS reason
  FROM docs),
last_docs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cust_id
                                                          ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
                             FROM reasoned WHERE reason IS NULL) WHERE rn = 1),
upserted AS (
  SELECT coalesce(d.cust_id, c.cust_id) AS cust_id,
         CASE WHEN d.cust_id IS NOT NULL THEN d.first_name ELSE c.first_name END AS first_name,
         CASE WHEN d.cust_id IS NOT NULL THEN d.last_name ELSE c.last_name END AS last_name,
         CASE WHEN d.cust_id IS NOT NULL THEN d.street_address ELSE c.street_address END AS street_address,
         CASE WHEN d.cust_id IS NOT NULL THEN d.city ELSE c.city END AS city,
         CASE WHEN d.cust_id IS NOT NULL THEN d.state ELSE c.state END AS state,
         CASE WHEN d.cust_id IS NOT NULL THEN d.zip_code ELSE c.zip_code END AS zip_code,
         CASE WHEN d.cust_id IS NOT NULL THEN d.home_phone ELSE c.home_phone END AS home_phone,
         CASE WHEN d.cust_id IS NOT NULL THEN d.mobile ELSE c.mobile END AS mobile,
         CASE WHEN d.cust_id IS NOT NULL THEN d.email ELSE c.email END AS email,
         CASE WHEN d.cust_id IS NOT NULL THEN d.ssn ELSE c.ssn END AS ssn,
         CASE WHEN d.cust_id IS NOT NULL THEN d.job_title ELSE c.job_title END AS job_title,
         CASE WHEN d.cust_id IS NOT NULL THEN d.create_date ELSE c.create_date END AS create_date
  FROM crm_customer c FULL OUTER JOIN last_docs d ON c.cust_id = d.cust_id)
"""

DB_UPSERT_FROM_JSON_SQL = "WITH " + CUSTOMER_DOCUMENTS_CTES + """
SELECT cust_id, first_name, last_name, street_address, city, state, zip_code, home_phone, mobile, email, ssn, job_title, create_date FROM upserted
"""

CDC_TABLE_DIFF_SQL = "WITH " + CUSTOMER_DOCUMENTS_CTES + """
SELECT coalesce(n.cust_id, o.cust_id) AS cust_id,
       CASE WHEN o.cust_id IS NULL THEN 'c' WHEN n.cust_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.first_name,
       n.last_name,
       n.street_address,
       n.city,
       n.state,
       n.zip_code,
       n.home_phone,
       n.mobile,
       n.email,
       n.ssn,
       n.job_title,
       n.create_date
FROM crm_customer o FULL OUTER JOIN upserted n ON o.cust_id = n.cust_id
WHERE o.cust_id IS NULL OR n.cust_id IS NULL
   OR o.first_name IS DISTINCT FROM n.first_name
   OR o.last_name IS DISTINCT FROM n.last_name
   OR o.street_address IS DISTINCT FROM n.street_address
   OR o.city IS DISTINCT FROM n.city
   OR o.state IS DISTINCT FROM n.state
   OR o.zip_code IS DISTINCT FROM n.zip_code
   OR o.home_phone IS DISTINCT FROM n.home_phone
   OR o.mobile IS DISTINCT FROM n.mobile
   OR o.email IS DISTINCT FROM n.email
   OR o.ssn IS DISTINCT FROM n.ssn
   OR o.job_title IS DISTINCT FROM n.job_title
   OR o.create_date IS DISTINCT FROM n.create_date
"""
