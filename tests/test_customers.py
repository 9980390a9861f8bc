"""Operational-table jobs: publish round trip, document upserts and net diffs on rows built here."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.plans import customers
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS
from tributary.streaming.jobs import decode_customers

T0 = dt.datetime(2026, 3, 2)


def test_publish_round_trip(spark, small_dir):
    published = customers.customer_topic_publish(spark, small_dir)
    back = decode_customers(published).collect()
    crm = spark.read.parquet(f"{small_dir}/crm_customer.parquet").select(*CUSTOMER_COLUMNS).collect()
    assert sorted(back, key=repr) == sorted(crm, key=repr)
    offsets = published.groupBy("partition").agg(F.min("offset").alias("lo"), F.count("*").alias("n"),
                                                 F.countDistinct("offset").alias("d")).collect()
    assert all(r.lo == 0 and r.n == r.d for r in offsets)


def test_upsert_last_document_wins_and_rejects(spark):
    table = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Bo", None)], "cust_id bigint, first_name string, last_name string")
    table = table.select("cust_id", *[F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c)
                                      for c in CUSTOMER_ATTRIBUTES])
    docs = [("f/1.json", 1, json.dumps({"cust_id": 1, "first_name": "A1"}), T0),
            ("f/1.json", 2, json.dumps({"cust_id": "1", "first_name": "A2", "extra": 5}), T0),
            ("f/2.json", 1, json.dumps({"cust_id": 3, "first_name": "new", "city": "Zürich"}), T0 + dt.timedelta(1)),
            ("f/2.json", 2, json.dumps({"cust_id": None, "first_name": "no key"}), T0 + dt.timedelta(1)),
            ("f/2.json", 3, json.dumps({"cust_id": 2, "ssn": "x" * 26}), T0 + dt.timedelta(1)),
            ("f/2.json", 4, "{truncated", T0 + dt.timedelta(1))]
    lines = spark.createDataFrame(docs, "file_name string, line_no bigint, line string, landed_at timestamp")
    parsed = customers.parse_customer_documents(lines)
    reasons = {r.line_no if r.file_name == "f/2.json" else -r.line_no: r.reason for r in parsed.collect()}
    assert reasons == {-1: None, -2: None, 1: None, 2: "bad_key", 3: "too_long:ssn", 4: "not_json"}
    out = {r.cust_id: r for r in customers.upsert_documents(table, parsed).collect()}
    assert out[1].first_name == "A2" and out[1].last_name is None
    assert out[2].first_name == "Bo" and out[3].city == "Zürich"
    diff = {r.cust_id: r.op for r in C.diff_states(table, customers.upsert_documents(table, parsed),
                                                   "cust_id", CUSTOMER_ATTRIBUTES).collect()}
    assert diff == {1: "u", 3: "c"}
