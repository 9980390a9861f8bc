"""Streams read a table whole when it is a folder of part files."""

import datetime as dt
import json

import pytest

from tributary.plans import erasure, streams
from tributary.schemas import RECORD_SCHEMA
from tributary.session import new_run_dir

NOON = dt.datetime(2026, 3, 1, 12)
CUSTOMER_FEED = "pgfeed.datagen.customer"


def _land(spark, data_dir, table, messages):
    """Messages (topic, key, value) as records of ``table``, a folder of two files."""
    rows = [(k and json.dumps(k).encode(), json.dumps(v).encode(), topic, 0, i, NOON, 0)
            for i, (topic, k, v) in enumerate(messages)]
    spark.createDataFrame(rows, RECORD_SCHEMA).repartition(2).write.parquet(f"{data_dir}/{table}.parquet")


def _change(cust_id, op, lsn, name=None):
    image = {"cust_id": cust_id, "first_name": name}
    source = {"db": "datagen", "schema": "datagen", "table": "customer", "lsn": lsn, "ts_ms": 1772366400000 + lsn}
    payload = {"before": image if op == "d" else None, "after": None if op == "d" else image, "source": source, "op": op}
    return CUSTOMER_FEED, {"payload": {"cust_id": cust_id}}, {"payload": payload}


@pytest.fixture(scope="module")
def data_dir(spark):
    # customers and purchases made up for the test
    path = new_run_dir(spark, "test-folders")
    _land(spark, path, "cdc_records", [_change(1, "c", 1, "Ann"), _change(2, "c", 2, "Bob"), _change(1, "u", 3, "Anna"),
                                       _change(2, "d", 4)])
    bought = {"transact_id": "t1", "amount": 2.5, "transaction_date": "2026-03-01 12:30:00", "cust_id": 1}
    _land(spark, path, "topic_records", [
        ("dgCustomer", None, {"cust_id": 1, "first_name": "Ann"}), ("dgCustomer", None, {"cust_id": 2, "first_name": "Bob"}),
        ("dgTxn", None, bought), ("dgTxn", None, bought | {"transact_id": "t2"})])
    lines = [("crm/a.json", i, json.dumps({"cust_id": i, "first_name": "Ann"}), NOON) for i in (1, 2)]
    spark.createDataFrame(lines, "file_name string, line_no bigint, line string, landed_at timestamp").repartition(2) \
        .write.parquet(f"{path}/customer_files.parquet")
    return path


def test_replica_of_a_feed_in_a_folder(spark, data_dir):
    got = streams.cdc_replica_stream(spark, data_dir).select("cust_id", "first_name", "__deleted").collect()
    assert sorted(map(tuple, got)) == [(1, "Anna", False), (2, None, True)]


def test_changes_per_minute_of_a_feed_in_a_folder(spark, data_dir):
    assert [tuple(r) for r in streams.change_rate_per_minute_stream(spark, data_dir).collect()] == [
        ("customer", NOON, 4, 1)]


def test_counts_of_a_topic_without_records_are_empty(spark):
    path = new_run_dir(spark, "test-folders")
    for table in ("cdc_records", "topic_records"):
        _land(spark, path, table, [("other", None, {})])
    assert streams.change_rate_per_minute_stream(spark, path).collect() == []
    assert streams.purchases_per_hour_stream(spark, path).collect() == []


def test_previews_of_topics_in_a_folder(spark, data_dir):
    got = streams.customer_topic_preview(spark, data_dir).select("cust_id", "first_name").collect()
    assert sorted(map(tuple, got)) == [(1, "Ann"), (2, "Bob")]
    got = streams.txn_topic_preview(spark, data_dir).select("transact_id", "amount", "cust_id").collect()
    assert sorted(map(tuple, got)) == [("t1", 2.5, "1"), ("t2", 2.5, "1")]


def test_purchases_per_hour_of_a_topic_in_a_folder(spark, data_dir):
    assert [tuple(r) for r in streams.purchases_per_hour_stream(spark, data_dir).collect()] == [(NOON, 2, 5.0)]


def test_previews_of_a_topic_without_records_are_empty(spark):
    path = new_run_dir(spark, "test-folders")
    _land(spark, path, "topic_records", [("other", None, {})])
    assert streams.customer_topic_preview(spark, path).collect() == []
    assert streams.txn_topic_preview(spark, path).collect() == []


def test_erasure_over_tables_in_folders(spark, data_dir):
    assert [tuple(r) for r in erasure.deleted_customer_erasure(spark, data_dir).collect()] == [(2, 1, 2, 1)]


def test_purchase_preview_keeps_messages_that_are_no_purchases(spark):
    path = new_run_dir(spark, "test-folders")
    _land(spark, path, "topic_records", [("dgTxn", None, "not an object"), ("dgTxn", None, {"amount": "2.5", "cust_id": 7})])
    got = streams.txn_topic_preview(spark, path).select("transact_id", "amount", "cust_id").collect()
    assert sorted(map(tuple, got), key=repr) == [(None, None, "7"), (None, None, None)]
