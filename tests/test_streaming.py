"""Streams equal their batch results, across landing in parts, a crash before the checkpoint and a restart."""

import os

import pytest

from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.plans import cdc as cdc_plans
from tributary.schemas import RECORD_SCHEMA, REPLICA_PREFIX
from tributary.session import new_run_dir
from tributary.streaming import jobs as J
from tributary.streaming import replicate as R


def _run(q):
    q.awaitTermination()
    err = q.exception()
    q.stop()
    assert err is None, err


def _drop_last_commit(checkpoint):
    commits = f"{checkpoint}/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")


def _parts(spark, small_dir, n):
    recs = spark.read.parquet(f"{small_dir}/cdc_records.parquet").select(*RECORD_SCHEMA.fieldNames())
    b = F.abs(F.xxhash64("topic", "partition", "offset")) % n
    return [recs.filter(b == i) for i in range(n)]


def test_history_stream_resumes_without_loss_or_duplicates(spark, small_dir):
    run = new_run_dir(spark, "test-resume")
    landing, sink, ckpt = f"{run}/landing", f"{run}/sink", f"{run}/ckpt"
    first, second = _parts(spark, small_dir, 2)
    first.coalesce(1).write.mode("append").parquet(landing)
    _run(J.stream_history(spark, landing, sink, ckpt, available_now=True, table=None))
    _drop_last_commit(ckpt)
    second.coalesce(1).write.mode("append").parquet(landing)
    _run(J.stream_history(spark, landing, sink, ckpt, available_now=True, table=None))
    got = sorted(J.read_history(spark, sink).collect(), key=repr)
    want = sorted(cdc_plans.cdc_history(spark, small_dir).collect(), key=repr)
    assert got == want
    counts = J.read_batch_counts(spark, sink).agg(F.sum("rows")).first()[0]
    assert counts == len(want)


def test_replica_stream_equals_batch_replica(spark, small_dir):
    run = new_run_dir(spark, "test-replica")
    landing, root, ckpt = f"{run}/landing", f"{run}/replicas", f"{run}/ckpt"
    parts = _parts(spark, small_dir, 3)
    for p in parts + parts[:1]:
        p.coalesce(1).write.mode("append").parquet(landing)
    _run(R.stream_replicate(spark, landing, root, ckpt, available_now=True, table=None,
                            max_files_per_trigger=1))
    got = R.read_replica(spark, root, f"{REPLICA_PREFIX}pgfeed_datagen_customer")
    want = cdc_plans.customer_replica(spark, small_dir)
    cols = want.columns
    assert sorted(got.select(*cols).collect(), key=repr) == sorted(want.collect(), key=repr)
    tables = {r.target_table for r in C.replica_columns(
        C.row_columns(spark.read.parquet(f"{small_dir}/cdc_records.parquet")), REPLICA_PREFIX).collect()}
    for t in tables:
        assert R.read_replica(spark, root, t).count() > 0


def test_change_rate_stream_matches_batch(spark, small_dir):
    run = new_run_dir(spark, "test-rate")
    _run(J.change_rate_per_minute(spark, small_dir, f"{run}/sink", f"{run}/ckpt", available_now=True))
    got = J.read_counts(spark, f"{run}/sink", ["source_table", "minute"],
                        ["source_table", "minute", "changes", "deletes"])
    ch = cdc_plans._changes_by_id(spark, small_dir)
    want = (ch.groupBy(F.col("s.table").alias("source_table"),
                       F.date_trunc("minute", F.timestamp_millis("s.ts_ms")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("op") == "d").alias("deletes")))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_decoded_stream_keeps_bad_records_as_null_rows(spark, small_dir):
    run = new_run_dir(spark, "test-lake")
    _run(J.stream_to_table(spark, small_dir, f"{run}/t", f"{run}/ckpt", available_now=True))
    got = J.read_stream_table(spark, f"{run}/t").count()
    recs = spark.read.parquet(f"{small_dir}/topic_records.parquet").filter(F.col("topic") == "dgCustomer")
    assert got == recs.dropDuplicates(["topic", "partition", "offset"]).count()


def test_replica_compaction_keeps_reads(spark, small_dir):
    run = new_run_dir(spark, "test-compact")
    landing, root, ckpt = f"{run}/landing", f"{run}/replicas", f"{run}/ckpt"
    parts = _parts(spark, small_dir, 3)
    table = f"{R.REPLICA_PREFIX}pgfeed_datagen_customer"
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    _run(R.stream_replicate(spark, landing, root, ckpt, available_now=True, table=None,
                            max_files_per_trigger=1))
    before = sorted(R.read_replica(spark, root, table).collect(), key=repr)
    assert R.compact_replica(spark, root, table) == 1
    assert sorted(R.read_replica(spark, root, table).collect(), key=repr) == before
    parts[2].coalesce(1).write.mode("append").parquet(landing)
    _run(R.stream_replicate(spark, landing, root, ckpt, available_now=True, table=None,
                            max_files_per_trigger=1))
    want = sorted(cdc_plans.customer_replica(spark, small_dir).collect(), key=repr)
    got = R.read_replica(spark, root, table)
    assert sorted(got.select(*cdc_plans.REPLICA_COLUMNS).collect(), key=repr) == want


def test_windowed_counts_survive_batches_replays_and_a_crash(spark, small_dir):
    run = new_run_dir(spark, "test-rate-batches")
    landing, sink, ckpt = f"{run}/landing", f"{run}/sink", f"{run}/ckpt"
    parts = _parts(spark, small_dir, 3)
    for p in parts[:2] + parts[:1]:
        p.coalesce(1).write.mode("append").parquet(landing)
    _run(J.change_rate_per_minute(spark, landing, sink, ckpt, available_now=True, table=None,
                                  max_files_per_trigger=1))
    _drop_last_commit(ckpt)
    parts[2].coalesce(1).write.mode("append").parquet(landing)
    _run(J.change_rate_per_minute(spark, landing, sink, ckpt, available_now=True, table=None,
                                  max_files_per_trigger=1))
    got = J.read_counts(spark, sink, ["source_table", "minute"], ["source_table", "minute", "changes", "deletes"])
    ch = cdc_plans._changes_by_id(spark, small_dir)
    want = (ch.groupBy(F.col("s.table").alias("source_table"),
                       F.date_trunc("minute", F.timestamp_millis("s.ts_ms")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("op") == "d").alias("deletes")))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_replica_creates_tables_and_columns_as_they_appear(spark, small_dir):
    run = new_run_dir(spark, "test-evolve")
    landing, root, ckpt = f"{run}/landing", f"{run}/replicas", f"{run}/ckpt"
    recs = spark.read.parquet(f"{small_dir}/cdc_records.parquet").select(*RECORD_SCHEMA.fieldNames())
    card_topic = recs.filter(F.col("topic").endswith("loyalty_card"))
    first_card = card_topic.agg(F.min("timestamp")).first()[0]
    early = recs.filter(F.col("timestamp") < first_card)
    assert early.filter(F.col("topic").endswith("loyalty_card")).count() == 0
    early.coalesce(1).write.mode("append").parquet(landing)
    _run(R.stream_replicate(spark, landing, root, ckpt, available_now=True, table=None))
    customer, card = (f"{R.REPLICA_PREFIX}pgfeed_datagen_customer", f"{R.REPLICA_PREFIX}pgfeed_datagen_loyalty_card")
    first = R.read_replica(spark, root, customer)
    with pytest.raises(ValueError):
        R.read_replica(spark, root, card)
    recs.filter(F.col("timestamp") >= first_card).coalesce(1).write.mode("append").parquet(landing)
    _run(R.stream_replicate(spark, landing, root, ckpt, available_now=True, table=None))
    assert R.read_replica(spark, root, card).count() > 0
    got = R.read_replica(spark, root, customer)
    assert "preferred_channel" not in first.columns and first.count() > 0
    assert "preferred_channel" in got.columns
    want = cdc_plans.customer_replica(spark, small_dir)
    assert sorted(got.select(*want.columns).collect(), key=repr) == sorted(want.collect(), key=repr)
    assert got.filter(F.col("preferred_channel").isNotNull()).count() > 0
    assert got.filter(F.col("preferred_channel").isNull()).count() > 0


@pytest.mark.parametrize("files", [None, 1])
def test_only_listed_source_tables_are_replicated(spark, small_dir, files):
    run = new_run_dir(spark, "test-include")
    landing, root, ckpt = f"{run}/landing", f"{run}/replicas", f"{run}/ckpt"
    for p in _parts(spark, small_dir, 2) * 2:
        p.coalesce(1).write.mode("append").parquet(landing)
    _run(R.stream_replicate(spark, landing, root, ckpt, available_now=True, table=None, max_files_per_trigger=files,
                            schemas=["datagen"], tables=["customer"]))
    found = {(r.source_schema, r.source_table): r for r in R.source_tables(spark, root).collect()}
    customer, card = found["datagen", "customer"], found["datagen", "loyalty_card"]
    want = cdc_plans.customer_replica(spark, small_dir).groupBy("__deleted").count().collect()
    assert {True: customer.deleted_rows, False: customer.live_rows} == {r["__deleted"]: r["count"] for r in want}
    assert customer.columns == sorted(cdc_plans.ROW_COLUMNS) and customer.included
    assert (card.included, card.replica_table, card.columns, card.live_rows) == (False, None, None, None)
    with pytest.raises(ValueError):
        R.read_replica(spark, root, f"{REPLICA_PREFIX}pgfeed_datagen_loyalty_card")


def test_batch_jobs_create_and_widen_replica_tables(spark, small_dir):
    root = new_run_dir(spark, "test-create")
    routed = cdc_plans.cdc_route_tables(spark, small_dir, root=root).collect()
    for table in {r.target_table for r in routed}:
        empty = R.read_replica(spark, root, table)
        assert empty.count() == 0
        assert {(r.column, r.column_type) for r in routed if r.target_table == table} <= set(empty.dtypes)
    want = cdc_plans.card_replica(spark, small_dir)
    for _ in range(2):  # the second run finds its batch applied
        got = cdc_plans.loyalty_card_replica(spark, small_dir, root)
        assert got.dtypes == want.dtypes
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
