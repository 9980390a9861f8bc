"""Live topics joined and archived across runs: any order of arrival and any retried run give one result."""

import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tributary.operators import archive
from tributary.plans import streams
from tributary.schemas import RECORD_ID, RECORD_SCHEMA
from tributary.session import new_run_dir
from tributary.streaming import enrich
from tributary.streaming import jobs as J


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _rows(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize("first", ["dgTxn", "dgCustomer"])
def test_purchases_meet_their_customers_whichever_comes_first(spark, small_dir, first):
    run = new_run_dir(spark, "test-enrich")
    landing, root, ckpt = f"{run}/landing", f"{run}/sink", f"{run}/ckpt"
    recs = spark.read.parquet(f"{small_dir}/topic_records.parquet").select(*RECORD_SCHEMA.fieldNames())
    half = F.pmod(F.xxhash64("partition", "offset"), F.lit(2)) == 0
    parts = [recs.filter((F.col("topic") == first) & half), recs.filter(F.col("topic") != first),
             recs.filter((F.col("topic") == first) & ~half)]
    parts[0].coalesce(1).write.parquet(landing)

    def crash(batch, batch_id):
        enrich.enrich_batch(spark, batch, batch_id, root)
        raise RuntimeError("simulated crash after the write")

    source = J.record_stream(spark, landing, None, ["dgTxn", "dgCustomer"])
    with pytest.raises(StreamingQueryException):
        source.writeStream.foreachBatch(crash).option("checkpointLocation", ckpt).trigger(availableNow=True) \
            .start().awaitTermination()
    for part in [*parts[1:], parts[0]]:  # the last one is delivered again
        part.coalesce(1).write.mode("append").parquet(landing)
        _run(enrich.enrich_purchases(spark, landing, root, ckpt, available_now=True, table=None))
    got = _rows(enrich.read_enriched(spark, root))
    assert got == _rows(streams.purchase_enrichment_stream(spark, small_dir))
    assert any(r.last_name for r in got) and any(r.last_name is None for r in got)


def test_archive_runs_continue_where_the_last_one_ended(spark, small_dir, monkeypatch):
    root = new_run_dir(spark, "test-archive")
    recs = spark.read.parquet(f"{small_dir}/topic_records.parquet").select(*RECORD_SCHEMA.fieldNames())
    middle = recs.agg(F.percentile_approx("offset", 0.5)).first()[0]
    with monkeypatch.context() as broken:
        def fail(*args, **kwargs):
            raise RuntimeError("simulated crash before the commit")
        broken.setattr(archive.K, "commit_batch", fail)
        with pytest.raises(RuntimeError):
            archive.archive_records(recs.filter(F.col("offset") < middle), root)
    assert archive.read_archive(spark, root).count() == 0
    assert archive.archive_records(recs.filter(F.col("offset") < middle), root) == 1
    assert archive.archive_records(recs, root) == 2
    assert archive.archive_records(recs, root) is None
    # records that the topic no longer holds stay archived
    assert archive.archive_records(recs.filter(F.col("offset") > middle), root) is None
    got = archive.read_archive(spark, root)
    want = recs.dropDuplicates(RECORD_ID).withColumn("run_no", F.when(F.col("offset") < middle, 1).otherwise(2))
    assert _rows(got) == _rows(want)
    assert {r.topic for r in archive.next_offsets(spark, root).collect()} == {"dgCustomer", "dgTxn"}


def test_a_landing_folder_is_archived_by_topic(spark, small_dir):
    root = new_run_dir(spark, "test-archive")
    path = f"{small_dir}/topic_records.parquet"
    assert archive.archive_topics(spark, path, root, ["dgTxn"]) == 1
    assert archive.archive_topics(spark, path, root) == 2
    runs = archive.read_archive(spark, root).select("topic", "run_no").distinct().collect()
    assert {(r.topic, r.run_no) for r in runs} == {("dgTxn", 1), ("dgCustomer", 2)}
