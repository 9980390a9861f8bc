"""Repeated loads and publishing keep all rows; strict JSON; replicas whose column types change.

All rows here are made up for the tests.
"""

import datetime as dt
import glob
import json

import pytest

from tributary.operators import versions as V
from tributary.operators.erase import erase_rows
from tributary.plans import lake
from tributary.plans.topics import split_txn_records
from tributary.session import new_run_dir, shared_dir
from tributary.sources import topics as S
from tributary.streaming import jobs as J
from tributary.streaming import replicate as R

LANDED = dt.datetime(2024, 1, 1)


def _lines(spark, files):
    rows = [(name, i + 1, json.dumps({"cust_id": key, "state": "NY"}), LANDED + dt.timedelta(hours=hour))
            for hour, (name, keys) in enumerate(files.items()) for i, key in enumerate(keys)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def test_loads_append_and_merges_apply_only_new_files(spark):
    table = f"{new_run_dir(spark, 'test-repeat')}/customer"
    files = {"in/a.json": [1, 2], "in/b.json": [2, 3]}
    lake.load_seed_files(spark, _lines(spark, files), table)
    lake.merge_files(spark, _lines(spark, files), table)
    assert V.read_version(spark, table, "cust_id").count() == 3
    lake.merge_files(spark, _lines(spark, files), table)
    assert V.list_versions(spark, table).count() == 2
    lake.merge_files(spark, _lines(spark, files | {"in/c.json": [4]}), table)
    assert V.list_versions(spark, table).count() == 3
    lake.load_seed_files(spark, _lines(spark, {"other/a.json": [7, 8]}), table)
    assert sorted(r.cust_id for r in V.read_version(spark, table, "cust_id").collect()) == [1, 2, 3, 4, 7, 8]


def test_a_failed_run_repeats_without_traces(spark, monkeypatch):
    table = f"{new_run_dir(spark, 'test-retry')}/customer"
    files = {"in/a.json": [1, "bad"], "in/b.json": [2, 3, "bad"], "in/c.json": ["bad"]}
    committed = V._append_commits

    def fail(*args):
        raise OSError("made up: storage is gone")

    for step in range(2):  # the seed load fails, then the merge
        monkeypatch.setattr(V, "_append_commits", fail)
        with pytest.raises(OSError):
            (lake.merge_files if step else lake.load_seed_files)(spark, _lines(spark, files), table)
        assert lake.read_quarantine(spark, table).count() == step
        monkeypatch.setattr(V, "_append_commits", committed)
        if not step:
            assert lake.load_seed_files(spark, _lines(spark, files), table) == 1
    # version 2 was written with rows of in/b.json; now an earlier file without any takes its number
    late = {"in/a.json": [1, "bad"], "in/0.json": ["bad"], "in/b.json": [2, 3, "bad"], "in/c.json": ["bad"]}
    assert lake.update_customer_lake(spark, _lines(spark, late), table) == [2, 3, 4]
    assert lake.update_customer_lake(spark, _lines(spark, late), table) == []
    assert [V.read_version(spark, table, "cust_id", v).count() for v in (1, 2, 3, 4)] == [1, 1, 3, 3]
    assert sorted((r.file_name, r.line_no) for r in lake.read_quarantine(spark, table).collect()) == [
        ("in/0.json", 1), ("in/a.json", 2), ("in/b.json", 3), ("in/c.json", 1)]


def _changes(spark, files):
    rows = [(name, i + 1, json.dumps({"cust_id": key, "state": state}), LANDED + dt.timedelta(hours=hour))
            for hour, (name, changes) in enumerate(files.items()) for i, (key, state) in enumerate(changes)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def test_a_withdrawn_file_leaves_no_trace_in_later_versions(spark):
    table = f"{new_run_dir(spark, 'test-withdraw')}/customer"
    files = {"in/a.json": [(1, "a"), (1, "a"), (2, "a")], "in/b.json": [(1, "b"), (3, "b"), (4, "b")],
             "in/c.json": [(4, "c"), (5, "c")]}

    def states(version=None):
        return sorted((r.cust_id, r.state) for r in V.read_version(spark, table, "cust_id", version).collect())

    lake.load_seed_files(spark, _changes(spark, files), table)
    lake.merge_files(spark, _changes(spark, files), table)
    merged = states()
    V.compact(spark, table, "cust_id")
    with pytest.raises(V.VersionError):
        V.withdraw(spark, table, "cust_id", "in/never.json")
    assert V.withdraw(spark, table, "cust_id", "in/b.json") == 5
    want = [(1, "a"), (1, "a"), (2, "a"), (4, "c"), (5, "c")]
    assert states() == want and states(3) == states(4) == merged
    assert V.list_versions(spark, table).filter("version_no = 5").first().row_count == len(want)
    with pytest.raises(V.VersionError):
        V.withdraw(spark, table, "cust_id", "in/b.json")
    V.compact(spark, table, "cust_id")
    # rows appended after an image of their key keep their own values until the next image
    lake.load_seed_files(spark, _changes(spark, {"new/a.json": [(5, "n"), (3, "n")]}), table)
    assert states() == sorted([*want, (5, "n"), (3, "n")])
    lake.merge_files(spark, _changes(spark, files | {"in/d.json": [(5, "d")]}), table)
    assert states() == sorted([*want[:-1], (5, "d"), (5, "d"), (3, "n")])


def test_erased_customers_are_in_no_version_and_all_other_rows_stay(spark):
    table = f"{new_run_dir(spark, 'test-erase')}/customer"
    files = {"in/a.json": [(1, "a"), (1, "a"), (2, "a")], "in/b.json": [(1, "b")], "in/c.json": [(3, "c"), (4, "c")]}

    def states(version=None):
        return sorted((r.cust_id, r.state) for r in V.read_version(spark, table, "cust_id", version).collect())

    lake.update_customer_lake(spark, _changes(spark, files), table)
    before = {v: states(v) for v in (1, 2, 3)}
    keys = spark.createDataFrame([(1,), (4,), (9,)], "cust_id long")
    for _ in range(2):  # the second time nothing is left to remove
        V.erase(spark, table, "cust_id", keys)
        for version, rows in before.items():
            assert states(version) == [r for r in rows if r[0] not in (1, 4)]
        last = V.list_versions(spark, table).orderBy("version_no").collect()[-1]
        assert (last.version_no, last.row_count) == (4, 2)
    lake.update_customer_lake(spark, _changes(spark, files | {"in/d.json": [(5, "d")]}), table)
    assert states() == [(2, "a"), (3, "c"), (5, "d")]


def test_erasure_writes_only_the_folders_that_hold_a_key(spark):
    path = f"{new_run_dir(spark, 'test-erase')}/rows"
    rows = [(1, "a", 0), (None, "n", 0), (2, "b", 0), (2, "b", 0), (1, "c", 1), (1, "c", 1), (3, "d", 2)]
    spark.createDataFrame(rows, "cust_id long, state string, part int").write.partitionBy("part").parquet(path)

    def files(folder):
        return sorted(glob.glob(f"{path}/part={folder}/*.parquet"))

    untouched, copies = files(2), set(glob.glob(f"{shared_dir(spark)}/tributary/erasure/*"))
    keys = spark.createDataFrame([(1,), (1,), (9,), (None,)], "cust_id long")
    for _ in range(2):
        erase_rows(spark.read.parquet(path), path, "part", "cust_id", keys)
        left = spark.read.parquet(path)
        assert left.columns == ["cust_id", "state", "part"]
        assert sorted(map(tuple, left.collect()), key=repr) == sorted((r for r in rows if r[0] != 1), key=repr)
    assert files(2) == untouched
    # the kept rows are written once, into the table
    assert set(glob.glob(f"{shared_dir(spark)}/tributary/erasure/*")) == copies


def test_publishing_twice_keeps_every_record(spark):
    path = f"{new_run_dir(spark, 'test-publish')}/topic"
    for _ in range(2):
        S.publish_topic(spark.range(10), path, "numbers")
    assert S.distinct_records(S.read_records(spark, path, ["numbers"])).count() == 20


def test_only_strict_json_objects_are_good_purchases(spark):
    texts = ['{"amount": 2}', "{'amount': 2}", '{"amount": 2} more', '{"amount": "NaN"}', '{"amount": NaN}', "[1]"]
    records = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)],
                                    "partition int, offset bigint, value binary")
    assert [r.offset for r in split_txn_records(records).filter("good").collect()] == [0]


def _change(offset, key, points, kind):
    fields = [{"field": "id", "type": "int32"}, {"field": "points", "type": kind}]
    value = {"schema": {"fields": [{"field": "after", "fields": fields}]},
             "payload": {"after": {"id": key, "points": points}, "op": "c",
                         "source": {"db": "d", "schema": "s", "table": "t", "ts_ms": 0, "lsn": offset}}}
    return (json.dumps({"payload": {"id": key}}).encode(), json.dumps(value).encode(), "feed.t", 0, offset)


def test_replica_reads_widened_columns_and_keeps_unfit_values(spark):
    root = new_run_dir(spark, "test-widen")
    changes = [_change(0, 1, 5, "int32"), _change(1, 2, 5_000_000_000, "int64"), _change(2, 3, "many", "int64")]
    for i, change in enumerate(changes):
        batch = spark.createDataFrame([change], "key binary, value binary, topic string, partition int, offset bigint")
        R.replicate_batch(spark, batch, i, root, "r_")
    got = R.read_replica(spark, root, "r_feed_t")
    assert dict(got.dtypes)["points"] == "bigint"
    assert {r.id: r.points for r in got.collect()} == {1: 5, 2: 5_000_000_000, 3: None}
    assert [(r.column, r.value) for r in R.unfit_values(spark, root, "r_feed_t").collect()] == [("points", "many")]


def test_history_counts_each_record_once(spark):
    root = new_run_dir(spark, "test-history")
    changes = [_change(0, 1, 5, "int32"), _change(1, 2, 6, "int32")]
    deleted = {"payload": {"before": {"cust_id": 1}, "op": "d", "source": {"lsn": 2}}}
    odd = [(b"k", text, "feed.t", 0, i) for i, text in enumerate([json.dumps(deleted).encode(), None, b"{"], 2)]
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    write = J.history_batch(spark, root)
    write(spark.createDataFrame([*changes, *odd] * 2, schema), 0)
    write(spark.createDataFrame(odd[1:], schema), 1)
    assert sorted(r.type for r in J.read_history(spark, root).collect()) == ["c", "c", "d"]
    counts = J.read_batch_counts(spark, root).orderBy("batch_id").select("rows", "upserts", "deletes").collect()
    assert [tuple(r) for r in counts] == [(3, 2, 1), (0, 0, 0)]


def test_columns_come_from_each_different_schema_once(spark):
    def change(offset, schema, row):
        value = {"schema": schema, "payload": {"after": row, "op": "c", "source": {"lsn": offset}}}
        return b"{}", json.dumps(value).encode(), "feed.t", 0, offset

    def fields(**types):
        return {"fields": [{"field": "after", "fields": [{"field": c, "type": t} for c, t in types.items()]}]}

    # made up for the test: schemas that are missing or of another shape declare nothing
    odd = [None, 5, "x", [], {"fields": 5}, {"fields": [5]}, {"fields": [{"field": "after", "fields": 5}]}]
    changes = [change(0, fields(id="int32", name="string"), {"id": 1}), change(1, fields(id="int64"), {"id": 2, "new": 3}),
               change(2, fields(id="int64"), None), *[change(i, schema, {"id": i}) for i, schema in enumerate(odd, 3)]]
    records = spark.createDataFrame(changes * 2, "key binary, value binary, topic string, partition int, offset bigint")
    seen = R._columns_seen(R.parse_feed(records, "r_"))
    got = {r.column: (r.pos, r.declared and tuple(r.declared), r.sent) for r in seen.collect()}
    assert got == {"id": (0, (2, "int64"), True), "name": (1, (0, "string"), False), "new": (1, None, True)}
    plan = seen._jdf.queryExecution().optimizedPlan().toString()
    assert all("Aggregate" in below for below in plan.split("Generate posexplode")[1:]) and "Generate posexplode" in plan


def test_counting_replica_rows_reads_no_row_images(spark):
    root = new_run_dir(spark, "test-sources")
    changes = [_change(0, 1, 5, "int32"), _change(1, 2, 6, "int32"), _change(2, 1, 7, "int32")]
    batch = spark.createDataFrame(changes, "key binary, value binary, topic string, partition int, offset bigint")
    R.replicate_batch(spark, batch, 0, root, "r_", ["s"], ["t"])
    found = R.source_tables(spark, root)
    assert [tuple(r) for r in found.collect()] == [("s", "t", True, "r_feed_t", ["id", "points"], 2, 0)]
    assert "_row:" not in found._jdf.queryExecution().executedPlan().toString()
