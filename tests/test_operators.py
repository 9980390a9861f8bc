"""Operators checked on small rows built here, against brute-force versions or exact round trips."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import Row, Window, functions as F
from tributary.operators import cdc as C
from tributary.operators import versions as V
from tributary.operators.landed import customer_line_reasons, parse_customer_lines, parse_purchase_lines
from tributary.operators.ordered import with_neighbors, with_position, with_prior_max
from tributary.operators.schema_infer import infer_paths, paths_to_struct, round_trip
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_ROW_SCHEMA, CUSTOMER_SCHEMA, LOYALTY_CARD_ROW_SCHEMA
from tributary.session import new_run_dir

LANDED = dt.datetime(2026, 3, 2, 1, 0)


def _lines(spark, rows):
    return spark.createDataFrame([(f, n, line, LANDED) for f, n, line in rows],
                                 "file_name string, line_no bigint, line string, landed_at timestamp")


def test_customer_line_validity(spark):
    rows = [
        ("f/a.json", 1, '{"cust_id": 1, "first_name": "Zoë", "last_name": "O\'Neil"}'),
        ("f/a.json", 2, '{"cust_id": "2", "first_name": "quoted key"}'),
        ("f/a.json", 3, '{"cust_id": 1.0}'),
        ("f/a.json", 4, '{"cust_id": 18446744073709551616}'),
        ("f/a.json", 5, '{"cust_id": 5, "first_name": 7}'),
        ("f/a.json", 6, '{"cust_id": 6, "first_name": "x", "loyalty_tier": "gold"}'),
        ("f/a.json", 7, '{"cust_id": 7, "first_name": "tr'),
        ("f/a.json", 8, "   "),
        ("f/a.json", 9, '  {"cust_id": 9, "zip_code": "01234", "state": null}  '),
        ("f/a.json", 10, '{"CUST_ID": 10}'),
        ("f/a.json", 10, '{"CUST_ID": 10}'),
    ]
    out = {r.line_no: r for r in parse_customer_lines(_lines(spark, rows)).collect()}
    assert len(out) == 10
    assert [n for n, r in sorted(out.items()) if r.valid] == [1, 6, 9]
    assert out[1].first_name == "Zoë" and out[1].last_name == "O'Neil" and out[1].cust_id == 1
    assert out[9].zip_code == "01234" and out[9].state is None


def test_purchase_amount_text(spark):
    rows = [("p/a.json", 1, '{"transact_id": "t1", "amount": 78.05, "cust_id": 1}'),
            ("p/a.json", 2, '{"transact_id": "t2", "amount": 5, "cust_id": null}'),
            ("p/a.json", 3, '{"transact_id": "t3", "amount": "12.50"}'),
            ("p/a.json", 4, '{"transact_id": "t4", "amount": -3.5, "cust_id": "9"}')]
    out = {r.line_no: r for r in parse_purchase_lines(_lines(spark, rows)).collect()}
    assert [out[i].amount for i in (1, 2, 3)] == ["78.05", "5.0", "12.50"]
    assert out[2].valid and out[3].valid and not out[4].valid


def test_constraint_reasons(spark):
    long_title = "x" * 51
    rows = [("f/a.json", 1, '{"cust_id": 1}'), ("f/a.json", 2, '{"cust_id": 1}'),
            ("f/a.json", 3, json.dumps({"cust_id": 3, "job_title": long_title})),
            ("f/a.json", 4, '{"first_name": "no key"}'), ("f/a.json", 5, "not json"),
            ("f/b.json", 1, '{"cust_id": 1}')]
    out = {(r.file_name, r.line_no): r.reasons for r in customer_line_reasons(_lines(spark, rows)).collect()}
    assert out[("f/a.json", 1)] == ["duplicate_key"] and out[("f/a.json", 2)] == ["duplicate_key"]
    assert out[("f/a.json", 3)] == ["too_long:job_title"]
    assert out[("f/a.json", 4)] == ["null_key"] and out[("f/a.json", 5)] == ["not_json"]
    assert out[("f/b.json", 1)] == []


def _customers(spark, rows):
    full = [tuple([r.get(c) for c in CUSTOMER_ATTRIBUTES] + [r["cust_id"]]) for r in rows]
    return spark.createDataFrame(full, CUSTOMER_SCHEMA)


def test_versions_overlay_compact_and_errors(spark):
    table = f"{new_run_dir(spark, 'test')}/customer"
    V.create_table(spark, table, CUSTOMER_SCHEMA)
    seed = _customers(spark, [{"cust_id": 1, "first_name": "a"}, {"cust_id": 1, "first_name": "b"},
                              {"cust_id": 2, "first_name": "c", "city": "x"}])
    V.commit_full(spark, table, seed, row_count=3)
    img = _customers(spark, [{"cust_id": 1, "first_name": "z"}, {"cust_id": 3, "first_name": "new"},
                             {"cust_id": 2, "first_name": "c2"}])
    img = img.withColumn(V.VERSION_COL, F.when(F.col("cust_id") == 2, 3).otherwise(2))
    V.commit_deltas(spark, table, img, [
        {"version_no": 2, "source_file": "f2", "row_count": 4},
        {"version_no": 3, "source_file": "f3", "row_count": 4}])

    def read(v=None):
        return sorted((r.cust_id, r.first_name, r.city) for r in V.read_version(spark, table, "cust_id", v).collect())

    v1, v2, v3 = read(1), read(2), read(3)
    assert v1 == [(1, "a", None), (1, "b", None), (2, "c", "x")]
    assert v2 == [(1, "z", None), (1, "z", None), (2, "c", "x"), (3, "new", None)]
    assert v3 == [(1, "z", None), (1, "z", None), (2, "c2", None), (3, "new", None)]
    V.compact(spark, table, "cust_id")
    assert read() == v3 and read(1) == v1 and read(2) == v2
    versions = V.list_versions(spark, table).orderBy("version_no").collect()
    assert [v.parent_id for v in versions[1:]] == [v.snapshot_id for v in versions[:-1]]
    assert all(a.committed_at < b.committed_at for a, b in zip(versions, versions[1:]))
    with pytest.raises(V.VersionError):
        V.read_version(spark, table, "cust_id", 99)
    with pytest.raises(V.VersionError):
        V.read_as_of(spark, table, "cust_id", dt.datetime(2000, 1, 1))


def test_neighbors_and_prior_max_match_plain_windows(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randrange(30)}", off, rnd.randrange(50))
            for off in rnd.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "key string, offset bigint, lsn bigint")
    w = Window.partitionBy("key").orderBy("offset")
    want = {(r.key, r.offset): (r.p, r.n, r.m) for r in df.select(
        "key", "offset", F.lag("offset").over(w).alias("p"), F.lead("offset").over(w).alias("n"),
        F.max("lsn").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m")).collect()}
    nb = with_neighbors(df, ["key"], "offset", ["lsn"], slices=16)
    got = {(r.key, r.offset): (r._prev.o if r._prev else None, r._next.o if r._next else None)
           for r in nb.collect()}
    assert got == {k: v[:2] for k, v in want.items()}
    pm = {(r.key, r.offset): r._prior_max for r in
          with_prior_max(df, ["key"], "offset", "lsn", slices=16).collect()}
    assert pm == {k: v[2] for k, v in want.items()}


def _envelope(op, cust_id, lsn, first_name=None, ts=1000):
    row = {"cust_id": cust_id, "first_name": first_name}
    payload = {"before": {"cust_id": cust_id} if op == "d" else None,
               "after": None if op == "d" else row, "op": op, "ts_ms": ts + 3,
               "source": {"db": "datagen", "schema": "datagen", "table": "customer", "lsn": lsn,
                          "ts_ms": ts, "txId": lsn}}
    return json.dumps({"schema": {}, "payload": payload}).encode()


def test_apply_changes_is_order_and_batch_free(spark):
    changes = [("c", 1, 10, "a"), ("u", 1, 20, "b"), ("d", 1, 30, None), ("u", 1, 25, "late"),
               ("c", 2, 11, "x"), ("d", 2, 12, None), ("c", 2, 13, "again"), ("r", 3, 1, "snap")]
    recs = [(None, _envelope(op, k, lsn, name), "t", 0, i, None, 0)
            for i, (op, k, lsn, name) in enumerate(changes)]
    recs.append((None, None, "t", 0, 99, None, 0))
    recs.append((None, b"{broken", "t", 0, 100, None, 0))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"

    def replica(rows):
        ch = C.decode_changes(spark.createDataFrame(rows, schema), CUSTOMER_ROW_SCHEMA)
        return sorted((r.cust_id, r.first_name, r["__deleted"], r["__lsn"])
                      for r in C.apply_changes(ch, CUSTOMER_ROW_SCHEMA, "cust_id").collect())

    expected = [(1, None, True, 30), (2, "again", False, 13), (3, "snap", False, 1)]
    assert replica(recs) == expected
    rnd = random.Random(1)
    shuffled = recs + recs[:3]
    rnd.shuffle(shuffled)
    assert replica(shuffled) == expected


def test_envelope_round_trip(spark):
    rows = _customers(spark, [{"cust_id": 1, "first_name": "O'Brien", "zip_code": "01234", "city": "Zürich"},
                              {"cust_id": 2}])
    snap = C.snapshot_changes(rows, lsn=F.lit(5), ts_ms=F.lit(1000))
    env = C.encode_envelopes(snap, CUSTOMER_SCHEMA, "cust_id", "pgfeed.datagen.customer")
    env = env.select("key", "value", "topic", F.lit(0).alias("partition"),
                     F.monotonically_increasing_id().alias("offset"))
    back = C.decode_changes(env, CUSTOMER_ROW_SCHEMA).select("p.op", "p.after.*", "p.source.lsn")
    got = sorted((r.cust_id, r.first_name, r.zip_code, r.city, r.op, r.lsn) for r in back.collect())
    assert got == [(1, "O'Brien", "01234", "Zürich", "r", 5), (2, None, None, None, "r", 5)]


def test_schema_inference(spark):
    docs = ['{"a": 1, "b": "x", "c": {"d": [1, 2.5]}, "n": null}', '{"a": 99999999999999999999, "b": 3}',
            '{"a": 2, "e": [{"f": true}]}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, t string")
    df = df.select("id", F.parse_json("t").alias("doc"))
    got = {r.path: (r.type, r.lines_with_field) for r in
           infer_paths(df, "id", "doc", count_docs=True).collect()}
    assert got == {"a": ("decimal(20,0)", 3), "b": ("string", 2), "c": ("struct", 1), "c.d": ("array", 1),
                   "c.d[]": ("double", 1), "n": ("string", 1), "e": ("array", 1), "e[]": ("struct", 1),
                   "e[].f": ("boolean", 1)}
    schema = round_trip(paths_to_struct([Row(path=k, type=v[0]) for k, v in got.items()]))
    assert schema.fieldNames() == ["a", "b", "c", "e", "n"]


def test_card_schema_round_trip(spark):
    rows = spark.createDataFrame([(1, 5, "gold", 10, "2026-03-01 00:00:00")], LOYALTY_CARD_ROW_SCHEMA)
    snap = C.snapshot_changes(rows, table="loyalty_card", lsn=F.lit(1), ts_ms=F.lit(1))
    env = C.encode_envelopes(snap, LOYALTY_CARD_ROW_SCHEMA, "card_id", "pgfeed.datagen.loyalty_card")
    value = json.loads(env.first().value.decode())
    assert [f["type"] for f in value["schema"]["fields"][1]["fields"]] == ["int64", "int64", "string", "int64", "string"]


def test_global_position_matches_a_sort(spark):
    rnd = random.Random(9)
    rows = [(rnd.randrange(1000), f"f{i:05d}") for i in range(2500)]
    df = spark.createDataFrame(rows, "t int, name string")
    got = {(r.t, r.name): r.pos for r in with_position(df, ["t", "name"], "pos").collect()}
    want = {row: i for i, row in enumerate(sorted(rows), start=1)}
    assert got == want
