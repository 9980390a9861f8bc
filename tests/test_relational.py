"""General operators on rows built here: MERGE semantics, keyed latest, corrupt splits, constraints."""

import pytest
from pyspark.sql import types as T

from tributary.operators.merge import AmbiguousMergeError, merge_upsert
from tributary.operators.relational import (check_constraints, decode_json, evolve_schema, expand_struct,
                                            join_fanout, latest_per_key, project, split_corrupt)

SCHEMA = "cust_id bigint, name string, city string"


def test_merge_upsert_semantics(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "n", "z")], SCHEMA)
    source = spark.createDataFrame([(1, "A", None), (3, "new", "w"), (3, "new2", "v"), (None, "s", "t")], SCHEMA)
    got = sorted(merge_upsert(target, source, "cust_id").collect(), key=repr)
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, "A", None), (2, "b", "y"), (None, "n", "z"), (3, "new", "w"), (3, "new2", "v"), (None, "s", "t")],
        key=repr)


def test_merge_upsert_rejects_ambiguous_matches(spark):
    target = spark.createDataFrame([(1, "a", "x")], SCHEMA)
    source = spark.createDataFrame([(1, "A", None), (1, "B", None)], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        merge_upsert(target, source, "cust_id")


def test_latest_per_key_with_hot_key_and_null_key(spark):
    rows = [(7, i, f"v{i}") for i in range(500)] + [(1, 3, "one"), (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k bigint, o bigint, v string").repartition(8)
    got = {r.k: (r.o, r.v) for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert got == {7: (499, "v499"), 1: (3, "one"), None: (2, "n2")}


def test_split_corrupt_and_decode(spark):
    # Made-up messages for the test, including deliberately broken ones.
    recs = spark.createDataFrame([(1, '{"a": 1.5, "b": "x"}'), (2, '{"a": "1.5"}'), (3, "{trunc"),
                                  (4, "[1]"), (5, '{"b": 7}')], "id int, value string")
    schema = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.StringType())])
    good, bad = split_corrupt(recs, schema, keep=["id"])
    assert sorted(r.id for r in good.collect()) == [1, 5]
    assert sorted(r.id for r in bad.collect()) == [2, 3, 4]
    dec = {r.id: (r.a, r.b) for r in decode_json(recs, schema, keep=["id"]).collect()}
    assert dec[1] == (1.5, "x") and dec[5] == (None, "7") and dec[4] == (None, None)


def test_check_constraints(spark):
    df = spark.createDataFrame([(1, "ok", "x"), (2, None, "y"), (2, "d", "z"), (None, "k", "w"),
                                (4, "toolongname", "v")], SCHEMA)
    good, bad = check_constraints(df, "cust_id", not_null=["name"], max_len={"name": 5})
    assert [r.cust_id for r in good.collect()] == [1]
    reasons = sorted((r.cust_id, tuple(r.reasons)) for r in bad.collect() if r.cust_id is not None)
    assert reasons == [(2, ("duplicate_key",)), (2, ("duplicate_key", "null:name")), (4, ("too_long:name",))]


def test_projection_fanout_and_evolution(spark):
    df = spark.createDataFrame([(1, (5, "x"))], "id int, after struct<cust_id: bigint, name: string>")
    assert project(df, {"key": "after.cust_id"}).first().key == 5
    assert expand_struct(df, "after", keep=["id"]).columns == ["id", "cust_id", "name"]
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, n string")
    facts = spark.createDataFrame([(1, "t1"), (1, "t2"), (3, "t3")], "k int, t string")
    fan = join_fanout(dim, facts, "k", other_rows=2, limit=20).collect()
    assert len(fan) == 4 and {r.t for r in fan} == {"t1", "t2"}
    old = spark.createDataFrame([(1, "a")], "k int, n string")
    new = spark.createDataFrame([(2, "b", "email")], "k int, n string, channel string")
    assert sorted(map(tuple, evolve_schema(old, new).collect()), key=repr) == [(1, "a", None), (2, "b", "email")]
