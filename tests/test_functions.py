"""Small functions whose result depends on exact text, times or ids."""

import datetime as dt
import decimal
import hashlib
import json
import random
import uuid

from pyspark.sql import functions as F

from tributary.functions import ids, timeparse
from tributary.functions.jsontypes import plain_number
from tributary.operators.relational import sort_rows
from tributary.operators.schema_infer import infer_paths, paths_to_struct


def test_numbers_are_written_without_exponent(spark):
    draw = random.Random(4)
    values = [1e20, -1e-20, 1.5e-3, 5.0, 0.0, 12345678901.25, 1.7976931348623157e308, 2.5e-300, -9.99e7, 1e7]
    values += [draw.uniform(-1, 1) * 10.0 ** draw.randint(-30, 30) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(
        "v", F.col("v").cast("string").alias("given"), plain_number(F.col("v").cast("string")).alias("t")).collect()
    for r in rows:
        assert "E" not in r.t and "." in r.t and float(r.t) == r.v
        assert decimal.Decimal(r.t) == decimal.Decimal(r.given)


def test_field_names_may_hold_dots_and_brackets(spark):
    docs = [{"a.b": 1, "a": {"b": "x"}, "l[]": [{"c.d": 2.5}]}, {"a.b": None}]
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "id long, t string")
    paths = infer_paths(df.select("id", F.parse_json("t").alias("doc")), "id", "doc")
    assert paths_to_struct(paths.collect()).simpleString() == \
        "struct<a:struct<b:string>,a.b:bigint,l[]:array<struct<c.d:double>>>"


def test_rows_sort_by_all_columns(spark):
    df = spark.createDataFrame([(2, "a"), (1, "b"), (1, "a"), (None, "z")], "n int, t string").repartition(3)
    assert [tuple(r) for r in sort_rows(df, ["n", "t"]).collect()] == [(None, "z"), (1, "a"), (1, "b"), (2, "a")]


def test_row_keys_and_times_follow_from_their_input(spark):
    df = spark.createDataFrame([("t", 1, dt.datetime(2026, 3, 2, 4, 5, 6, 789000))], "topic string, offset int, at timestamp")
    keyed = ids.with_row_key(df, ["topic", "offset"]).first()
    assert keyed.row_id == str(uuid.UUID(hashlib.md5(b'{"topic":"t","offset":1}').hexdigest()))
    fresh = {r.row_id for r in ids.with_row_key(spark.range(50)).collect()}
    assert len(fresh) == 50 and all(str(uuid.UUID(i)) == i for i in fresh)
    before = dt.datetime.now()
    tagged = {r.ingest_time for r in ids.with_ingest_time(spark.range(5)).collect()}
    assert len(tagged) == 1 and before <= tagged.pop() <= dt.datetime.now()
    written = timeparse.format_time(df.withColumn("at", F.lit("2026-03-02 04:05:06.789").cast("timestamp")), ["at"])
    assert written.first().at == "2026-03-02 04:05:06"
