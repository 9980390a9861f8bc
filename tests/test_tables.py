"""Plain lake tables: JSON views, appends by name with casts, inserts by position, partitioned writes."""

import json
import os
import tempfile

from pyspark.sql import types as T

from tributary.operators.tables import (append_by_name, create_plain_table, insert_by_position,
                                        read_partitioned, read_plain_table, write_partitioned)
from tributary.session import new_run_dir
from tributary.sources.tables import json_view, read_json

TXN = T.StructType([T.StructField("transact_id", T.StringType()), T.StructField("amount", T.StringType()),
                    T.StructField("cust_id", T.LongType())])


def test_json_view_and_inferred_columns(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "t.json"), "w", encoding="utf-8") as f:
        for row in ({"transact_id": "a", "amount": 78.05, "cust_id": 1}, {"transact_id": "b", "cust_id": 2}):
            f.write(json.dumps(row) + "\n")
    df = read_json(spark, folder)
    assert df.columns == ["amount", "cust_id", "transact_id"]
    json_view(spark, "landed_txn", folder)
    assert spark.sql("SELECT count(*) AS n FROM landed_txn").first().n == 2


def test_append_by_name_casts_and_fills(spark):
    path = f"{new_run_dir(spark, 'test-tables')}/transactions"
    create_plain_table(spark, path, TXN)
    create_plain_table(spark, path, TXN)
    src = spark.createDataFrame([(5, 78.05, "a", "extra")], "cust_id int, amount double, transact_id string, x string")
    append_by_name(spark, src, path)
    append_by_name(spark, src.drop("amount"), path)
    rows = sorted(read_plain_table(spark, path).collect(), key=repr)
    assert [tuple(r) for r in rows] == [("a", "78.05", 5), ("a", None, 5)]
    insert_by_position(spark, spark.createDataFrame([("b", "1.5", 9)], "p string, q string, r bigint"),
                       path, ["p", "q", "r"])
    assert read_plain_table(spark, path).count() == 3


def test_partitioned_write_prunes(spark):
    path = f"{new_run_dir(spark, 'test-tables')}/by_state"
    df = spark.createDataFrame([(1, "NY"), (2, "ny"), (3, None), (4, "NY"), (5, "")], "cust_id bigint, state string")
    write_partitioned(df, path, ["state"])
    whole = read_partitioned(spark, path, df.schema)
    assert sorted(whole.collect(), key=repr) == sorted(df.collect(), key=repr)
    only = read_partitioned(spark, path, df.schema, {"state": "NY"})
    assert sorted(r.cust_id for r in only.collect()) == [1, 4]
    for value, ids in ((None, [3]), ("", [5])):
        assert [r.cust_id for r in read_partitioned(spark, path, df.schema, {"state": value}).collect()] == ids
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(state_folder" in plan
