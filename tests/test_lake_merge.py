"""The lake merge and its versions against a brute-force, file-by-file application in Python."""

import os

import pytest
from pyspark.sql import functions as F

from tributary.operators import versions as V
from tributary.operators.landed import parse_customer_lines
from tributary.plans import lake
from tributary.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS


def _brute_force(spark, folder):
    lines = spark.read.parquet(f"{folder}/customer_files.parquet")
    parsed = parse_customer_lines(lines).filter("valid").collect()
    files = {}
    for r in lines.groupBy("file_name").agg(F.min("landed_at").alias("t")).collect():
        files[r.file_name] = r.t
    folders = {}
    for f, t in files.items():
        folders.setdefault(f.rsplit("/", 1)[0], []).append((t, f))
    seeds = {min(v)[1] for v in folders.values()}
    order = sorted((t, f) for f, t in files.items() if f not in seeds)
    by_file = {}
    for r in parsed:
        by_file.setdefault(r.file_name, []).append(r)
    table = [tuple(r[c] for c in CUSTOMER_COLUMNS) for f in seeds for r in by_file.get(f, [])]
    states = [sorted(table, key=repr)]
    for _, f in order:
        src = {}
        for r in sorted(by_file.get(f, []), key=lambda r: r.line_no):
            src[r.cust_id] = tuple(r[c] for c in CUSTOMER_COLUMNS)
        keys = {row[-1] for row in table}
        table = [src.get(row[-1], row) for row in table] + [v for k, v in src.items() if k not in keys]
        states.append(sorted(table, key=repr))
    return states


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_merge_versions_match_sequential_application(spark, data_root, name):
    folder = os.path.join(data_root, name)
    states = _brute_force(spark, folder)
    table_dir = lake.build_customer_lake(spark, folder)
    versions = V.list_versions(spark, table_dir).orderBy("version_no").collect()
    assert [v.version_no for v in versions] == list(range(1, len(states) + 1))
    assert [v.row_count for v in versions] == [len(s) for s in states]
    for v, want in zip(versions, states):
        got = V.read_version(spark, table_dir, "cust_id", v.version_no).select(*CUSTOMER_COLUMNS).collect()
        assert sorted((tuple(r) for r in got), key=repr) == want, v.version_no
    assert CUSTOMER_ATTRIBUTES[0] == "first_name"
