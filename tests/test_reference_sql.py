"""Jobs compared with their reference SQL, run on DuckDB over the same tables."""

import datetime
import decimal
import os

import duckdb
import pytest

from tributary.plans import cdc, customers, lake


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


SQL_TYPES = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
             "boolean": "BOOLEAN", "timestamp": "TIMESTAMP", "date": "DATE", "binary": "BLOB",
             "array<string>": "VARCHAR[]", "decimal(18,2)": "DECIMAL(18,2)"}


LAGS_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, "timestamp", decode(value) AS raw
             FROM cdc_records WHERE value IS NOT NULL),
ok AS MATERIALIZED (SELECT * FROM rec WHERE json_valid(raw) AND json_type(raw) = 'OBJECT')
SELECT topic, epoch_us("timestamp") // 1000 - TRY_CAST(try(json_extract(raw, '$.payload.source.ts_ms')) AS BIGINT) AS lag
FROM ok WHERE try(json_extract(raw, '$.payload.source.ts_ms')) IS NOT NULL
"""

KEYS_PER_DAY_SQL = """
WITH rec AS (SELECT DISTINCT ON (topic, partition, "offset") topic, key, decode(value) AS raw
             FROM cdc_records WHERE value IS NOT NULL),
ok AS MATERIALIZED (SELECT * FROM rec WHERE json_valid(raw)),
ch AS (SELECT topic, key, try(json_extract_string(raw, '$.payload.op')) AS op,
              TRY_CAST(try(json_extract(raw, '$.payload.source.lsn')) AS BIGINT) AS lsn,
              TRY_CAST(try(json_extract(raw, '$.payload.source.ts_ms')) AS BIGINT) AS ts_ms FROM ok),
d AS (SELECT DISTINCT ON (topic, key, lsn) * FROM ch WHERE op IN ('r', 'c', 'u', 'd'))
SELECT topic, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS changes,
       count(DISTINCT CAST(json_extract(decode(key), '$.payload.*')[1] AS BIGINT)) AS keys
FROM d GROUP BY 1, 2
"""


def test_lag_percentiles_are_observed_values_within_one_percent_rank(spark, duck, folder):
    lags = {}
    for topic, lag in duck.sql(LAGS_SQL).fetchall():
        lags.setdefault(topic, []).append(lag)
    got = cdc.cdc_lag_percentiles(spark, folder).collect()
    assert {r.topic for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.topic])
        n = len(values)
        assert r.records == n
        for q, est in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            target = max(1, -(-q * n // 1))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (r.topic, q)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_distinct_keys_within_five_percent(spark, duck, folder):
    exact = {(t, d): (c, k) for t, d, c, k in duck.sql(KEYS_PER_DAY_SQL).fetchall()}
    got = {(r.topic, r.day): (r.changes, r.distinct_keys) for r in cdc.distinct_keys_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (changes, keys) in exact.items():
        assert got[k][0] == changes
        assert abs(got[k][1] - keys) <= 0.05 * keys


def test_fanout_rows_come_from_the_report(spark, folder):
    fan = [tuple(r) for r in lake.customer_purchases_fanout(spark, folder).collect()]
    report = {tuple(r) for r in lake.customer_purchases(spark, folder).collect()}
    assert len(fan) == min(20, len(report) and 20)
    assert set(fan) <= report
