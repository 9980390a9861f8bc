"""Plans that hold when tables grow: no whole table in one place, no sort of whole messages before a shuffle."""

import datetime as dt
import json

import pytest

from tributary.operators import archive
from tributary.schemas import RECORD_SCHEMA
from tributary.session import new_run_dir
from tributary.sources.topics import backfill_range

NOON = dt.datetime(2026, 3, 1, 12)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_messages_are_not_sorted_before_they_are_dealt_out(spark, capsys):
    rows = [(None, b"{}", "t", 0, i, NOON, 0) for i in (1, 1, 2, 3)]
    got = backfill_range(spark.createDataFrame(rows, RECORD_SCHEMA), "t", {0: (1, 3)})
    before_shuffle = _plan(got, capsys).split("Exchange", 1)[1]
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
    assert sorted(r.offset for r in got.collect()) == [1, 2]


def test_archived_messages_are_not_sorted_before_they_are_dealt_out(spark, capsys, monkeypatch):
    class Written(Exception):
        pass

    def write(df, *args):
        raise Written(df)

    records = spark.createDataFrame([(None, b"{}", "t", 0, i, NOON, 0) for i in (1, 1, 2)], RECORD_SCHEMA)
    monkeypatch.setattr(archive.K, "write_batch", write)
    with pytest.raises(Written) as seen:
        archive.archive_records(records, new_run_dir(spark, "test-large"))
    before_shuffle = _plan(seen.value.args[0], capsys).split("Exchange hashpartitioning", 1)[1]
    assert "Sort" not in before_shuffle and "Aggregate(" not in before_shuffle
