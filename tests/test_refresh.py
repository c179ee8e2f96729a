"""The refresh job resumes after a failure, stores nothing twice and shows no half-done run."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import _norm, _sort_key
from thermofleet.plans import refresh
from thermofleet.schemas import READINGS
from thermofleet.sources.tables import read_table
from thermofleet.streaming.rollups import RollupStore


def rows(df):
    return sorted((tuple(map(_norm, r)) for r in df.collect()), key=_sort_key)


def test_stored_rows_of_some_days_are_read_without_a_shuffle(spark, scratch):
    """Also where Spark can't tell that the days are few."""
    day = dt.datetime(2025, 5, 4, 12, tzinfo=dt.timezone.utc)
    times = [day - dt.timedelta(days=i) for i in range(3)]
    readings = spark.createDataFrame([(t, i, t.date(), 20.5, True) for i, t in enumerate(times)], READINGS)
    store = RollupStore(spark, scratch)
    store.apply_batch(readings, 0)
    days = spark.createDataFrame([(day.date(),)], "partition_date date").distinct()
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        for rows in (store.readings(days), store._newest("Minute", days)):
            assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
            assert [r.node_id for r in rows.collect()] == [0]
    finally:
        spark.conf.set(name, before)
