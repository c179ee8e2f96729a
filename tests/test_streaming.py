"""Each stream equals its batch twin after a stop mid-log and a restart from checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import UTC, readings, ts
from frames import _norm, _sort_key
from thermofleet.plans import  gateway, rollups
from thermofleet.sources.tables import read_table
from thermofleet.streaming.rollups import STORED, RollupStore

OTHER_TABLES = ["node_config", "config_patches", "controller_events", "device_messages",
                "telemetry_raw", "history_requests"]


def rows(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=_sort_key)


def assert_same(a, b, columns):
    ra, rb = rows(a, columns), rows(b, columns)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def split_location(spark, source, target, table, order):
    """Copy the tables; ``table`` becomes a folder whose second half lands later."""
    for name in OTHER_TABLES:
        if name != table:
            read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    df = read_table(spark, source, table)
    order = order or [F.monotonically_increasing_id()]
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    half = df.count() // 2
    first = ranked.filter(F.col("_pos") <= half).drop("_pos")
    second = ranked.filter(F.col("_pos") > half).drop("_pos")
    first.coalesce(1).write.parquet(f"{target}/{table}.parquet")
    return second


def append_rest(second, target, table):
    second.coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")


# Row order of the stored log: landing order (the file's own order for readings).
POSITION = {"telemetry_raw": None,
            "device_messages": ["seq"], "controller_events": ["event_seq"],
            "config_patches": ["seq"]}


def _all_rollups(spark, location):
    raw = read_table(spark, location, "telemetry_raw")
    from thermofleet.functions.timegrid import BUCKET_COLUMN, GRAINS
    from thermofleet.operators import rollups as R
    out = None
    for g in GRAINS:
        part = R.rollup(raw, g).select(
            F.lit(g.lower()).alias("grain"), "node_id", F.col(BUCKET_COLUMN[g]).alias("bucket"),
            "num_records", "inside_temp_avg",
            F.col("heater_ratio").cast("double").alias("heater_ratio"))
        out = part if out is None else out.unionByName(part)
    return out


def _gap_sessions(spark, location):
    return (gateway.sessionize_gap(spark, location).groupBy("gap_session_id")
            .agg(F.count("*").alias("messages")))


def test_late_reading_rewrites_only_its_buckets(spark, scratch):
    store = RollupStore(spark, scratch)

    def batch(number, *found):
        store.apply_batch(readings(spark, [(at, node, temp, True) for node, at, temp in found]),
                          number)

    def written(grain, number):
        folder = f"{store.table_root(grain)}/batch={number:08d}"
        return [(r.node_id, r.bucket.astimezone(UTC), r.num_records, r.inside_temp_avg)
                for r in spark.read.schema(STORED).parquet(folder).collect()]

    batch(0, (1, ts(2025, 3, 31, 10, 5), 10.0), (1, ts(2025, 3, 31, 11, 5), 20.0),
          (1, ts(2025, 4, 2, 10, 5), 30.0), (2, ts(2025, 3, 31, 10, 5), 5.0))
    late = (1, ts(2025, 3, 31, 10, 6), 40.0)
    batch(1, late)
    expected = {"Minute": (1, ts(2025, 3, 31, 10, 6), 1, 40.0),
                "Hour": (1, ts(2025, 3, 31, 10), 2, 25.0),
                "Day": (1, ts(2025, 3, 31), 3, 70 / 3),
                "Week": (1, ts(2025, 3, 31), 4, 25.0),
                "Month": (1, ts(2025, 3, 1), 3, 70 / 3)}
    assert {g: written(g, 1) for g in expected} == {g: [row] for g, row in expected.items()}
    before = rows(store.rollups(), store.rollups().columns)
    batch(1, late)
    batch(2, late)
    assert all(written(g, 2) == [] for g in expected)
    assert rows(store.rollups(), store.rollups().columns) == before


def test_store_has_one_file_a_partition(spark, scratch):
    found = [(ts(2025, 3, day, 10, node % 60), node, 20.0, True) for day in (3, 4, 5) for node in range(60)]
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        store = RollupStore(spark, scratch)
        store.apply_batch(readings(spark, found), 0)
    finally:
        spark.conf.set(name, before)
    for folder, partitions in ((f"{scratch}/readings", 3), (store.table_root("Minute"), 3),
                               (store.table_root("Hour"), 3), (store.table_root("Day"), 1)):
        files = [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
        assert len(files) == partitions
