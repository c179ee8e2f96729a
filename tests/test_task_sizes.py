"""Larger tables are dealt out to more tasks."""

from __future__ import annotations

from thermofleet.sources import tables


def test_shuffle_partitions_follow_the_table(spark, data_dir, monkeypatch):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    try:
        monkeypatch.setattr(tables, "PARTITION_BYTES", 1000)
        tables.read_table(spark, f"{data_dir}/sf0.001", "telemetry_raw")
        many = int(spark.conf.get(name))
        assert many > 50
        tables.read_table(spark, f"{data_dir}/sf0.001", "node_config")
        assert int(spark.conf.get(name)) == many
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
