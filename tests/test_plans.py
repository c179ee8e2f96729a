"""Plan shape: filters reach the scan, windows are partitioned, shuffles are few."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from thermofleet.plans import  fleet
from thermofleet.plans import rollups


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_range_query_pushes_time_bounds_to_parquet(spark, data_dir):
    text = plan_text(rollups.range_query(spark, f"{data_dir}/sf0.001"))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert pushed and all("received_at" in p for p in pushed)
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1


def test_readings_window_reads_only_needed_columns(spark, data_dir):
    text = plan_text(fleet.latest_in_range(spark, f"{data_dir}/sf0.001"))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    assert any("received_at" in s and "partition_date" not in s for s in schemas)


def test_minute_rollup_shuffles_raw_rows_once(spark, data_dir):
    text = plan_text(rollups.rollup_minute(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
