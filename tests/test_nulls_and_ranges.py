"""Events with missing fields, and ranges that hold no time."""

from __future__ import annotations

import math

from builders import events, ts

from thermofleet.operators import control

NAN = math.nan


def test_missing_reading_is_reported_as_missing(spark):
    rows = events(spark, [(1, 7, ts(2025, 1, 6, 10), "temp", 19.0, None, None),
                          (2, 7, ts(2025, 1, 6, 11), "temp", None, None, None)])
    got = control.expected_device_reports(control.hysteresis_state(rows)).filter("report_no = 0")
    assert {r.event_seq: r.inside_temp for r in got.collect()} == {1: 19.0, 2: None}
