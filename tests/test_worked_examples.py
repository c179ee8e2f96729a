"""Small inputs whose results are worked out by hand from each job's rules."""

from __future__ import annotations

import pytest
from builders import config, message, messages, patches, readings, ts
from pyspark.sql import functions as F

from thermofleet.operators import configuration, control, quality, sessions

JAN6 = (2025, 1, 6)


def test_settings_after_each_patch(spark):
    stored = config(spark, [(7, "hall", 20.0, None)])
    changes = patches(spark, [(1, ts(*JAN6, 9), 7, None, 21.0, None), (2, ts(*JAN6, 8), 7, "", None, 0.5),
                              (3, ts(*JAN6, 7), 8, None, None, None)])
    got = configuration.config_history(stored, changes).withColumn("hour", F.hour("valid_to")).collect()
    assert {r.seq: (r.name, r.target_temp, r.temp_tolerance, r.hour) for r in got} == {
        1: ("hall", 21.0, None, 8), 2: ("", 21.0, 0.5, None), 3: (None, None, None, None)}


def test_gaps_between_sessions_may_be_negative(spark):
    stats = spark.createDataFrame([
        (1, 7, ts(*JAN6, 10), ts(*JAN6, 10, 5)), (2, 7, ts(*JAN6, 10, 4), ts(*JAN6, 10, 9)),
        (3, 7, ts(*JAN6, 10, 10), ts(*JAN6, 10, 11)), (4, 8, ts(*JAN6, 10), ts(*JAN6, 11))],
        "session_id long, node_id long, connected_at timestamp, last_active timestamp")
    got = sessions.reconnect_gaps(stats).collect()
    assert {r.session_id: (r.prev_session_id, r.gap_s) for r in got} == {2: (1, -60.0), 3: (2, 60.0)}


def test_sessions_live_for_thirty_seconds(spark):
    log = messages(spark, [
        message(1, ts(*JAN6, 10), addr="a:1", kind="handshake", sender_id=7),
        message(2, ts(*JAN6, 10, 0, 10), addr="b:1", kind="handshake", sender_id=7),
        message(3, ts(*JAN6, 10, 0, 9), addr="c:1", kind="handshake", sender_id=8),
        message(4, ts(*JAN6, 10, 0, 20), addr="a:1", nonce=1, sender_id=7, inside_temp=20),
        message(5, ts(*JAN6, 10, 0, 41), addr="a:1", nonce=2, sender_id=7, inside_temp=20)])
    got = sessions.live_sessions(sessions.session_verdicts(log), ts(*JAN6, 10, 0, 40)).collect()
    assert {(r.addr, r.node_id, r.newest_for_node) for r in got} == {("a:1", 7, False), ("b:1", 7, True)}


def test_readings_on_the_edge_of_the_band_are_inside(spark):
    raw = readings(spark, [(ts(*JAN6, h), 7, t, True) for h, t in
                           enumerate([18.9375, 19.0, 20.0, 21.0, 21.0625, None, 25.0])])
    band = spark.createDataFrame([(7, 19.0, 21.0)], "node_id long, lo float, hi float")
    [got] = control.comfort_band_compliance(raw, band).collect()
    assert (got.below, got.inside, got.above) == (1, 3, 2)


def test_heating_rates_of_neighbouring_readings(spark):
    raw = readings(spark, [
        (ts(*JAN6, 9, 59), 7, 20.0, False),   # to the next hour's reading: -60 degrees an hour
        (ts(*JAN6, 10, 0), 7, 19.0, True),    # +120
        (ts(*JAN6, 10, 1), 7, 21.0, True),    # next one too far away
        (ts(*JAN6, 10, 4), 7, 21.0, None),    # heater unknown
        (ts(*JAN6, 10, 5), 7, 22.0, False)])
    [got] = quality.heating_rate_fit(raw).collect()
    assert (got.n_off, got.n_on) == (1, 1)
    assert (got.a, got.b) == pytest.approx((-60.0, 180.0))
