"""Hand-worked results of the gateway, sensor and heating analyses."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from builders import events, message, messages, ts
from thermofleet import schemas
from thermofleet.operators import connections, control, device_log, heating
from thermofleet.operators import sessions as S

DAY = ts(2025, 5, 1)


def at(*hms):
    return DAY.replace(hour=hms[0], minute=hms[1], second=hms[2] if len(hms) > 2 else 0)


def test_connected_nodes(spark):
    """Touching sessions of two nodes count together, those of one node once."""
    rows = [(1, 7, at(10, 30), at(11, 15)), (2, 8, at(11, 15), at(11, 15)), (3, 7, at(11, 15), at(11, 30)),
            (4, 9, at(13, 0), at(13, 30)), (5, None, at(8, 0), at(9, 0))]
    stats = spark.createDataFrame(rows, "session_id long, node_id long, connected_at timestamp, last_active timestamp")
    got = [(r.peak, r.mean_connected) for r in connections.connected_nodes_hourly(stats).orderBy("hour").collect()]
    assert got == [(1, 0.5), (2, 0.5), (0, 0.0), (1, 0.5)]
    assert connections.connected_nodes_hourly(stats.filter("false")).count() == 0


def test_lost_frames(spark):
    """Accepted 0, 1 and 4, then stale 3 and a replay of 1; another session reaches the last nonce."""
    rows = [message(1, at(10, 0), kind="handshake", sender_id=7)]
    rows += [message(2 + i, at(10, 0, i + 1), nonce=n) for i, n in enumerate([0, 1, 4, 3, 1])]
    rows += [message(10, at(10, 0), "b:1", kind="handshake", sender_id=8),
             message(11, at(10, 0, 1), "b:1", nonce=2 ** 64 - 1)]
    got = connections.session_frame_loss(S.session_verdicts(messages(spark, rows))).orderBy("session_id").collect()
    assert [(int(r.frames_sent), r.accepted, r.rejected, int(r.lost)) for r in got] == [
        (5, 3, 1, 1), (2 ** 64, 1, 0, 2 ** 64 - 1)]


@pytest.mark.parametrize("temps, offsets", [
    ([20, 23], [-3, 3]), ([20, 20.5, 23], [-1.75, -1, 2.75]), ([20, 21, 21, 25], [-1, 0, 0, 4])])
def test_sensor_offsets(spark, temps, offsets):
    rows = [(i, 7, DAY, "temp", i, float(t), None) for i, t in enumerate(temps)]
    rows += [(50, 7, DAY, "temp", 9, math.nan, None), (51, 8, DAY, "temp", 1, 20.0, None)]
    log = spark.createDataFrame(rows, schemas.DEVICE_EVENTS)
    got = device_log.sensor_offsets_daily(log).orderBy("sensor_id").collect()
    assert [r.mean_offset for r in got] == offsets and [r.mean_abs_offset for r in got] == [*map(abs, offsets)]


def test_equal_sensors_have_a_spread_of_plain_zero(spark):
    log = spark.createDataFrame([(i, 7, DAY, "temp", i, 20.0, None) for i in (1, 2)], schemas.DEVICE_EVENTS)
    assert math.copysign(1, device_log.sensor_spread(log).first().spread) == 1


def steps(*rows):
    """Events a minute apart: a temperature, or a setpoint as (target, tolerance)."""
    return [(i, 7, at(10, i), "params", None, *r) if isinstance(r, tuple) else (i, 7, at(10, i), "temp", r, None, None)
            for i, r in enumerate(rows)]


def test_cycles_and_responses_across_chunks(spark):
    log = events(spark, steps(18, 19, 20, 21, math.nan, 19, 18, (10, 1), 17, (17.5, 0.5), (30, 1), 28, 29.0, 25))
    for chunk in (2, 1 << 20):
        states = control.hysteresis_state(log, chunk)
        cycles = heating.heating_cycles(states, chunk).orderBy("event_seq").collect()
        assert [(c.event_seq, c.on_s, c.peak_temp, c.overshoot) for c in cycles] == [
            (0, 120.0, 21.0, 1.5), (6, 60.0, None, None), (10, None, None, None)]
        found = heating.setpoint_response(log, chunk).orderBy("event_seq").collect()
        assert [(r.event_seq, r.from_temp, r.response_s) for r in found] == [
            (7, 18.0, None), (9, 17.0, 0.0), (10, 17.0, 120.0)]
