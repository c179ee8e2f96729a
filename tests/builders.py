"""Small hand-built inputs for the tests, with the library's declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from thermofleet import schemas

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def readings(spark, rows):
    """rows: (received_at, node_id, inside_temp, heater_on)."""
    data = [(t, n, t.date(), None if v is None else float(v), h) for t, n, v, h in rows]
    return spark.createDataFrame(data, schemas.READINGS)


def config(spark, rows):
    return spark.createDataFrame(
        [(n, name, None if t is None else float(t), None if d is None else float(d))
         for n, name, t, d in rows], schemas.NODE_CONFIG)


def patches(spark, rows):
    """rows: (seq, updated_at, node_id, name, target, tolerance)."""
    return spark.createDataFrame(
        [(s, u, n, name, None if t is None else float(t), None if d is None else float(d))
         for s, u, n, name, t, d in rows], schemas.CONFIG_PATCHES)


def message(seq, t, addr="10.0.0.1:5000", direction="in", kind="telemetry", frame_len=40,
            nonce=None, valid=True, sender_id=None, inside_temp=None, heater_enabled=None,
            ping_id=None, target_temp=None, temp_tolerance=None):
    return (seq, t, addr, direction, kind, frame_len,
            None if nonce is None else Decimal(nonce), valid, sender_id,
            None if inside_temp is None else float(inside_temp), heater_enabled,
            None if ping_id is None else Decimal(ping_id),
            None if target_temp is None else float(target_temp),
            None if temp_tolerance is None else float(temp_tolerance))


def messages(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES)


def events(spark, rows):
    """rows: (event_seq, node_id, event_at, kind, temp, target, tolerance)."""
    return spark.createDataFrame(
        [(s, n, t, k, None if v is None else float(v), None if a is None else float(a),
          None if b is None else float(b)) for s, n, t, k, v, a, b in rows],
        schemas.CONTROLLER_EVENTS)
