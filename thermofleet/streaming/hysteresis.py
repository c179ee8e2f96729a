"""Heater-state tracking over a controller event stream, emitting each switch.

A node's events can arrive in any order across micro-batches; they wait in group state
until the event-time watermark passes them and are then applied in ``event_seq`` order.
The state per node is the controller's: lo, hi, current temperature and heater state,
in 32-bit float like the device. Only switches are emitted, each once.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from thermofleet.operators.control import DEFAULT_HI, DEFAULT_LO
from thermofleet.streaming.core import END_FLAG

OUTPUT = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("heater_on", T.BooleanType()),
    T.StructField("temp", T.FloatType()),
    T.StructField("threshold", T.FloatType()),
    T.StructField("cause", T.StringType()),
])

STATE = T.StructType([
    T.StructField("controller", T.StringType()),
    T.StructField("pending", T.StringType()),
])

_FIELDS = ["event_seq", "_at_us", "kind", "temp", "target_temp", "temp_tolerance", "_applies"]


def _num(v):
    """A JSON-safe float: NaN travels as the string 'nan'."""
    if v is None:
        return None
    f = float(v)
    return "nan" if math.isnan(f) else f


def _f32(v):
    if v is None:
        return None
    return np.float32(float("nan")) if v == "nan" else np.float32(v)


def step(ctl: dict, kind: str, temp, target, tolerance):
    """Apply one event to the controller state; return the switch made, if any."""
    f32 = np.float32
    if kind == "params" and target is not None and tolerance is not None:
        ctl["lo"] = float(f32(target) - f32(tolerance))
        ctl["hi"] = float(f32(target) + f32(tolerance))
    elif kind == "temp" and temp is not None:
        ctl["cur"] = float(temp)
    cur = ctl.get("cur")
    if cur is None:
        return None
    c, lo, hi = f32(cur), f32(ctl["lo"]), f32(ctl["hi"])
    if c < lo and not ctl["on"]:
        ctl["on"] = True
        return True, float(c), float(lo)
    if c > hi and ctl["on"]:
        ctl["on"] = False
        return False, float(c), float(hi)
    return None


def track_heater():
    """The ``applyInPandasWithState`` function for one node."""

    def fn(key, pdfs, state):
        node = key[0]
        ctl = {"lo": float(np.float32(DEFAULT_LO)), "hi": float(np.float32(DEFAULT_HI)),
               "cur": None, "on": False}
        pending = []
        if state.exists:
            c, p = state.get
            ctl = json.loads(c)
            if ctl.get("cur") == "nan":
                ctl["cur"] = float("nan")
            pending = json.loads(p)
        for pdf in pdfs:
            real = pdf[~pdf[END_FLAG].astype(bool)]
            for rec in real[_FIELDS].itertuples(index=False, name=None):
                seq, at, kind, *values, applies = rec
                values = [_num(v) if applies else None for v in values]
                pending.append([int(seq), int(at), kind, *values])
        if node is None:
            return
        watermark_us = state.getCurrentWatermarkMs() * 1000
        pending.sort(key=lambda r: r[0])
        out = []
        done = 0
        for seq, at, kind, temp, target, tol in pending:
            if at >= watermark_us:
                break
            done += 1
            switch = step(ctl, kind, _f32(temp), _f32(target), _f32(tol))
            if switch is not None:
                on, t, bound = switch
                out.append((seq, node, pd.Timestamp(at, unit="us", tz="UTC"), on, t, bound, kind))
        pending = pending[done:]
        saved = dict(ctl)
        if saved["cur"] is not None and math.isnan(saved["cur"]):
            saved["cur"] = "nan"
        state.update((json.dumps(saved), json.dumps(pending)))
        if pending:
            wake = max(pending[0][1] // 1000 + 1, state.getCurrentWatermarkMs() + 1)
            state.setTimeoutTimestamp(wake)
        if out:
            yield pd.DataFrame(out, columns=OUTPUT.fieldNames())

    return fn


def tracked(events: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Switches of every node's controller over an event stream with an ``_end`` flag."""
    from pyspark.sql import functions as F
    # pandas shows a null float as NaN, which is a value here, so nulls are told apart before
    applies = F.when(F.col("kind") == "params", F.col("target_temp").isNotNull()
                     & F.col("temp_tolerance").isNotNull()).otherwise(F.col("temp").isNotNull())
    rows = events.withWatermark("event_at", watermark).select(
        "node_id", "event_seq", "event_at", "kind", "temp", "target_temp", "temp_tolerance",
        END_FLAG, F.unix_micros("event_at").alias("_at_us"), applies.alias("_applies"))
    return rows.groupBy("node_id").applyInPandasWithState(
        track_heater(), OUTPUT, STATE, "append", "EventTimeTimeout")
