"""Properties on generated inputs, checked against plain Python versions of each rule."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import events, readings, ts
from thermofleet.operators import control as K
from thermofleet.operators import rollups as R

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = ts(2024, 3, 30)

reading_rows = st.lists(
    st.tuples(st.integers(0, 3 * 86400 * 10**6), st.integers(1, 3),
              st.one_of(st.none(), st.integers(-100, 600).map(lambda x: x / 16)),
              st.one_of(st.none(), st.booleans())),
    min_size=1, max_size=60)


def _to_readings(spark, rows, repeat_every=5):
    out = []
    for i, (us, node, temp, heater) in enumerate(rows):
        t = T0 + dt.timedelta(microseconds=us)
        out.append((t, node, temp, heater))
        if i % repeat_every == 0:
            out.append((t, node, temp, heater))
    keyed = {}
    for t, node, temp, heater in out:
        keyed.setdefault((t, node), (t, node, temp, heater))
    # A repeat is an exact copy: keep the first version of each key.
    return readings(spark, [keyed[(t, n)] for t, n, _, _ in out])


@SETTINGS
@given(reading_rows)
def test_counts_agree_across_grains(spark, rows):
    raw = _to_readings(spark, rows)
    n = raw.dropDuplicates(["node_id", "received_at"]).count()
    for g in R.GRAINS:
        total = R.rollup(raw, g).agg({"num_records": "sum"}).collect()[0][0]
        assert total == n


@SETTINGS
@given(reading_rows)
def test_rollups_ignore_order_and_partitioning(spark, rows):
    raw = _to_readings(spark, rows)
    a = sorted(tuple(r) for r in R.rollup(raw.repartition(1), "Week").collect())
    b = sorted(tuple(r) for r in R.rollup(raw.repartition(7).orderBy("inside_temp"),
                                          "Week").collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:5] == y[:5]
        for u, v in zip(x[5:], y[5:]):
            assert (u is None and v is None) or math.isclose(u, v, rel_tol=1e-12)


def replay(rows):
    """The controller, one event at a time, in 32-bit float."""
    f32 = np.float32
    lo, hi, cur, on = f32(18.5), f32(19.5), None, False
    out = []
    for kind, temp, target, tol in rows:
        if kind == "params" and target is not None and tol is not None:
            lo, hi = f32(target) - f32(tol), f32(target) + f32(tol)
        elif kind == "temp" and temp is not None:
            cur = f32(temp)
        if cur is not None:
            if cur < lo and not on:
                on = True
            elif cur > hi and on:
                on = False
        out.append(on)
    return out


event_rows = st.lists(st.one_of(
    st.tuples(st.just("temp"),
              st.one_of(st.none(), st.just(float("nan")),
                        st.integers(200, 360).map(lambda x: x / 16)), st.none(), st.none()),
    st.tuples(st.just("params"), st.none(), st.integers(17, 23).map(float),
              st.sampled_from([0.5, 0.25, 1.0, -0.5, None]))), min_size=1, max_size=40)


@SETTINGS
@given(event_rows, st.integers(1, 6))
def test_hysteresis_matches_replay(spark, rows, chunk):
    df = events(spark, [(i + 1, 1, T0 + dt.timedelta(seconds=i), k, v, a, b)
                        for i, (k, v, a, b) in enumerate(rows)])
    got = [r.heater_on for r in K.hysteresis_state(df, seq_chunk=chunk)
           .orderBy("event_seq").collect()]
    assert got == replay(rows)


def test_chunked_scans_equal_whole_scans(spark, data_dir):
    from thermofleet.sources.tables import read_table
    ev = read_table(spark, f"{data_dir}/sf0.001", "controller_events")
    whole = K.hysteresis_state(ev)
    small = K.hysteresis_state(ev, seq_chunk=5)
    for fn in (K.state_transitions, K.expected_device_reports, K.heater_on_time_daily):
        a = sorted(tuple(r) for r in fn(whole).collect())
        b = sorted(tuple(r) for r in fn(small, seq_chunk=5).collect())
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all((u == v) or (u != u and v != v) for u, v in zip(x, y))


patch_rows = st.lists(st.tuples(st.integers(1, 4),
                                st.one_of(st.none(), st.sampled_from(["", "a", " B "])),
                                st.one_of(st.none(), st.integers(0, 40).map(float)),
                                st.one_of(st.none(), st.sampled_from([0.1, 0.5, 3.0]))),
                      min_size=1, max_size=25)


def walk_compat(start_us, end_us, width_us, point_starts):
    """The original chart loop: each slot takes the next point if it starts by slot + width."""
    out, k = [], 0
    x = start_us
    while x < end_us:
        if k < len(point_starts) and point_starts[k] <= x + width_us:
            out.append(point_starts[k])
            k += 1
        else:
            out.append(None)
        x += width_us
    return out
