"""Hand-built cases: the stored views' original tests, restated, and the edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import config, events, message, messages, patches, readings, ts
from thermofleet.functions import timegrid as TG
from thermofleet.functions.ids import format_node_id, mac_to_node_id, normalize_mac
from thermofleet.operators import configuration as C
from thermofleet.operators import control as K
from thermofleet.operators import fleet as L
from thermofleet.operators import frames as X
from thermofleet.operators import rollups as R
from thermofleet.operators import sessions as S


def ramp(spark):
    """Node 42: 240 minutes from 2024-01-01, temperature 20 + m % 60, heater on every 5th."""
    base = ts(2024, 1, 1)
    return readings(spark, [(base + dt.timedelta(minutes=m), 42, 20 + m % 60, m % 5 == 0)
                            for m in range(240)])


def test_minute_rollup_of_ramp(spark):
    out = (R.range_query(ramp(spark), "Minute", ts(2024, 1, 1, 2), ts(2024, 1, 1, 2, 14, 59),
                         ordered=True).collect())
    assert len(out) == 15
    first = out[0]
    assert first.ts == ts(2024, 1, 1, 2).replace(tzinfo=None)
    assert (first.num_records, first.min_temp, first.max_temp, first.avg_temp,
            first.heater_ratio) == (1, 20.0, 20.0, 20.0, 1.0)
    assert out[-1].ts == ts(2024, 1, 1, 2, 14).replace(tzinfo=None)


def test_hour_rollup_of_ramp(spark):
    out = R.range_query(ramp(spark), "Hour", ts(2024, 1, 1, 1), ts(2024, 1, 1, 3),
                        ordered=True).collect()
    assert len(out) == 3
    second = out[1]
    assert second.ts == ts(2024, 1, 1, 2).replace(tzinfo=None)
    assert second.num_records == 60
    import numpy as np
    assert np.float32(second.heater_ratio) == np.float32(12 / 60)
    assert abs(second.avg_temp - 49.5) < 0.01


def test_grain_counts_of_ramp(spark):
    day = (ts(2024, 1, 1), ts(2024, 1, 1, 23, 59, 59))
    counts = {g: R.range_query(ramp(spark), g, *day).count() for g in ("Minute", "Hour", "Day")}
    assert counts == {"Minute": 240, "Hour": 4, "Day": 1}


def test_empty_range_gives_no_rows(spark):
    empty = readings(spark, [])
    start = ts(2024, 1, 1)
    assert R.range_query(empty, "Day", start, start + dt.timedelta(days=1),
                         node_ids=[999]).count() == 0


def test_latest_in_range_per_node(spark):
    now = ts(2024, 3, 1, 12)

    def before(minutes):
        return now - dt.timedelta(minutes=minutes)

    raw = readings(spark, [(before(30), 1, 30, True), (before(90), 1, 90, True),
                           (before(15), 2, 15, False), (before(30), 2, 30, True),
                           (before(90), 3, 90, False), (before(300), 3, 300, False)])
    out = L.latest_in_range(raw, config(spark, []), now - dt.timedelta(minutes=60), now).collect()
    assert [(r.node_id, r.inside_temp, r.heater_on) for r in out] == [(1, 30.0, True),
                                                                      (2, 15.0, False)]


def test_null_readings_weight_the_hour(spark):
    raw = readings(spark, [(ts(2024, 1, 1, 0, 0, 0), 5, 10, True),
                           (ts(2024, 1, 1, 0, 0, 30), 5, None, None),
                           (ts(2024, 1, 1, 0, 1, 0), 5, 40, False),
                           (ts(2024, 1, 1, 0, 2, 0), 5, None, None)])
    row = R.rollup(raw, "Hour").collect()[0]
    assert (row.num_records, row.inside_temp_min, row.inside_temp_max) == (4, 10.0, 40.0)
    assert row.inside_temp_avg == pytest.approx(15.0)
    assert row.heater_ratio == pytest.approx(0.5)


def test_exact_repeats_count_once(spark):
    t = ts(2024, 1, 1, 0, 0, 10)
    raw = readings(spark, [(t, 5, 10, True), (t, 5, 10, True), (t + dt.timedelta(seconds=5), 5,
                                                                 20, False)])
    row = R.rollup_minute(raw).collect()[0]
    assert row.num_records == 2
    assert row.inside_temp_avg == pytest.approx(15.0)


@pytest.mark.parametrize("grain, t, floor, ceil, compat", [
    ("Hour", ts(2024, 1, 1, 2), ts(2024, 1, 1, 2), ts(2024, 1, 1, 3), ts(2024, 1, 1, 3)),
    ("Week", ts(2024, 1, 7, 23), ts(2024, 1, 1), ts(2024, 1, 8), ts(2024, 1, 8)),
    ("Month", ts(2024, 12, 1), ts(2024, 12, 1), ts(2025, 1, 1), ts(2025, 1, 1)),
    ("Month", ts(2024, 1, 31, 12), ts(2024, 1, 1), ts(2024, 2, 1), ts(2024, 1, 31)),
    ("Month", ts(2024, 2, 15), ts(2024, 2, 1), ts(2024, 3, 1), ts(2024, 3, 2)),
])
def test_bucket_edges(spark, grain, t, floor, ceil, compat):
    df = spark.createDataFrame([(t, grain)], "t timestamp, g string")
    row = df.select(TG.bucket_floor("t", grain).alias("f"), TG.bucket_ceil("t", grain).alias("c"),
                    TG.bucket_ceil_compat("t", grain).alias("k"),
                    TG.bucket_floor_by("t", F.col("g")).alias("f2"),
                    TG.bucket_ceil_by("t", F.col("g")).alias("c2"),
                    TG.bucket_ceil_compat_by("t", F.col("g")).alias("k2")).collect()[0]
    naive = [x.replace(tzinfo=None) for x in (floor, ceil, compat)]
    assert [row.f, row.c, row.k] == naive
    assert [row.f2, row.c2, row.k2] == naive


def _grid(spark):
    """Hourly request 00:00 to 05:00 for node 9, with points at 00:00, 03:00 and 05:00."""
    resolved = spark.createDataFrame(
        [(1, 9, "ok", "Hour", ts(2024, 1, 1, 0), ts(2024, 1, 1, 5), ts(2024, 1, 1, 5))],
        "request_id long, node_id long, status string, grain string, range_start timestamp, "
        "range_end timestamp, range_end_compat timestamp")
    pts = spark.createDataFrame(
        [("Hour", 9, ts(2024, 1, 1, h), n, 1.0, 2.0, 1.5, 0.5) for h, n in ((0, 1), (3, 3),
                                                                             (5, 5))],
        "grain string, node_id long, ts timestamp, num_records long, min_temp float, "
        "max_temp float, avg_temp float, heater_ratio float")
    return resolved, pts


def test_partial_upserts(spark):
    start = config(spark, [(1, "hall", 19, 0.5)])
    p = patches(spark, [(1, ts(2024, 1, 1), 1, None, 21, None),
                        (2, ts(2024, 1, 2), 1, "den", None, None),
                        (3, ts(2024, 1, 3), 2, None, None, 1)])
    got = sorted(tuple(r) for r in C.upsert_config(start, p).collect())
    assert got == [(1, "den", 21.0, 0.5), (2, None, None, 1.0)]
    named = patches(spark, [(1, ts(2024, 1, 1), 1, "attic", None, None),
                            (2, ts(2024, 1, 1), 3, "porch", None, None)])
    cands, new_config = C.insert_node_names(start, named)
    assert sorted((r.node_id, r.status) for r in cands.collect()) == [(1, "conflict"),
                                                                      (3, "inserted")]
    assert sorted(r.node_id for r in new_config.collect()) == [1, 3]


def session_log(spark, pong_delay_s: float = 1.0):
    """One address, node 7: the session walk-through (times in seconds from 2024-01-01).

    The gateway traffic, including the invalid and replayed frames, is made up for the test.
    """
    t0 = ts(2024, 1, 1)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    rows = [
        message(1, at(0), kind="handshake", sender_id=7),
        message(2, at(1), nonce=0, sender_id=7, inside_temp=20.5, heater_enabled=False),
        message(3, at(2), kind="ping", nonce=2, ping_id=99),
        message(4, at(2 + pong_delay_s), direction="out", kind="pong", ping_id=99),
        message(5, at(4), nonce=1, sender_id=7, inside_temp=20.5, heater_enabled=False),
        message(6, at(5), kind=None, nonce=9, valid=False),
        message(7, at(6), frame_len=9, nonce=10),
        message(8, at(7), kind="handshake", sender_id=7),
        message(9, at(32), nonce=3, sender_id=7, inside_temp=21.0, heater_enabled=True),
        message(10, at(70), nonce=4, sender_id=7, inside_temp=21.0, heater_enabled=True),
        message(11, at(71), kind="handshake", sender_id=7),
        message(12, at(72), nonce=0, sender_id=7, inside_temp=21.5, heater_enabled=True),
    ]
    return messages(spark, rows)


def test_session_verdicts(spark):
    v = S.session_verdicts(session_log(spark)).orderBy("seq").collect()
    assert [r.verdict for r in v] == [
        "opened", "accepted", "accepted", "sent", "stale", "error", "short", "error",
        "accepted", "no_session", "opened", "accepted"]
    stats = {r.session_id: r for r in S.session_stats(S.session_verdicts(session_log(spark)))
             .collect()}
    one, two = stats[1], stats[11]
    assert (one.msgs_rx, one.msgs_tx, one.errors, one.duration_s) == (3, 1, 3, 32.0)
    assert (two.msgs_rx, two.msgs_tx, two.errors, two.duration_s) == (1, 0, 0, 1.0)


def test_commands_and_heartbeats(spark):
    t0 = ts(2024, 1, 1)
    stats = S.session_stats(S.session_verdicts(session_log(spark)))
    p = patches(spark, [(1, t0 + dt.timedelta(seconds=10), 7, None, 21, 0.5),
                        (2, t0 + dt.timedelta(seconds=69), 7, None, 21, 0.5),
                        (3, t0 + dt.timedelta(seconds=10), 7, None, 21, None)])
    status = {r.seq: r.status for r in C.route_commands(p, stats).collect()}
    assert status == {1: "sent", 2: "offline", 3: "incomplete"}
    answered = S.match_heartbeats(S.session_verdicts(session_log(spark))).collect()
    assert [(r.ping_seq, r.pong_seq, r.answered) for r in answered] == [(3, 4, True)]
    late = S.match_heartbeats(S.session_verdicts(session_log(spark, pong_delay_s=2.0))).collect()
    assert [r.answered for r in late] == [False]


def test_hysteresis_walk(spark):
    t0 = ts(2024, 1, 1)
    seq = [("temp", 19), ("temp", 18.5), ("temp", 18.4375), ("temp", 19.5),
           ("temp", float("nan")), ("temp", 19.5625), ("params", None), ("temp", 22)]
    rows = []
    for i, (kind, v) in enumerate(seq):
        target, tol = (22, 0.5) if kind == "params" else (None, None)
        rows.append((i + 1, 3, t0 + dt.timedelta(minutes=i), kind, v, target, tol))
    states = K.hysteresis_state(events(spark, rows))
    got = [r.heater_on for r in states.orderBy("event_seq").collect()]
    assert got == [False, False, True, True, True, False, True, True]
    assert K.state_transitions(states).count() == 3


def test_negative_tolerance_toggles(spark):
    t0 = ts(2024, 1, 1)
    rows = [(1, 4, t0, "params", None, 20, -1)] + [
        (i, 4, t0 + dt.timedelta(minutes=i), "temp", 20, None, None) for i in range(2, 6)]
    got = [r.heater_on for r in K.hysteresis_state(events(spark, rows))
           .orderBy("event_seq").collect()]
    assert got == [False, True, False, True, False]


def test_ids_and_binary_columns(spark):
    # MAC addresses, sensor words and frames below are made up for the test.
    df = spark.createDataFrame([(42, " AA-BB-CC-DD-EE-FF\t")], "n long, mac string")
    row = df.select(format_node_id("n").alias("f"), mac_to_node_id("mac").alias("id"),
                    normalize_mac("mac").alias("m")).collect()[0]
    assert (row.f, row.id, row.m) == ("00:00:00:00:00:2a", 187723572702975, "aa:bb:cc:dd:ee:ff")
    bad = spark.createDataFrame([("aa:bb:cc:dd:ee",), ("aa:bb-cc:dd:ee:ff",), ("zz" * 6,)],
                                "mac string")
    assert [r.id for r in bad.select(mac_to_node_id("mac").alias("id")).collect()] == [None] * 3
    words = spark.createDataFrame(
        [(i, 1, 0, ts(2024, 1, 1), b) for i, b in enumerate(
            [bytes([0x91, 0x01]), bytes([0xF8, 0xFF]), bytes([0x00, 0x80]), bytes([0x50, 0x05]),
             None, bytes([1]), bytes([1, 2, 3])])],
        "read_id long, node_id long, sensor_index int, read_at timestamp, raw binary")
    decoded = [(r.temp_c, r.bad_length) for r in
               X.decode_sensor_words(words).orderBy("read_id").collect()]
    assert decoded == [(25.0625, False), (-0.5, False), (-2048.0, False), (85.0, False),
                       (None, True), (None, True), (None, True)]
    frames = spark.createDataFrame(
        [(1, ts(2024, 1, 1), "a", bytes([1, 2, 0, 0, 0, 0, 0, 0, 0xAA, 0xBB])),
         (2, ts(2024, 1, 1), "a", bytes([0xFF] * 8 + [0xAA, 0xBB])),
         (3, ts(2024, 1, 1), "a", bytes([1] * 9))],
        "capture_id long, captured_at timestamp, addr string, frame binary")
    split = {r.capture_id: r for r in X.split_frames(frames).collect()}
    assert (int(split[1].nonce), bytes(split[1].body), split[1].too_short) == (513, b"\xaa\xbb",
                                                                                False)
    assert int(split[2].nonce) == 18446744073709551615
    assert split[3].too_short and split[3].nonce is None


def test_frame_nonce_check_is_unsigned_and_ordered(spark):
    def frame(n: int) -> bytes:
        return n.to_bytes(8, "little") + b"\x00\x01"

    t0 = ts(2024, 1, 1)
    rows = [(1, t0, "r", frame(5)), (2, t0 + dt.timedelta(days=1), "r", frame(2 ** 64 - 1)),
            (3, t0 + dt.timedelta(days=2), "r", frame(7)), (4, t0 + dt.timedelta(days=3), "r",
                                                            b"\x01" * 4),
            (5, t0 + dt.timedelta(days=3), "s", frame(1))]
    caps = spark.createDataFrame(rows, "capture_id long, captured_at timestamp, addr string, "
                                       "frame binary")
    got = {r.capture_id: r.verdict for r in X.frame_nonce_check(caps).collect()}
    assert got == {1: "fresh", 2: "fresh", 3: "stale", 4: "short", 5: "fresh"}


def test_setpoints_as_of_ties_and_defaults(spark):
    t0 = ts(2024, 1, 1)
    ev = events(spark, [(10, 1, t0 + dt.timedelta(hours=1), "params", None, 21, 0.5),
                        (11, 1, t0 + dt.timedelta(hours=1), "params", None, 22, 1.0),
                        (12, 1, t0 + dt.timedelta(days=3), "params", None, 18, 0.25)])
    raw = readings(spark, [(t0, 1, 20, True), (t0 + dt.timedelta(hours=1), 1, 20, True),
                           (t0 + dt.timedelta(days=2), 1, 20, True),
                           (t0 + dt.timedelta(days=5), 1, 20, True), (t0, 2, 20, True)])
    got = {(r.node_id, r.received_at): (r.target_temp, r.from_event_seq)
           for r in K.setpoints_as_of(raw, ev).collect()}
    naive = t0.replace(tzinfo=None)
    assert got[(1, naive)] == (19.0, None)
    assert got[(1, naive + dt.timedelta(hours=1))] == (22.0, 11)
    assert got[(1, naive + dt.timedelta(days=2))] == (22.0, 11)
    assert got[(1, naive + dt.timedelta(days=5))] == (18.0, 12)
    assert got[(2, naive)] == (19.0, None)


def test_connected_time_merges_overlaps_and_splits_midnight(spark):
    stats = spark.createDataFrame(
        [(1, 7, ts(2024, 1, 1, 23, 0), ts(2024, 1, 2, 1, 0)),
         (2, 7, ts(2024, 1, 1, 23, 30), ts(2024, 1, 1, 23, 45)),
         (3, 7, ts(2024, 1, 3, 5, 0), ts(2024, 1, 3, 5, 0))],
        "session_id long, node_id long, connected_at timestamp, last_active timestamp")
    got = {str(r.day): r.connected_s for r in S.connected_time_daily(stats).collect()}
    assert got == {"2024-01-01": 3600.0, "2024-01-02": 3600.0, "2024-01-03": 0.0}


def test_json_log_rejects_malformed_lines(spark, scratch):
    from thermofleet.sources.messages import read_messages, rejects, well_formed
    # Made-up log lines for the test; the third is deliberately broken.
    lines = [
        '{"seq": 1, "received_at": "2024-01-01T00:00:00.000000Z", "addr": "a:1", '
        '"direction": "in", "kind": "handshake", "frame_len": 40, "valid": true, "sender_id": 7}',
        '{"seq": 2, "received_at": "2024-01-01T00:00:01.000000Z", "addr": "a:1", '
        '"direction": "in", "kind": "telemetry", "frame_len": 5, "valid": true, "nonce": 1}',
        '{"seq": 3, "received_at": ',
    ]
    path = f"{scratch}/log.jsonl"
    with open(path, "w") as out:
        out.write("\n".join(lines) + "\n")
    checked = read_messages(spark, path, fmt="json")
    assert [r.seq for r in well_formed(checked).collect()] == [1]
    reasons = sorted((r.seq or 0, r.reject_reason) for r in rejects(checked).collect())
    assert reasons == [(0, "malformed"), (2, "short_frame")]


def test_merge_signals_orders_reading_before_its_switch(spark):
    t0 = ts(2024, 1, 1)
    temps = spark.createDataFrame([(1, 1, t0, 18.0), (1, 3, t0 + dt.timedelta(minutes=1), 20.0)],
                                  "node_id long, event_seq long, event_at timestamp, temp float")
    switches = spark.createDataFrame([(1, 2, t0, True)],
                                     "node_id long, event_seq long, event_at timestamp, "
                                     "heater_on boolean")
    boot = spark.createDataFrame([(1, 0, t0, False)],
                                 "node_id long, event_seq long, event_at timestamp, "
                                 "heater_on boolean")
    got = [(r.source, r.inside_temp, r.heater_on) for r in
           K.merge_signals(temps, switches.unionByName(boot), seq_chunk=2)
           .orderBy("event_seq").collect()]
    assert got == [("heater", None, False), ("temp", 18.0, False), ("heater", 18.0, True),
                   ("temp", 20.0, True)]
    compat = K.merge_signals(temps, boot, compat=True).orderBy("event_seq").first()
    assert compat.inside_temp == 0.0


def test_heartbeat_answered_across_midnight(spark):
    # Made-up gateway traffic for the test: one session spanning midnight.
    t0 = ts(2024, 1, 1, 23, 59, 50)

    def at(s):
        return t0 + dt.timedelta(seconds=s)

    log = messages(spark, [
        message(1, at(0), kind="handshake", sender_id=7),
        message(2, at(9.5), kind="ping", nonce=1, ping_id=5),
        message(3, at(10.5), direction="out", kind="pong", ping_id=5),
        message(4, at(12), kind="ping", nonce=2, ping_id=6),
    ])
    got = {r.ping_seq: (r.pong_seq, r.delay_ms, r.answered)
           for r in S.match_heartbeats(S.session_verdicts(log)).collect()}
    assert got == {2: (3, 1000.0, True), 4: (None, None, False)}
