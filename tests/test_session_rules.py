"""Session verdicts equal a message-by-message walk, and carried values stay as they were."""

from __future__ import annotations

import datetime as dt
import math
import random

from builders import message, messages, ts
from thermofleet.operators import gateway_rules as G
from thermofleet.operators import sessions as S

START = ts(2025, 5, 1, 23, 55)


def walked(rows):
    """seq, verdict, session and node of each row, one message at a time."""
    state, found = {}, set()
    for r in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        seq, t, addr, direction, kind, frame_len, nonce, valid, sender = r[:9]
        one = state.setdefault(addr, G.AddressState())
        verdict = one.step(round((t - START).total_seconds() * 1e6), seq, direction == "in", kind, frame_len,
                           nonce is not None, int(nonce or 0), valid, sender)
        found.add((seq, verdict, one.session_id, one.node_id))
    return found


def busy_log():
    """Messages of three addresses with many sessions, made up for these tests."""
    pick = random.Random(8)
    rows, t = [], dict.fromkeys(["a:1", "b:2", "c:3"], START)
    for seq in range(1500):
        addr = pick.choice(list(t))
        t[addr] += dt.timedelta(seconds=pick.choice([0, 1, 5, 14, 14, 30, 30.000001]))
        kind = pick.choice(["handshake", "telemetry", "telemetry", "ping", None])
        # Old nonces keep an address busy while its session runs out.
        nonce = None if kind == "handshake" else pick.choice([None, 0, 1, 1, 2, 3, seq, 2 ** 63 + seq])
        rows.append(message(seq, t[addr], addr, pick.choice(["in"] * 7 + ["out"]), kind,
                            pick.choice([9, 40, 40, 40, 40]), nonce, pick.random() > 0.1, pick.choice([None, 7, 8])))
    return rows


def test_verdicts_with_many_sessions_an_epoch(spark):
    rows = busy_log()
    got = S.session_verdicts(messages(spark, rows))
    assert {(r.seq, r.verdict, r.session_id, r.node_id) for r in got.collect()} == walked(rows)


def test_verdicts_of_days_too_large_for_one_piece(spark, monkeypatch):
    rows = busy_log()
    monkeypatch.setattr(S, "WHOLE_ROWS", 480)  # some addresses in one piece, others in chunks
    got = S.session_verdicts(messages(spark, rows))
    assert {(r.seq, r.verdict, r.session_id, r.node_id) for r in got.collect()} == walked(rows)


def test_log_is_dealt_out_once(spark, monkeypatch):
    # One checkpoint for an ordinary log: each one more would deal out and write the whole log again.
    rows = [message(1, START, kind="handshake"), message(2, START + dt.timedelta(minutes=10), nonce=1)]
    log = messages(spark, rows)
    made, cut = [], S.cut
    monkeypatch.setattr(S, "cut", lambda df: made.append(df) or cut(df))
    S.session_verdicts(log)
    assert len(made) == 1
