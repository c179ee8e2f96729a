"""Session tracking over a message stream, with the same rules as the batch verdicts.

Rows of an address can land hours after their ``received_at`` and in any order, so each
address keeps its not-yet-classified rows in state. Once the event-time watermark passes a
row, no earlier row of that address can still arrive, and rows are classified in
``(received_at, seq)`` order by ``gateway_rules.AddressState.step``. A session is emitted
once, when it ends: when a later row finds it silent for more than 30 s, or when the
watermark passes its last activity plus 30 s.

Group state is held by ``applyInPandasWithState`` with an event-time timeout, so it survives
restarts from the checkpoint.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofleet.operators import gateway_rules as G
from thermofleet.operators.sessions import nonce_key
from thermofleet.streaming.core import END_FLAG

OUTPUT = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("addr", T.StringType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("connected_at", T.TimestampType()),
    T.StructField("last_active", T.TimestampType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("msgs_rx", T.LongType()),
    T.StructField("msgs_tx", T.LongType()),
    T.StructField("errors", T.LongType()),
])

# The same with node ids as text.
_WRITTEN = T.StructType([
    T.StructField(f.name, T.StringType()) if f.name == "node_id" else f
    for f in OUTPUT])

STATE = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("pending", T.StringType()),
])

# Order of the fields kept for a pending row.
_ROW = ["_t_us", "seq", "_inbound", "kind", "frame_len", "_has_nonce", "_nonce_key", "_valid",
        "sender_id"]


def prepare(messages: DataFrame) -> DataFrame:
    """Message stream with the typed fields the rules need (nonce as an ordered key).

    Ids go through pandas as text, which keeps every digit beside nulls.
    """
    return messages.select(
        "addr", "received_at", "seq", "kind", "frame_len", F.col("sender_id").cast("string"), END_FLAG,
        F.unix_micros("received_at").alias("_t_us"),
        (F.col("direction") == "in").alias("_inbound"),
        F.coalesce(F.col("valid"), F.lit(False)).alias("_valid"),
        F.col("nonce").isNotNull().alias("_has_nonce"),
        nonce_key("nonce").alias("_nonce_key"))


def _ts(us: int):
    return pd.Timestamp(us, unit="us", tz="UTC")


def _text(number: int | None) -> str | None:
    return None if number is None else str(number)


class _Tracker:
    """An address's open session, its counters and its classified output rows."""

    def __init__(self, addr: str, saved: dict | None):
        self.addr = addr
        self.rules = G.AddressState()
        self.rx = self.tx = self.err = 0
        if saved:
            self.rules = G.AddressState(saved["sid"], saved["node"], saved["conn"],
                                        saved["last"], saved["hi"])
            self.rx, self.tx, self.err = saved["rx"], saved["tx"], saved["err"]
        self.out: list[dict] = []

    def dump(self) -> str | None:
        r = self.rules
        if r.session_id is None:
            return None
        return json.dumps({"sid": r.session_id, "node": r.node_id, "conn": r.connected_at,
                           "last": r.last_active, "hi": r.highest_nonce,
                           "rx": self.rx, "tx": self.tx, "err": self.err})

    def close(self) -> None:
        r = self.rules
        self.out.append({
            "session_id": r.session_id, "addr": self.addr,
            "node_id": _text(r.node_id), "connected_at": _ts(r.connected_at),
            "last_active": _ts(r.last_active),
            "duration_s": (r.last_active - r.connected_at) / 1e6,
            "msgs_rx": self.rx, "msgs_tx": self.tx, "errors": self.err})
        r.session_id = None
        r.node_id = None
        r.highest_nonce = None

    def classify(self, row: list) -> None:
        t, seq, inbound, kind, flen, has_n, key, valid, sender = row
        r = self.rules
        if r.session_id is not None and t - r.last_active > G.SESSION_TIMEOUT_US:
            self.close()
        verdict = r.step(t, seq, inbound, kind, flen, has_n, key, valid, sender)
        if verdict == G.OPENED:
            self.rx = self.tx = self.err = 0
        elif verdict == G.ACCEPTED:
            self.rx += 1
        elif verdict == G.SENT:
            self.tx += 1
        elif verdict in (G.STALE, G.ERROR):
            self.err += 1

    def expire_at(self, watermark_us: int) -> None:
        r = self.rules
        if r.session_id is not None and watermark_us - r.last_active > G.SESSION_TIMEOUT_US:
            self.close()


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and v != v:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def track_sessions():
    """The ``applyInPandasWithState`` function for one address."""
    def fn(key, pdfs, state):
        addr = key[0]
        saved_session, pending = None, []
        if state.exists:
            s, p = state.get
            saved_session = json.loads(s) if s else None
            pending = json.loads(p) if p else []
        for pdf in pdfs:
            real = pdf[~pdf[END_FLAG].astype(bool)]
            for rec in real[_ROW].itertuples(index=False, name=None):
                row = [_clean(v) for v in rec]
                row[3] = row[3] if isinstance(row[3], str) else None
                pending.append(row)
        if addr is None:
            return
        tracker = _Tracker(addr, saved_session)
        watermark_us = state.getCurrentWatermarkMs() * 1000
        pending.sort(key=lambda r: (r[0], r[1]))
        ready = [r for r in pending if r[0] < watermark_us]
        pending = [r for r in pending if r[0] >= watermark_us]
        for row in ready:
            sender = int(row[8]) if row[8] is not None else None
            tracker.classify([int(row[0]), int(row[1]), bool(row[2]), row[3], int(row[4]),
                           bool(row[5]), int(row[6]), bool(row[7]), sender])
        tracker.expire_at(watermark_us)
        session = tracker.dump()
        if session is None and not pending:
            state.remove()
        else:
            state.update((session, json.dumps(pending)))
            wake = [r[0] for r in pending[:1]]
            if session is not None:
                wake.append(tracker.rules.last_active + G.SESSION_TIMEOUT_US + 1)
            wake_ms = max(min(wake) // 1000 + 1, state.getCurrentWatermarkMs() + 1)
            state.setTimeoutTimestamp(wake_ms)
        if tracker.out:
            yield pd.DataFrame(tracker.out, columns=OUTPUT.fieldNames())

    return fn


def tracked(messages: DataFrame, watermark: str = "8 hours") -> DataFrame:
    """Apply the session rules to a message stream (with an ``_end`` flag column)."""
    rows = prepare(messages.withWatermark("received_at", watermark))
    found = rows.groupBy("addr").applyInPandasWithState(
        track_sessions(), _WRITTEN, STATE, "append", "EventTimeTimeout")
    return found.select(*[F.col(f.name).cast(f.dataType) for f in OUTPUT])


def gap_sessions(messages: DataFrame, watermark: str = "8 hours", gap: str = "30 seconds") -> DataFrame:
    """Spells of accepted inbound traffic of each address in a message stream (with an ``_end`` flag
    column), split by silences over 30 s. A late row can join two spells until the watermark has
    passed them; each is emitted once, when final."""
    used = (F.col("direction") == "in") & F.col("valid") & F.col("kind").isin("telemetry", "ping")
    # The end marker goes along so that the watermark passes the last spells. It is told by its null
    # seq: a filter on the address would be moved up and take it out before the watermark.
    rows = messages.withWatermark("received_at", watermark).filter(F.col(END_FLAG) | used)
    spells = rows.groupBy(F.session_window("received_at", gap), "addr").agg(
        F.min(F.struct("received_at", "seq")).alias("first"), F.max("received_at").alias("ended_at"),
        F.count("*").alias("messages"))
    return spells.filter("first.seq is not null").select(
        F.col("first.seq").alias("gap_session_id"), "addr", F.col("first.received_at").alias("started_at"),
        "ended_at", "messages")
