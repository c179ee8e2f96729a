"""Daily verdict counts maintained over the message stream.

An address's rows wait in state by the ten minutes they fall into. When the watermark has passed
such a slot, its timer fires and only that slot's rows are read, judged in ``(received_at, seq)``
order by the rules of ``gateway_rules``, and dropped. What goes out are increments: the counts are
their sums over all committed batches, so they can be read while the stream runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from thermofleet.operators import gateway_rules as G
from thermofleet.operators.sessions import nonce_key
from thermofleet.streaming.core import END_FLAG

SLOT_MS = 600_000
INCREMENTS = T.StructType([
    T.StructField("addr", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("rows", T.LongType()),
])
_RULE_COLUMNS = ["t", "seq", "inbound", "kind", "frame_len", "has_nonce", "nonce", "valid"]
_WAITING = ("t array<bigint>, seq array<bigint>, inbound array<boolean>, kind array<string>, "
            "frame_len array<int>, has_nonce array<boolean>, nonce array<bigint>, valid array<boolean>")
_SESSION = "session_id bigint, last_active bigint, has_nonce boolean, nonce bigint"


class VerdictCounter(StatefulProcessor):
    """Judges the messages of one address slot by slot."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "slot bigint", _WAITING)
        self.session = handle.getValueState("session", _SESSION)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            real = batch[~batch["ends"].astype(bool)]
            for slot, own in real.groupby(real["t"] // 1000 // SLOT_MS):
                at = (int(slot),)
                new = [own[c].tolist() for c in _RULE_COLUMNS]
                if self.waiting.containsKey(at):
                    new = [list(old) + more for old, more in zip(self.waiting.getValue(at), new, strict=True)]
                self.waiting.updateValue(at, tuple(new))
                self.handle.registerTimer((at[0] + 1) * SLOT_MS)
        yield pd.DataFrame(columns=INCREMENTS.names)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = expiredTimerInfo.getExpiryTimeInMs()
        due = sorted(slot for (slot,) in self.waiting.keys() if (slot + 1) * SLOT_MS <= passed)
        state = G.AddressState()
        if self.session.exists():
            session, last_active, has_nonce, nonce = self.session.get()
            state = G.AddressState(session, None, 0, last_active, nonce if has_nonce else None)
        found = Counter()
        for slot in due:
            for t, seq, *rest in sorted(zip(*self.waiting.getValue((slot,)), strict=True), key=lambda r: r[:2]):
                found[t // 86_400_000_000, state.step(t, seq, *rest, None)] += 1
            self.waiting.removeKey((slot,))
        if state.session_id is None:
            self.session.clear()
        else:
            top = state.highest_nonce
            self.session.update((state.session_id, state.last_active, top is not None, top or 0))
        yield pd.DataFrame(
            [(key[0], pd.Timestamp(day, unit="D").date(), verdict, n) for (day, verdict), n in found.items()],
            columns=INCREMENTS.names)

    def close(self) -> None:
        pass


def verdict_increments(messages: DataFrame, watermark: str = "8 hours") -> DataFrame:
    """Increments of the counts per address, UTC day and verdict of a message stream (with an
    ``_end`` flag column)."""
    none = F.lit(0).cast("long")  # for the end marker: a null would turn a column's numbers into floats
    rows = messages.withWatermark("received_at", watermark).select(
        "addr", "received_at", F.col(END_FLAG).alias("ends"), F.unix_micros("received_at").alias("t"),
        F.coalesce("seq", none).alias("seq"),
        (F.col("direction") == "in").alias("inbound"), F.coalesce("kind", F.lit("")).alias("kind"),
        F.coalesce("frame_len", none.cast("int")).alias("frame_len"),
        F.col("nonce").isNotNull().alias("has_nonce"), nonce_key("nonce").alias("nonce"),
        (F.coalesce("valid", F.lit(False)) & F.col("kind").isNotNull()).alias("valid"))
    return (rows.filter(F.col("addr").isNotNull() | F.col("ends")).groupBy("addr")
            .transformWithStateInPandas(VerdictCounter(), INCREMENTS, "Append", "EventTime"))


def current_counts(increments: DataFrame) -> DataFrame:
    """The counts as they stand after the increments committed so far."""
    return increments.groupBy("addr", "day", "verdict").agg(F.sum("rows").alias("rows"))
