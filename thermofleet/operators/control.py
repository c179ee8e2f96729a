"""Replay of each device's two-threshold heater controller, and what follows from it.

The controller starts off with thresholds 18.5 and 19.5 (defaults 19.0 -/+ 0.5). A
setpoint event sets ``lo = target - tolerance`` and ``hi = target + tolerance`` in
32-bit float; a temperature event sets the current temperature (NaN included). After
each event, with a current temperature: below ``lo`` while off switches on; otherwise
above ``hi`` while on switches off; otherwise the state holds. Comparisons are strict,
and NaN compares false, so NaN holds.

No Python runs here. Each event is one of four functions of the previous state: set on
(below only), set off (above only), toggle (below and above, possible only when a
negative tolerance makes lo > hi) or hold. Composing them, the state after an event is
the value of the last set, XOR the parity of toggles since it, false when there was no
set. Both are running aggregates per node in event order, scanned in chunks of
consecutive event numbers (``operators.scans``) so a busy node spreads over many tasks.

Spark orders NaN above every number, so each comparison guards ``isnan`` explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.timegrid import partition_date, seconds_between
from thermofleet.operators.configuration import (
    DEFAULT_TARGET, DEFAULT_TOLERANCE, thresholds)
from thermofleet.operators.scans import cut, neighbour, running

DEFAULT_LO = DEFAULT_TARGET - DEFAULT_TOLERANCE
DEFAULT_HI = DEFAULT_TARGET + DEFAULT_TOLERANCE


def _f32(x: float):
    return F.lit(x).cast("float")


def strictly_below(x, bound):
    """``x < bound`` in IEEE terms: false when either side is NaN or null."""
    return F.coalesce(~F.isnan(x) & ~F.isnan(bound) & (x < bound), F.lit(False))


def strictly_above(x, bound):
    """``x > bound`` in IEEE terms: false when either side is NaN or null."""
    return F.coalesce(~F.isnan(x) & ~F.isnan(bound) & (x > bound), F.lit(False))


# Events are scanned in chunks of this many consecutive event_seq values per node, so a
# node with a large share of all events is spread over many tasks.
SEQ_CHUNK = 1 << 20


def _chunked(events: DataFrame, seq_chunk: int) -> DataFrame:
    return events.withColumn("_chunk", F.floor(F.col("event_seq") / F.lit(seq_chunk)))


def hysteresis_state(events: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Every controller event with lo, hi, current temperature and the state after it, and the
    event's own temperature."""
    ev = _chunked(events, seq_chunk)
    is_params = ((F.col("kind") == "params") & F.col("target_temp").isNotNull()
                 & F.col("temp_tolerance").isNotNull())
    lo_set, hi_set = thresholds("target_temp", "temp_tolerance")
    carried = running(ev, "node_id", "_chunk", ["event_seq"], lasts={
        "_lo": F.when(is_params, lo_set), "_hi": F.when(is_params, hi_set),
        "current_temp": F.when(F.col("kind") == "temp", F.col("temp"))})
    carried = cut(carried).select(
        "event_seq", "node_id", "event_at", "kind", "_chunk", "current_temp",
        F.when(F.col("kind") == "temp", F.col("temp")).alias("event_temp"),
        F.coalesce(F.col("_lo"), _f32(DEFAULT_LO)).alias("lo"),
        F.coalesce(F.col("_hi"), _f32(DEFAULT_HI)).alias("hi"))
    below = strictly_below(F.col("current_temp"), F.col("lo"))
    above = strictly_above(F.col("current_temp"), F.col("hi"))
    moves = carried.select(
        "*", (below & above).cast("int").alias("_toggle"),
        F.when(below & ~above, F.lit(True)).when(above & ~below, F.lit(False)).alias("_set"))
    counted = cut(running(moves, "node_id", "_chunk", ["event_seq"],
                          sums={"_toggles": F.col("_toggle")}))
    scanned = running(counted, "node_id", "_chunk", ["event_seq"], lasts={
        "_last_set": F.when(F.col("_set").isNotNull(),
                            F.struct(F.col("_toggles").alias("t"), F.col("_set").alias("v")))})
    parity = ((F.col("_toggles") - F.coalesce(F.col("_last_set.t"), F.lit(0))) % 2) == 1
    state = F.coalesce(F.col("_last_set.v"), F.lit(False)) != parity
    return scanned.select("event_seq", "node_id", "event_at", "lo", "hi", "current_temp",
                          state.alias("heater_on"), "kind", "event_temp")


def with_state_before(states: DataFrame, seq_chunk: int) -> DataFrame:
    """States with ``_before``: the node's state before each event (off at its first)."""
    prev = neighbour(_chunked(states, seq_chunk), "node_id", "_chunk", ["event_seq"],
                     ["heater_on"], "previous", "_p_")
    return prev.select("*", F.coalesce(F.col("_p_heater_on"), F.lit(False)).alias("_before"),
                       (~F.col("_p_exists")).alias("_first"))


def state_transitions(states: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Events where the demanded state changes (off before a node's first event)."""
    return (with_state_before(states, seq_chunk)
            .filter(F.col("heater_on") != F.col("_before"))
            .select("event_seq", "node_id", "event_at", "heater_on",
                    F.col("current_temp").alias("temp"),
                    F.when(F.col("heater_on"), F.col("lo")).otherwise(F.col("hi"))
                    .alias("threshold"),
                    F.col("kind").alias("cause")))


def expected_device_reports(states: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """The telemetry a device sends: a boot report, one per reading, one per switch.

    A reading reports the state from before its own decision, so it sorts before the
    switch it causes (report_no 0, then 1).
    """
    s = with_state_before(states, seq_chunk)
    boot = s.filter("_first").select(
        "event_seq", F.lit(-1).alias("report_no"), "node_id", "event_at",
        F.lit(None).cast("float").alias("inside_temp"), F.lit(False).alias("heater_on"))
    readings = s.filter(F.col("kind") == "temp").select(
        "event_seq", F.lit(0).alias("report_no"), "node_id", "event_at",
        F.col("event_temp").alias("inside_temp"), F.col("_before").alias("heater_on"))
    switches = s.filter(F.col("heater_on") != F.col("_before")).select(
        "event_seq", F.lit(1).alias("report_no"), "node_id", "event_at",
        F.col("current_temp").alias("inside_temp"), "heater_on")
    return boot.unionByName(readings).unionByName(switches)


def heater_on_time_daily(states: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Seconds on and seconds covered per node and UTC day, from the replayed state.

    Each state holds from its event until the node's next event; the last event covers
    nothing. Intervals are split at midnight by exploding the days they touch.
    """
    nxt = neighbour(_chunked(states, seq_chunk), "node_id", "_chunk", ["event_seq"],
                    ["event_at"], "next", "_n_")
    spans = nxt.select("node_id", "heater_on", F.col("event_at").alias("s"),
                       F.col("_n_event_at").alias("e"))
    spans = spans.filter(F.col("e").isNotNull() & (F.col("e") > F.col("s")))
    days = F.explode(F.sequence(F.to_date("s"), F.to_date("e"))).alias("day")
    pieces = spans.select("node_id", "heater_on", "s", "e", days)
    day_start = F.to_timestamp("day")
    day_end = day_start + F.expr("INTERVAL 1 DAY")
    length = seconds_between(F.least("e", day_end), F.greatest("s", day_start))
    clipped = pieces.select("node_id", "day", "heater_on", length.alias("len_s"))
    out = (clipped.groupBy("node_id", "day")
           .agg(F.sum(F.when(F.col("heater_on"), F.col("len_s")).otherwise(F.lit(0.0)))
                .alias("on_s"),
                F.sum("len_s").alias("covered_s")))
    return out.filter(F.col("covered_s") > 0)


def setpoints_as_of(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Each reading with the setpoint in force at its time, or the device defaults.

    Setpoint updates are few, so each becomes a validity interval ``[event_at, next)``
    (next by ``(event_at, event_seq)``, a window over updates only). Readings meet the
    bounded intervals in an interval join bucketed by UTC day, and a node's last,
    open-ended update in an equi-join on the node; no window runs over the readings.
    """
    ups = events.filter(F.col("kind") == "params")
    w = Window.partitionBy("node_id").orderBy("event_at", "event_seq")
    spans = ups.select("node_id", "event_seq", "event_at", "target_temp", "temp_tolerance",
                       F.lead("event_at").over(w).alias("_next"))
    bounded = spans.filter(F.col("_next").isNotNull() & (F.col("_next") > F.col("event_at")))
    bounded = bounded.select(
        "*", F.explode(F.sequence(F.to_date("event_at"), F.to_date("_next"))).alias("_day"))
    last = spans.filter(F.col("_next").isNull()).select(
        "node_id", F.col("event_seq").alias("_l_seq"), F.col("event_at").alias("_l_at"),
        F.col("target_temp").alias("_l_target"), F.col("temp_tolerance").alias("_l_tol"))
    r = readings.select("node_id", "received_at", F.to_date("received_at").alias("_day"))
    cond = ((r["node_id"] == bounded["node_id"]) & (r["_day"] == bounded["_day"])
            & (bounded["event_at"] <= r["received_at"]) & (r["received_at"] < bounded["_next"]))
    hit = r.join(bounded, cond, "left").select(
        r["node_id"], r["received_at"], bounded["event_seq"], bounded["target_temp"],
        bounded["temp_tolerance"])
    hit = hit.join(last, "node_id", "left")
    in_bounded = F.col("event_seq").isNotNull()
    in_last = ~in_bounded & F.coalesce(F.col("_l_at") <= F.col("received_at"), F.lit(False))
    seq = F.when(in_bounded, F.col("event_seq")).when(in_last, F.col("_l_seq"))
    target = (F.when(in_bounded, F.col("target_temp")).when(in_last, F.col("_l_target"))
              .otherwise(_f32(DEFAULT_TARGET)))
    tolerance = (F.when(in_bounded, F.col("temp_tolerance")).when(in_last, F.col("_l_tol"))
                 .otherwise(_f32(DEFAULT_TOLERANCE)))
    lo, hi = thresholds(target, tolerance)
    return hit.select("node_id", "received_at", target.alias("target_temp"),
                      tolerance.alias("temp_tolerance"), lo.alias("lo"), hi.alias("hi"),
                      seq.alias("from_event_seq"))


def comfort_band_compliance(readings: DataFrame, band: DataFrame) -> DataFrame:
    """Per node and day: readings below, inside and above the node's band (float compare)."""
    r = readings.filter(F.col("inside_temp").isNotNull()).join(
        band.select("node_id", "lo", "hi"), "node_id", "left")
    t = F.col("inside_temp")
    below = strictly_below(t, F.col("lo"))
    above = ~below & strictly_above(t, F.col("hi"))
    return (r.groupBy("node_id", partition_date("received_at").alias("day"))
            .agg(F.count_if(below).alias("below"),
                 F.count_if(~below & ~above).alias("inside"),
                 F.count_if(above).alias("above")))


def merge_signals(temps: DataFrame, heater_events: DataFrame, compat: bool = False,
                  seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Align a temperature log and a heater-state log into one event series per node.

    ``temps``: ``node_id, event_seq, event_at, temp``; ``heater_events``: ``node_id,
    event_seq, event_at, heater_on``. Each event of either log yields a row carrying the
    last known value of the other signal. At one instant a reading sorts before the
    switch it causes (by ``event_seq``). Before the first reading the temperature is null,
    or 0.0 with ``compat`` (the device's boot value).
    """
    t = temps.select("node_id", "event_seq", "event_at", F.col("temp").cast("float"),
                     F.lit(None).cast("boolean").alias("heater_on"), F.lit("temp").alias("source"))
    h = heater_events.select("node_id", "event_seq", "event_at",
                             F.lit(None).cast("float").alias("temp"),
                             F.col("heater_on").cast("boolean"), F.lit("heater").alias("source"))
    both = _chunked(t.unionByName(h), seq_chunk)
    carried = running(both, "node_id", "_chunk", ["event_seq"],
                      lasts={"_t": F.col("temp"), "_h": F.col("heater_on")})
    boot = _f32(0.0) if compat else F.lit(None).cast("float")
    return carried.select(
        "node_id", "event_seq", "event_at", "source",
        F.coalesce(F.col("_t"), boot).alias("inside_temp"),
        F.coalesce(F.col("_h"), F.lit(False)).alias("heater_on"))
