"""What each room makes of its heating: cycles, overshoot, and the way to a new setpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.timegrid import seconds_between
from thermofleet.operators.configuration import thresholds
from thermofleet.operators.control import SEQ_CHUNK, with_state_before
from thermofleet.operators.scans import cut, running


def heating_cycles(states: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """One row per heating cycle of replayed controller ``states``: how long it heated and how far
    the room overshot.

    A cycle runs from a switch to on until the next one. Every event carries the number of its
    cycle, so a cycle is one aggregate however many events and chunks it covers. The heater is off
    from the switch to off onwards, and the highest temperature from there on is the peak.
    """
    switched = cut(with_state_before(states, seq_chunk))
    starts = F.col("heater_on") & ~F.col("_before")
    rows = running(switched.withColumn("_chunk", F.floor(F.col("event_seq") / seq_chunk)), "node_id", "_chunk",
                   ["event_seq"], lasts={"_cycle": F.when(starts, F.col("event_seq"))})
    temp, off = F.col("current_temp"), ~F.col("heater_on")
    cycles = rows.filter("_cycle is not null").groupBy("node_id", "_cycle").agg(
        F.min(F.struct("event_seq", "event_at", "current_temp")).alias("first"),
        F.min(F.when(off, F.struct("event_seq", "event_at", "hi", "kind"))).alias("off"),
        F.max(F.when(off & ~F.isnan(temp), temp)).alias("peak"))
    judged = F.col("off.kind") != "params"  # a lowered setpoint is no overshoot
    return cycles.select(
        F.col("_cycle").alias("event_seq"), "node_id", F.col("first.event_at").alias("started_at"),
        F.col("off.event_at").alias("off_at"), seconds_between("off.event_at", "first.event_at").alias("on_s"),
        F.col("first.current_temp").alias("start_temp"), F.when(judged, F.col("peak")).alias("peak_temp"),
        F.when(judged, F.col("peak") - F.col("off.hi")).cast("float").alias("overshoot"))


def setpoint_response(events: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """One row per setpoint change of controller ``events``: when the room first lay in the new band.

    Every event carries the last change before it, so the first later reading inside the band and
    before the next change is a minimum over the change's events; nothing is searched row by row.
    """
    changes = ((F.col("kind") == "params") & F.col("target_temp").isNotNull()
               & F.col("temp_tolerance").isNotNull())
    lo, hi = thresholds("target_temp", "temp_tolerance")
    read = F.when(F.col("kind") == "temp", F.col("temp"))
    rows = running(events.withColumn("_chunk", F.floor(F.col("event_seq") / seq_chunk)), "node_id", "_chunk",
                   ["event_seq"], lasts={
        "_change": F.when(changes, F.struct("event_seq", "event_at", lo.alias("lo"), hi.alias("hi"))),
        "_temp": read})
    own = F.col("event_seq") == F.col("_change.event_seq")
    # A change is judged by the temperature known at it, a later event by its own reading.
    temp, lo, hi = F.when(own, F.col("_temp")).otherwise(read), F.col("_change.lo"), F.col("_change.hi")
    inside = (temp >= lo) & (temp <= hi) & ~F.isnan(temp) & ~F.isnan(lo) & ~F.isnan(hi)
    found = rows.filter("_change is not null").groupBy("node_id", F.col("_change.event_seq").alias("event_seq")).agg(
        F.first("_change").alias("c"), F.max(F.when(own, F.struct("_temp"))).alias("own"),
        F.min(F.when(inside, F.struct("event_seq", "event_at"))).alias("hit"))
    return found.select(
        "event_seq", "node_id", "c.event_at", "c.lo", "c.hi", F.col("own._temp").alias("from_temp"),
        F.col("hit.event_at").alias("reached_at"), seconds_between("hit.event_at", "c.event_at").alias("response_s"))
