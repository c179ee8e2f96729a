"""Jobs over the devices' own event logs: the reports they send, and how far sensors disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.operators.scans import running

CHUNK = 1 << 20


def device_reports(events: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """One row per reading or heater report, each with the other signal's last known value.

    A start of the device forgets both: no temperature, heater off. Readings without a
    temperature and heater rows without a state report nothing and change nothing.
    """
    booted = F.col("kind") == "boot"
    read = (F.col("kind") == "temp") & F.col("temp").isNotNull()
    switched = (F.col("kind") == "heater") & F.col("heater_on").isNotNull()
    rows = events.withColumn("_chunk", F.floor(F.col("event_no") / F.lit(chunk)))
    known = running(rows, "node_id", "_chunk", ["event_no"], lasts={
        "_temp": F.when(booted, F.struct(F.lit(None).cast("float").alias("v")))
        .when(read, F.struct(F.col("temp").alias("v"))),
        "_heater": F.when(booted, F.lit(False)).when(switched, F.col("heater_on"))})
    return known.filter(read | switched).select(
        "event_no", "node_id", "event_at", F.col("_temp.v").alias("inside_temp"),
        F.coalesce("_heater", F.lit(False)).alias("heater_on"))


def _finite_readings(events: DataFrame) -> DataFrame:
    """Readings of known sensors with a finite temperature, which is a double here."""
    temp = F.col("temp").cast("double")
    finite = temp.isNotNull() & ~F.isnan(temp) & (F.abs(temp) != float("inf"))
    return (events.filter((F.col("kind") == "temp") & F.col("sensor_id").isNotNull() & finite)
            .withColumn("temp", temp))


def sensor_offsets_daily(events: DataFrame) -> DataFrame:
    """Per node, sensor and UTC day, how far the sensor reads from the median of the node's others.

    The readings of one instant make one sorted array. The median of all but one of them lies at
    its middle, one place further on where the one left out comes before. Of several readings of
    a sensor at one instant the last one counts.
    """
    latest = (_finite_readings(events).groupBy("node_id", "event_at", "sensor_id")
              .agg(F.max(F.struct("event_no", "temp")).alias("r")))
    instants = (latest.groupBy("node_id", "event_at")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("r.temp").alias("temp"), "sensor_id"))).alias("s"))
                .filter(F.size("s") > 1))
    rows = instants.select("node_id", F.to_date("event_at").alias("day"), "s", F.posexplode("s").alias("i", "own"))

    def other(k):
        """Temperature of the ``k``-th of the others, counted from 0."""
        return F.element_at("s", (k + F.when(k < F.col("i"), 1).otherwise(2)).cast("int"))["temp"]

    others = F.size("s") - 1
    median = (other(F.floor((others - 1) / 2)) + other(F.floor(others / 2))) / 2
    offset = F.col("own.temp") - median
    return (rows.select("node_id", F.col("own.sensor_id").alias("sensor_id"), "day", offset.alias("offset"))
            .groupBy("node_id", "sensor_id", "day")
            .agg(F.count("*").alias("compared"), F.avg("offset").alias("mean_offset"),
                 F.avg(F.abs("offset")).alias("mean_abs_offset")))


def sensor_spread(events: DataFrame) -> DataFrame:
    """Per node and minute, the widest spread between sensors read at one instant, and which
    sensors read lowest and highest then."""
    temp = F.col("temp")
    instants = (_finite_readings(events).groupBy("node_id", "event_at")
                .agg(F.min(F.struct(temp.alias("t"), "sensor_id")).alias("low"),
                     F.min(F.struct((-temp).alias("t"), "sensor_id")).alias("high"),
                     F.min("sensor_id").alias("a"), F.max("sensor_id").alias("b"))
                .filter("a != b"))
    widest = F.min(F.struct((F.col("high.t") + F.col("low.t")).alias("narrow"), "event_at",
                            F.col("low.sensor_id").alias("low"), F.col("high.sensor_id").alias("high")))
    return (instants.groupBy("node_id", F.date_trunc("minute", "event_at").alias("minute"))
            .agg(F.count("*").alias("instants"), widest.alias("w"))
            .select("node_id", "minute", "instants", (F.lit(0.0) - F.col("w.narrow")).alias("spread"),
                    F.col("w.low").alias("low_sensor"), F.col("w.high").alias("high_sensor")))
