"""Data-quality and statistical summaries of stored readings.

Daily summaries first collapse exact repeats, with rows hashed on ``(node_id, minute)``, so
a busy node's day spreads over many tasks. The day's figures are then aggregated in part by
each of them, and only those small rows move again. Distinct-node counts can be exact or
HyperLogLog estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.timegrid import bucket_floor, partition_date, seconds_between


def _unique_readings(raw: DataFrame) -> DataFrame:
    """One row per reading, with its UTC day and its copy count."""
    rows = (raw.withColumns({"day": partition_date("received_at"),
                             "minute": bucket_floor("received_at", "Minute")})
            .repartition("node_id", "minute"))
    return (rows.groupBy("node_id", "minute", "day", "received_at")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("inside_temp").alias("inside_temp"),
                 F.first("heater_on").alias("heater_on"),
                 F.first("partition_date").alias("partition_date")))


def readings_quality_daily(raw: DataFrame) -> DataFrame:
    """Per UTC day: stored rows, readings, repeats, nulls, partition mismatches, nodes."""
    per_node = (_unique_readings(raw).groupBy("day", "node_id")
                .agg(F.sum("copies").alias("stored_rows"),
                     F.count(F.lit(1)).alias("readings"),
                     F.count_if(F.col("inside_temp").isNull()).alias("null_temp"),
                     F.count_if(F.col("heater_on").isNull()).alias("null_heater"),
                     F.count_if(~F.col("partition_date").eqNullSafe(F.col("day")))
                     .alias("date_mismatch")))
    out = (per_node.groupBy("day")
           .agg(F.sum("stored_rows").alias("stored_rows"), F.sum("readings").alias("readings"),
                F.sum("null_temp").alias("null_temp"), F.sum("null_heater").alias("null_heater"),
                F.sum("date_mismatch").alias("date_mismatch"),
                F.count(F.lit(1)).alias("nodes")))
    return out.select("day", "stored_rows", "readings",
                      (F.col("stored_rows") - F.col("readings")).alias("repeated_rows"),
                      "null_temp", "null_heater", "date_mismatch", "nodes")


def approx_active_nodes_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact reading count and a HyperLogLog estimate of distinct nodes."""
    per = _unique_readings(raw)
    return (per.groupBy("day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("node_id", rsd).alias("approx_nodes")))


def approx_temp_quantiles_daily(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per node and day: count of non-null temperatures and approximate p05, p50, p95."""
    per = _unique_readings(raw)
    q = F.percentile_approx("inside_temp", [0.05, 0.5, 0.95], accuracy)
    out = (per.groupBy("node_id", "day")
           .agg(F.count("inside_temp").alias("n"), q.alias("_q")))
    return out.select("node_id", "day", "n", F.col("_q")[0].alias("p05"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def next_reading(readings: DataFrame, max_gap_s: float) -> DataFrame:
    """Each reading with the node's next reading, when it is at most ``max_gap_s`` later.

    The next reading is found inside ``(node_id, hour)`` windows; an hour's last reading
    takes the first reading of the following hour, which is the only place a successor
    within ``max_gap_s`` (up to an hour) can be. Columns ``next_at`` and ``next_temp``.
    """
    if max_gap_s > 3600:
        raise ValueError("next_reading looks one hour ahead; max_gap_s must be at most 3600")
    reading = F.struct(F.col("received_at").alias("t"), F.col("inside_temp").alias("v"))
    r = readings.withColumn("_hour", bucket_floor("received_at", "Hour"))
    w = Window.partitionBy("node_id", "_hour").orderBy("received_at")
    firsts = (r.groupBy("node_id", "_hour").agg(F.min(reading).alias("_first"))
              .withColumn("_hour", F.col("_hour") - F.expr("INTERVAL 1 HOUR")))
    stitched = (r.withColumn("_next", F.lead(reading).over(w))
                .join(firsts, ["node_id", "_hour"], "left"))
    following = F.coalesce("_next", "_first")
    return stitched.select(*readings.columns, following["t"].alias("next_at"),
                           following["v"].alias("next_temp"))


def heating_rate_fit(readings: DataFrame, min_gap_s: float = 10.0, max_gap_s: float = 120.0
                     ) -> DataFrame:
    """Per node, least squares ``rate = a + b * heater`` over consecutive reading pairs.

    With a single 0/1 regressor the fit is closed-form: ``a`` is the mean rate of off
    pairs and ``b`` the mean rate of on pairs minus ``a`` (degrees per hour).
    """
    pairs = next_reading(readings, max_gap_s)
    gap = seconds_between("next_at", "received_at")
    ok = (gap.between(min_gap_s, max_gap_s) & F.col("inside_temp").isNotNull()
          & F.col("next_temp").isNotNull() & F.col("heater_on").isNotNull())
    rate = ((F.col("next_temp").cast("double") - F.col("inside_temp").cast("double"))
            / gap * 3600.0)
    used = pairs.filter(ok).select("node_id", "heater_on", rate.alias("rate"))
    fit = (used.groupBy("node_id")
           .agg(F.count_if(~F.col("heater_on")).alias("n_off"),
                F.count_if(F.col("heater_on")).alias("n_on"),
                F.avg(F.when(~F.col("heater_on"), F.col("rate"))).alias("a"),
                F.avg(F.when(F.col("heater_on"), F.col("rate"))).alias("_on_mean")))
    return fit.select("node_id", "n_off", "n_on", "a", (F.col("_on_mean") - F.col("a")).alias("b"))


# Values a temperature sensor reports when it is not measuring: 85.0 °C is the power-on
# reset value of the scratchpad, -127.0 °C the reading of a disconnected sensor.
FAULT_VALUES = (85.0, -127.0)


def fault_readings_daily(raw: DataFrame) -> DataFrame:
    """Per node and UTC day: readings, readings at a sensor fault value, their share, and
    the first and last fault of the day."""
    per = _unique_readings(raw)
    fault = F.col("inside_temp").isin(*[F.lit(v).cast("float") for v in FAULT_VALUES])
    out = (per.groupBy("node_id", "day")
           .agg(F.count(F.lit(1)).alias("readings"),
                F.count_if(fault).alias("faults"),
                F.min(F.when(fault, F.col("received_at"))).alias("first_fault"),
                F.max(F.when(fault, F.col("received_at"))).alias("last_fault")))
    return out.select("node_id", "day", "readings", "faults",
                      (F.col("faults") / F.col("readings")).alias("fault_share"),
                      "first_fault", "last_fault")
