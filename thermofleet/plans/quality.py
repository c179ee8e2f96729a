"""Reading-quality jobs: daily quality counts, approximate summaries, heating-rate fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import quality as Q
from thermofleet.operators.rollups import distinct_readings
from thermofleet.sources.tables import read_table


def readings_quality_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily repeats, nulls, partition mismatches and reporting nodes."""
    return Q.readings_quality_daily(read_table(spark, location, "telemetry_raw"))


def approx_active_nodes_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily reading counts and estimated distinct reporting nodes."""
    return Q.approx_active_nodes_daily(read_table(spark, location, "telemetry_raw"))


def approx_temp_quantiles_daily(spark: SparkSession, location: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile temperature per node and day."""
    return Q.approx_temp_quantiles_daily(read_table(spark, location, "telemetry_raw"))


def heating_rate_fit(spark: SparkSession, location: str) -> DataFrame:
    """Per node: rate of temperature change with the heater off, and the extra when on."""
    return Q.heating_rate_fit(distinct_readings(read_table(spark, location, "telemetry_raw")))


READINGS_QUALITY_DAILY_SQL = """
WITH r AS (
    SELECT node_id, received_at, any_value(inside_temp) AS inside_temp,
           any_value(heater_on) AS heater_on, any_value(partition_date) AS partition_date,
           count(*) AS copies
    FROM telemetry_raw GROUP BY 1, 2
)
SELECT CAST(received_at AS DATE) AS day, sum(copies) AS stored_rows, count(*) AS readings,
       sum(copies) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE inside_temp IS NULL) AS null_temp,
       count(*) FILTER (WHERE heater_on IS NULL) AS null_heater,
       count(*) FILTER (WHERE partition_date IS DISTINCT FROM CAST(received_at AS DATE))
         AS date_mismatch,
       count(DISTINCT node_id) AS nodes
FROM r GROUP BY 1
"""

HEATING_RATE_FIT_SQL = """
WITH r AS (SELECT DISTINCT node_id, received_at, inside_temp, heater_on FROM telemetry_raw),
p AS (
    SELECT node_id, heater_on, inside_temp, received_at,
           lead(received_at) OVER w AS next_at, lead(inside_temp) OVER w AS next_temp
    FROM r WINDOW w AS (PARTITION BY node_id ORDER BY received_at)
),
q AS (
    SELECT node_id, heater_on,
           (CAST(next_temp AS DOUBLE) - CAST(inside_temp AS DOUBLE))
           / ((epoch_us(next_at) - epoch_us(received_at)) / 1e6) * 3600.0 AS rate
    FROM p
    WHERE next_at IS NOT NULL
      AND (epoch_us(next_at) - epoch_us(received_at)) / 1e6 BETWEEN 10 AND 120
      AND inside_temp IS NOT NULL AND next_temp IS NOT NULL AND heater_on IS NOT NULL
)
SELECT node_id, count(*) FILTER (WHERE NOT heater_on) AS n_off,
       count(*) FILTER (WHERE heater_on) AS n_on,
       avg(rate) FILTER (WHERE NOT heater_on) AS a,
       avg(rate) FILTER (WHERE heater_on) - avg(rate) FILTER (WHERE NOT heater_on) AS b
FROM q GROUP BY 1
"""


def fault_readings_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per node and day: how many readings were sensor fault values, and when."""
    return Q.fault_readings_daily(read_table(spark, location, "telemetry_raw"))


FAULT_READINGS_DAILY_SQL = """
WITH r AS (SELECT DISTINCT node_id, received_at, inside_temp FROM telemetry_raw),
f AS (SELECT *, inside_temp IN (CAST(85.0 AS FLOAT), CAST(-127.0 AS FLOAT)) AS fault FROM r)
SELECT node_id, CAST(received_at AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE fault) AS faults,
       count(*) FILTER (WHERE fault) / count(*) AS fault_share,
       min(received_at) FILTER (WHERE fault) AS first_fault,
       max(received_at) FILTER (WHERE fault) AS last_fault
FROM f GROUP BY 1, 2
"""
