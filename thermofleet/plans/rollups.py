"""Rollup jobs over a folder of tables: the five stored views, range queries and checks.

Each job takes ``(spark, location)``, reads the tables it needs from ``location`` and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their names; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import rollups as R
from thermofleet.sources.tables import read_table

UTC = dt.timezone.utc

# Fixed range of the range-query report: February 2025, both ends inclusive.
RANGE_START = dt.datetime(2025, 2, 1, 0, 0, 0, tzinfo=UTC)
RANGE_END = dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=UTC)

# Fixed window of the raw-readings report: the first week of March 2025.
READINGS_START = dt.datetime(2025, 3, 1, 0, 0, 0, tzinfo=UTC)
READINGS_END = dt.datetime(2025, 3, 7, 23, 59, 59, 999999, tzinfo=UTC)


def rollup_minute(spark: SparkSession, location: str) -> DataFrame:
    """Per node and UTC minute: latest time, count, temperature stats, heater share."""
    return R.rollup_minute(read_table(spark, location, "telemetry_raw"))


def rollup_hour(spark: SparkSession, location: str) -> DataFrame:
    """Per node and UTC hour, built from the minute rollup with count weighting."""
    return R.rollup(read_table(spark, location, "telemetry_raw"), "Hour")


def rollup_day(spark: SparkSession, location: str) -> DataFrame:
    """Per node and UTC day, built from the minute rollup with count weighting."""
    return R.rollup(read_table(spark, location, "telemetry_raw"), "Day")


def rollup_week(spark: SparkSession, location: str) -> DataFrame:
    """Per node and Monday-starting week, built from the minute rollup."""
    return R.rollup(read_table(spark, location, "telemetry_raw"), "Week")


def rollup_month(spark: SparkSession, location: str) -> DataFrame:
    """Per node and calendar month, built from the minute rollup."""
    return R.rollup(read_table(spark, location, "telemetry_raw"), "Month")


def range_query(spark: SparkSession, location: str) -> DataFrame:
    """Points of all five grains whose bucket starts in February 2025, all nodes."""
    raw = read_table(spark, location, "telemetry_raw")
    return R.range_query(raw, R.GRAINS, RANGE_START, RANGE_END)


def readings_in_range(spark: SparkSession, location: str) -> DataFrame:
    """Every reading received in the first week of March 2025, each once."""
    raw = read_table(spark, location, "telemetry_raw")
    rows = R.filter_readings(raw, READINGS_START, READINGS_END)
    return R.distinct_readings(rows).select(
        "node_id", "received_at", "partition_date", "inside_temp", "heater_on")


def grain_count_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Per node and month: reading count against every rollup's summed counts."""
    return R.grain_count_reconciliation(read_table(spark, location, "telemetry_raw"))


_READINGS_CTE = """readings AS (
    SELECT DISTINCT node_id, received_at, partition_date, inside_temp, heater_on
    FROM telemetry_raw
)"""

ROLLUP_MINUTE_SQL = f"""
WITH {_READINGS_CTE}
SELECT node_id,
       date_trunc('minute', received_at) AS ts,
       max(received_at) AS last_raw,
       count(*) AS num_records,
       min(inside_temp) AS inside_temp_min,
       max(inside_temp) AS inside_temp_max,
       avg(CAST(inside_temp AS DOUBLE)) AS inside_temp_avg,
       CAST(avg(CAST(heater_on AS INTEGER)) AS FLOAT) AS heater_ratio
FROM readings
GROUP BY 1, 2
"""


def _coarse_sql(unit: str, bucket: str) -> str:
    return f"""
WITH {_READINGS_CTE},
minutes AS ({ROLLUP_MINUTE_SQL.replace(f"WITH {_READINGS_CTE}", "")})
SELECT node_id,
       date_trunc('{unit}', ts) AS {bucket},
       sum(num_records) AS num_records,
       min(inside_temp_min) AS inside_temp_min,
       max(inside_temp_max) AS inside_temp_max,
       sum(inside_temp_avg * num_records) / sum(num_records) AS inside_temp_avg,
       sum(CAST(heater_ratio AS DOUBLE) * num_records) / sum(num_records) AS heater_ratio
FROM minutes
GROUP BY 1, 2
"""


ROLLUP_HOUR_SQL = _coarse_sql("hour", "bucket_start")
ROLLUP_DAY_SQL = _coarse_sql("day", "bucket_date")
ROLLUP_WEEK_SQL = _coarse_sql("week", "week_monday")
ROLLUP_MONTH_SQL = _coarse_sql("month", "month_start")


def _range_branch(grain: str, sql: str, bucket: str) -> str:
    return f"""
SELECT '{grain}' AS grain, node_id, {bucket} AS ts, num_records,
       CAST(inside_temp_min AS FLOAT) AS min_temp, CAST(inside_temp_max AS FLOAT) AS max_temp,
       CAST(inside_temp_avg AS FLOAT) AS avg_temp, CAST(heater_ratio AS FLOAT) AS heater_ratio
FROM ({sql}) r
WHERE {bucket} BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""


RANGE_QUERY_SQL = " UNION ALL ".join([
    _range_branch("Minute", ROLLUP_MINUTE_SQL, "ts"),
    _range_branch("Hour", ROLLUP_HOUR_SQL, "bucket_start"),
    _range_branch("Day", ROLLUP_DAY_SQL, "bucket_date"),
    _range_branch("Week", ROLLUP_WEEK_SQL, "week_monday"),
    _range_branch("Month", ROLLUP_MONTH_SQL, "month_start"),
])

READINGS_IN_RANGE_SQL = f"""
WITH {_READINGS_CTE}
SELECT node_id, received_at, partition_date, inside_temp, heater_on
FROM readings
WHERE received_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00'
                      AND TIMESTAMPTZ '2025-03-07 23:59:59.999999+00'
"""

GRAIN_COUNT_RECONCILIATION_SQL = f"""
WITH {_READINGS_CTE},
minutes AS ({ROLLUP_MINUTE_SQL.replace(f"WITH {_READINGS_CTE}", "")}),
raw_c AS (SELECT node_id, date_trunc('month', received_at) AS month_start, count(*) AS raw_count
          FROM readings GROUP BY 1, 2),
min_c AS (SELECT node_id, date_trunc('month', ts) AS month_start, sum(num_records) AS minute_sum
          FROM minutes GROUP BY 1, 2),
hour_c AS (SELECT node_id, date_trunc('month', h) AS month_start, sum(n) AS hour_sum FROM
           (SELECT node_id, date_trunc('hour', ts) AS h, sum(num_records) AS n FROM minutes GROUP BY 1, 2)
           GROUP BY 1, 2),
day_c AS (SELECT node_id, date_trunc('month', d) AS month_start, sum(n) AS day_sum FROM
          (SELECT node_id, date_trunc('day', ts) AS d, sum(num_records) AS n FROM minutes GROUP BY 1, 2)
          GROUP BY 1, 2),
month_c AS (SELECT node_id, date_trunc('month', ts) AS month_start, sum(num_records) AS month_count
            FROM minutes GROUP BY 1, 2)
SELECT r.node_id, r.month_start, raw_count,
       CAST(minute_sum AS BIGINT) AS minute_sum, CAST(hour_sum AS BIGINT) AS hour_sum,
       CAST(day_sum AS BIGINT) AS day_sum, CAST(month_count AS BIGINT) AS month_count,
       coalesce(minute_sum = raw_count AND hour_sum = raw_count AND day_sum = raw_count
                AND month_count = raw_count, false) AS consistent
FROM raw_c r
LEFT JOIN min_c USING (node_id, month_start)
LEFT JOIN hour_c USING (node_id, month_start)
LEFT JOIN day_c USING (node_id, month_start)
LEFT JOIN month_c USING (node_id, month_start)
"""
