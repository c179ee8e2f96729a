"""Device-side decoding jobs: sensor words, frame split and nonce replay check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import device_log
from thermofleet.operators import frames as X
from thermofleet.sources.tables import read_table


def decode_sensor_words(spark: SparkSession, location: str) -> DataFrame:
    """Every raw sensor read decoded to degrees Celsius."""
    return X.decode_sensor_words(read_table(spark, location, "sensor_words"))


def split_frames(spark: SparkSession, location: str) -> DataFrame:
    """Captured frames split into nonce and body."""
    return X.split_frames(read_table(spark, location, "frame_captures"))


def frame_nonce_check(spark: SparkSession, location: str) -> DataFrame:
    """Replayed or stale frames flagged per address."""
    return X.frame_nonce_check(read_table(spark, location, "frame_captures"))


def sensor_offsets_daily(spark: SparkSession, location: str) -> DataFrame:
    """How far each sensor reads from its node's others, per day, to recalibrate or replace it."""
    return device_log.sensor_offsets_daily(read_table(spark, location, "device_events"))


DECODE_SENSOR_WORDS_SQL = """
WITH w AS (
    SELECT *, CASE WHEN octet_length(raw) = 2 THEN
                  CAST(('0x' || substr(hex(raw), 3, 2)) AS INTEGER) * 256
                  + CAST(('0x' || substr(hex(raw), 1, 2)) AS INTEGER) END AS u
    FROM sensor_words
)
SELECT read_id, node_id, sensor_index, read_at,
       CAST(CASE WHEN u >= 32768 THEN u - 65536 ELSE u END / 16.0 AS FLOAT) AS temp_c,
       u IS NULL AS bad_length
FROM w
"""

# The first eight bytes read little-endian: hex byte pairs in reverse order.
_NONCE_HEX = "substr(hex(frame), 15, 2) || substr(hex(frame), 13, 2) || substr(hex(frame), 11, 2) || substr(hex(frame), 9, 2) || substr(hex(frame), 7, 2) || substr(hex(frame), 5, 2) || substr(hex(frame), 3, 2) || substr(hex(frame), 1, 2)"

SPLIT_FRAMES_SQL = f"""
SELECT capture_id, captured_at, addr,
       CASE WHEN octet_length(frame) > 9
            THEN CAST(CAST(('0x' || {_NONCE_HEX}) AS UBIGINT) AS DECIMAL(20, 0)) END AS nonce,
       CASE WHEN octet_length(frame) > 9 THEN unhex(substr(hex(frame), 17)) END AS body,
       octet_length(frame) <= 9 AS too_short
FROM frame_captures
"""

FRAME_NONCE_CHECK_SQL = f"""
WITH f AS ({SPLIT_FRAMES_SQL}),
r AS (
    SELECT *, max(nonce) OVER (PARTITION BY addr ORDER BY captured_at, capture_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
    FROM f
)
SELECT capture_id, addr, nonce,
       CASE WHEN too_short THEN 'short'
            WHEN highest IS NOT NULL AND nonce <= highest THEN 'stale'
            ELSE 'fresh' END AS verdict
FROM r
"""


def sensor_word_faults_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per node, sensor and day: wrongly sized, fault, out-of-range and good reads."""
    return X.sensor_word_faults_daily(read_table(spark, location, "sensor_words"))


SENSOR_WORD_FAULTS_DAILY_SQL = f"""
WITH d AS ({DECODE_SENSOR_WORDS_SQL}),
c AS (
    SELECT *, NOT bad_length AND temp_c IN (CAST(85.0 AS FLOAT), CAST(-127.0 AS FLOAT)) AS fault
    FROM d
),
k AS (
    SELECT *, NOT bad_length AND NOT fault
              AND (temp_c < CAST(-55.0 AS FLOAT) OR temp_c > CAST(125.0 AS FLOAT)) AS outside
    FROM c
)
SELECT node_id, sensor_index, CAST(read_at AS DATE) AS day, count(*) AS reads,
       count(*) FILTER (WHERE bad_length) AS bad_length,
       count(*) FILTER (WHERE fault) AS faults,
       count(*) FILTER (WHERE outside) AS out_of_range,
       count(*) FILTER (WHERE NOT bad_length AND NOT fault AND NOT outside) AS good
FROM k GROUP BY 1, 2, 3
"""


def merge_signals(spark: SparkSession, location: str) -> DataFrame:
    """The reports that each device sends, from its readings and heater switches."""
    return device_log.device_reports(read_table(spark, location, "device_events"))


def node_sensor_spread(spark: SparkSession, location: str) -> DataFrame:
    """Spread between a node's simultaneous sensor readings, by minute."""
    return device_log.sensor_spread(read_table(spark, location, "device_events"))


MERGE_SIGNALS_SQL = """
WITH e AS (
    SELECT *, count(*) FILTER (kind = 'boot') OVER (PARTITION BY node_id ORDER BY event_no) AS run
    FROM device_events
),
k AS (
    SELECT *,
           last_value(CASE WHEN kind = 'temp' THEN temp END IGNORE NULLS) OVER w AS t,
           last_value(CASE WHEN kind = 'heater' THEN heater_on END IGNORE NULLS) OVER w AS h
    FROM e WINDOW w AS (PARTITION BY node_id, run ORDER BY event_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT event_no, node_id, event_at, t AS inside_temp, coalesce(h, false) AS heater_on
FROM k WHERE (kind = 'temp' AND temp IS NOT NULL) OR (kind = 'heater' AND heater_on IS NOT NULL)
"""

NODE_SENSOR_SPREAD_SQL = """
WITH r AS (
    SELECT DISTINCT node_id, event_at, sensor_id, CAST(temp AS DOUBLE) AS t
    FROM device_events WHERE kind = 'temp' AND sensor_id IS NOT NULL AND isfinite(temp)
),
i AS (
    SELECT DISTINCT node_id, event_at, max(t) OVER w - min(t) OVER w AS spread,
           first_value(sensor_id) OVER (PARTITION BY node_id, event_at ORDER BY t, sensor_id) AS lo,
           first_value(sensor_id) OVER (PARTITION BY node_id, event_at ORDER BY t DESC, sensor_id) AS hi,
           min(sensor_id) OVER w < max(sensor_id) OVER w AS several
    FROM r WINDOW w AS (PARTITION BY node_id, event_at)
),
n AS (
    SELECT *, date_trunc('minute', event_at) AS minute,
           count(*) OVER (PARTITION BY node_id, date_trunc('minute', event_at)) AS instants,
           row_number() OVER (PARTITION BY node_id, date_trunc('minute', event_at)
                              ORDER BY spread DESC, event_at) AS k
    FROM i WHERE several
)
SELECT node_id, minute, instants, spread, lo AS low_sensor, hi AS high_sensor FROM n WHERE k = 1
"""

SENSOR_OFFSETS_DAILY_SQL = """
WITH r AS (
    SELECT node_id, event_at, sensor_id, arg_max(CAST(temp AS DOUBLE), event_no) AS temp
    FROM device_events
    WHERE kind = 'temp' AND sensor_id IS NOT NULL AND isfinite(temp) GROUP BY 1, 2, 3
),
o AS (
    SELECT r.node_id, r.sensor_id, CAST(r.event_at AS DATE) AS day, r.temp - median(x.temp) AS off
    FROM r JOIN r x ON x.node_id = r.node_id AND x.event_at = r.event_at AND x.sensor_id <> r.sensor_id
    GROUP BY r.node_id, r.sensor_id, r.event_at, r.temp
)
SELECT node_id, sensor_id, day, count(*) AS compared, avg(off) AS mean_offset, avg(abs(off)) AS mean_abs_offset
FROM o GROUP BY 1, 2, 3
"""
