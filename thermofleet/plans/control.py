"""Controller jobs: replayed heater state, switches, expected reports, time on, setpoints.

``HYSTERESIS_STATE_SQL`` restates the controller as a recursive walk over each node's
events, one event at a time, independently of the window formulation used in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import configuration as C
from thermofleet.operators import control as K
from thermofleet.operators import heating as H
from thermofleet.operators.rollups import distinct_readings
from thermofleet.sources.tables import read_table


def _states(spark: SparkSession, location: str) -> DataFrame:
    return K.hysteresis_state(read_table(spark, location, "controller_events"))


def hysteresis_state(spark: SparkSession, location: str) -> DataFrame:
    """Every controller event labelled with the demanded heater state after it."""
    return _states(spark, location).drop("kind", "event_temp")


def state_transitions(spark: SparkSession, location: str) -> DataFrame:
    """One row per heater switch, with the temperature and threshold crossed."""
    return K.state_transitions(_states(spark, location))


def expected_device_reports(spark: SparkSession, location: str) -> DataFrame:
    """The telemetry each device should send for its event log."""
    return K.expected_device_reports(_states(spark, location))


def heating_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Every heating cycle with its length and overshoot, to choose a better tolerance."""
    return H.heating_cycles(_states(spark, location))


def setpoint_response(spark: SparkSession, location: str) -> DataFrame:
    """How long each room took to reach its new band, to spot weak heaters and open windows."""
    return H.setpoint_response(read_table(spark, location, "controller_events"))


def heater_on_time_daily(spark: SparkSession, location: str) -> DataFrame:
    """Time-weighted heater use per node and UTC day."""
    return K.heater_on_time_daily(_states(spark, location))


def setpoints_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Every reading with the setpoint its device used at that moment."""
    readings = distinct_readings(read_table(spark, location, "telemetry_raw"))
    return K.setpoints_as_of(readings, read_table(spark, location, "controller_events"))


def comfort_band_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Readings below, inside and above each node's effective band, per day."""
    raw = read_table(spark, location, "telemetry_raw")
    config = read_table(spark, location, "node_config")
    band = C.effective_config(raw.select("node_id").unionByName(config.select("node_id")),
                              config)
    return K.comfort_band_compliance(distinct_readings(raw), band)


_WALK = """
e AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY event_seq) AS rn,
           kind = 'params' AND target_temp IS NOT NULL AND temp_tolerance IS NOT NULL AS sets
    FROM controller_events
),
walk AS (
    SELECT node_id, rn, event_seq, event_at, kind, lo, hi, cur,
           CASE WHEN cur IS NOT NULL AND NOT isnan(cur) AND NOT isnan(lo) AND cur < lo
                THEN true ELSE false END AS heater_on
    FROM (
        SELECT node_id, rn, event_seq, event_at, kind,
               CASE WHEN sets THEN CAST(target_temp - temp_tolerance AS FLOAT)
                    ELSE CAST(18.5 AS FLOAT) END AS lo,
               CASE WHEN sets THEN CAST(target_temp + temp_tolerance AS FLOAT)
                    ELSE CAST(19.5 AS FLOAT) END AS hi,
               CASE WHEN kind = 'temp' THEN temp END AS cur
        FROM e WHERE rn = 1
    ) f
    UNION ALL
    SELECT node_id, rn, event_seq, event_at, kind, lo, hi, cur,
           CASE WHEN cur IS NULL THEN prev
                WHEN NOT prev AND NOT isnan(cur) AND NOT isnan(lo) AND cur < lo THEN true
                WHEN prev AND NOT isnan(cur) AND NOT isnan(hi) AND cur > hi THEN false
                ELSE prev END
    FROM (
        SELECT e.node_id, e.rn, e.event_seq, e.event_at, e.kind,
               CASE WHEN e.sets THEN CAST(e.target_temp - e.temp_tolerance AS FLOAT)
                    ELSE w.lo END AS lo,
               CASE WHEN e.sets THEN CAST(e.target_temp + e.temp_tolerance AS FLOAT)
                    ELSE w.hi END AS hi,
               CASE WHEN e.kind = 'temp' AND e.temp IS NOT NULL THEN e.temp ELSE w.cur END
                 AS cur,
               w.heater_on AS prev
        FROM walk w JOIN e ON e.node_id = w.node_id AND e.rn = w.rn + 1
    ) x
),
s AS (
    SELECT *, coalesce(lag(heater_on) OVER (PARTITION BY node_id ORDER BY event_seq), false)
                AS before
    FROM walk
)"""

HYSTERESIS_STATE_SQL = f"""
WITH RECURSIVE {_WALK.strip()}
SELECT event_seq, node_id, event_at, lo, hi, cur AS current_temp, heater_on FROM s
"""

STATE_TRANSITIONS_SQL = f"""
WITH RECURSIVE {_WALK.strip()}
SELECT event_seq, node_id, event_at, heater_on, cur AS temp,
       CASE WHEN heater_on THEN lo ELSE hi END AS threshold, kind AS cause
FROM s WHERE heater_on <> before
"""

EXPECTED_DEVICE_REPORTS_SQL = f"""
WITH RECURSIVE {_WALK.strip()}
SELECT event_seq, -1 AS report_no, node_id, event_at, CAST(NULL AS FLOAT) AS inside_temp,
       false AS heater_on
FROM s WHERE rn = 1
UNION ALL
SELECT s.event_seq, 0, s.node_id, s.event_at, c.temp, s.before
FROM s JOIN controller_events c ON c.event_seq = s.event_seq WHERE s.kind = 'temp'
UNION ALL
SELECT event_seq, 1, node_id, event_at, cur, heater_on FROM s WHERE heater_on <> before
"""

HEATER_ON_TIME_DAILY_SQL = f"""
WITH RECURSIVE {_WALK.strip()},
spans AS (
    SELECT node_id, heater_on, event_at AS s,
           lead(event_at) OVER (PARTITION BY node_id ORDER BY event_seq) AS e
    FROM walk
),
days AS (
    SELECT node_id, heater_on, s, e,
           unnest(generate_series(CAST(s AS DATE), CAST(e AS DATE), INTERVAL 1 DAY)) AS d
    FROM spans WHERE e IS NOT NULL AND e > s
),
pieces AS (
    SELECT node_id, CAST(d AS DATE) AS day, heater_on,
           (epoch_us(least(e, CAST(d AS TIMESTAMPTZ) + INTERVAL 1 DAY))
            - epoch_us(greatest(s, CAST(d AS TIMESTAMPTZ)))) / 1e6 AS len_s
    FROM days
)
SELECT node_id, day, sum(CASE WHEN heater_on THEN len_s ELSE 0 END) AS on_s,
       sum(len_s) AS covered_s
FROM pieces GROUP BY 1, 2 HAVING sum(len_s) > 0
"""

SETPOINTS_AS_OF_SQL = """
WITH readings AS (SELECT DISTINCT node_id, received_at FROM telemetry_raw),
ups AS (SELECT * FROM controller_events WHERE kind = 'params'),
pick AS (
    SELECT r.node_id, r.received_at,
           arg_max(u.event_seq, CAST(epoch_us(u.event_at) AS HUGEINT) * 10000000000
                   + u.event_seq) AS from_event_seq
    FROM readings r LEFT JOIN ups u ON u.node_id = r.node_id AND u.event_at <= r.received_at
    GROUP BY 1, 2
),
v AS (
    SELECT p.node_id, p.received_at, p.from_event_seq,
           CASE WHEN p.from_event_seq IS NULL THEN CAST(19.0 AS FLOAT) ELSE u.target_temp END
             AS target_temp,
           CASE WHEN p.from_event_seq IS NULL THEN CAST(0.5 AS FLOAT) ELSE u.temp_tolerance END
             AS temp_tolerance
    FROM pick p LEFT JOIN ups u ON u.event_seq = p.from_event_seq
)
SELECT node_id, received_at, target_temp, temp_tolerance,
       CAST(target_temp - temp_tolerance AS FLOAT) AS lo,
       CAST(target_temp + temp_tolerance AS FLOAT) AS hi, from_event_seq
FROM v
"""

COMFORT_BAND_COMPLIANCE_SQL = """
WITH readings AS (SELECT DISTINCT node_id, received_at, inside_temp FROM telemetry_raw
                  WHERE inside_temp IS NOT NULL),
band AS (
    SELECT n.node_id,
           CAST(coalesce(c.target_temp, CAST(19.0 AS FLOAT))
                - coalesce(c.temp_tolerance, CAST(0.5 AS FLOAT)) AS FLOAT) AS lo,
           CAST(coalesce(c.target_temp, CAST(19.0 AS FLOAT))
                + coalesce(c.temp_tolerance, CAST(0.5 AS FLOAT)) AS FLOAT) AS hi
    FROM (SELECT node_id FROM telemetry_raw UNION SELECT node_id FROM node_config) n
    LEFT JOIN node_config c USING (node_id)
),
x AS (
    SELECT r.node_id, CAST(r.received_at AS DATE) AS day,
           NOT isnan(inside_temp) AND NOT isnan(lo) AND inside_temp < lo AS b,
           NOT isnan(inside_temp) AND NOT isnan(hi) AND inside_temp > hi AS a
    FROM readings r JOIN band USING (node_id)
)
SELECT node_id, day, count(*) FILTER (WHERE b) AS below,
       count(*) FILTER (WHERE NOT b AND NOT a) AS inside,
       count(*) FILTER (WHERE NOT b AND a) AS above
FROM x GROUP BY 1, 2
"""

HEATING_CYCLES_SQL = f"""
WITH RECURSIVE {_WALK.strip()},
n AS (
    SELECT *, sum(CASE WHEN heater_on AND NOT before THEN 1 ELSE 0 END)
              OVER (PARTITION BY node_id ORDER BY event_seq) AS c
    FROM s
),
off AS (SELECT node_id, c, event_seq AS off_seq, event_at AS off_at, hi, kind
        FROM n WHERE c > 0 AND before AND NOT heater_on),
peak AS (SELECT node_id, c, max(cur) FILTER (WHERE NOT isnan(cur)) AS top
         FROM n JOIN off USING (node_id, c) WHERE event_seq >= off_seq GROUP BY 1, 2)
SELECT n.event_seq, n.node_id, n.event_at AS started_at, off_at,
       (epoch_us(off_at) - epoch_us(n.event_at)) / 1e6 AS on_s, n.cur AS start_temp,
       CASE WHEN off.kind <> 'params' THEN top END AS peak_temp,
       CASE WHEN off.kind <> 'params' THEN top - off.hi END AS overshoot
FROM n LEFT JOIN off USING (node_id, c) LEFT JOIN peak USING (node_id, c)
WHERE heater_on AND NOT before
"""

SETPOINT_RESPONSE_SQL = f"""
WITH RECURSIVE {_WALK.strip()},
p AS (
    SELECT s.event_seq, s.node_id, s.event_at, s.lo, s.hi, s.cur,
           lead(s.event_seq) OVER (PARTITION BY s.node_id ORDER BY s.event_seq) AS until
    FROM s JOIN controller_events c USING (event_seq)
    WHERE c.kind = 'params' AND c.target_temp IS NOT NULL AND c.temp_tolerance IS NOT NULL
),
hits AS (
    SELECT p.event_seq, min(c.event_seq) AS hit
    FROM p JOIN controller_events c ON c.node_id = p.node_id AND c.event_seq > p.event_seq
         AND (until IS NULL OR c.event_seq < until)
    WHERE c.kind = 'temp' AND NOT isnan(c.temp) AND c.temp BETWEEN lo AND hi
    GROUP BY 1
),
r AS (
    SELECT p.*, CASE WHEN NOT isnan(cur) AND cur BETWEEN lo AND hi THEN p.event_at
                     ELSE c.event_at END AS reached_at
    FROM p LEFT JOIN hits USING (event_seq) LEFT JOIN controller_events c ON c.event_seq = hit
)
SELECT event_seq, node_id, event_at, lo, hi, cur AS from_temp, reached_at,
       (epoch_us(reached_at) - epoch_us(event_at)) / 1e6 AS response_s
FROM r
"""
