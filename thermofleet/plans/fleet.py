"""Fleet jobs: latest readings, node details, fleet list, node status, labels, registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import fleet as L
from thermofleet.operators import sessions as S
from thermofleet.plans.gateway import AS_OF, STATS_CTE, with_verdicts
from thermofleet.sources.tables import read_table

LOOKBACK = dt.timedelta(days=1)


def _raw(spark, location):
    return read_table(spark, location, "telemetry_raw")


def _config(spark, location):
    return read_table(spark, location, "node_config")


def _live(spark: SparkSession, location: str) -> DataFrame:
    verdicts = S.session_verdicts(read_table(spark, location, "device_messages"), keep=())
    return S.newest_live_session(verdicts, AS_OF)


def latest_in_range(spark: SparkSession, location: str) -> DataFrame:
    """Newest reading per node in the day before the fixed instant, with names."""
    return L.latest_in_range(_raw(spark, location), _config(spark, location),
                             AS_OF - LOOKBACK, AS_OF)


def latest_reading(spark: SparkSession, location: str) -> DataFrame:
    """Newest reading of all time per node, with names."""
    return L.latest_reading(_raw(spark, location), _config(spark, location))


def node_details(spark: SparkSession, location: str) -> DataFrame:
    """Newest reading per node with stored name, target and tolerance."""
    return L.node_details(_raw(spark, location), _config(spark, location))


def readings_with_names(spark: SparkSession, location: str) -> DataFrame:
    """Every reading with its node's stored name."""
    return L.readings_with_names(_raw(spark, location), _config(spark, location))


def fleet_overview(spark: SparkSession, location: str) -> DataFrame:
    """The fleet list at the fixed instant: recent nodes with live connection counters."""
    return L.fleet_overview(_raw(spark, location), _config(spark, location),
                            _live(spark, location), AS_OF, LOOKBACK)


def node_status(spark: SparkSession, location: str) -> DataFrame:
    """Status of every node named in a history request, known or not."""
    return L.node_status(read_table(spark, location, "history_requests"),
                         _raw(spark, location), _config(spark, location),
                         _live(spark, location), AS_OF)


def fleet_status_labels(spark: SparkSession, location: str) -> DataFrame:
    """Display columns of the fleet list."""
    return L.status_labels(fleet_overview(spark, location))


def silent_nodes(spark: SparkSession, location: str) -> DataFrame:
    """Configured nodes without a reading in the day before the fixed instant."""
    return L.silent_nodes(_raw(spark, location), _config(spark, location), AS_OF, LOOKBACK)


def registry_node_ids(spark: SparkSession, location: str) -> DataFrame:
    """Installer-typed MACs parsed into node ids, flagged when they do not parse."""
    return L.registry_node_ids(read_table(spark, location, "device_registry"),
                               _config(spark, location))


_AS_OF = "TIMESTAMPTZ '2025-05-04 18:00:00+00'"
_START = "TIMESTAMPTZ '2025-05-03 18:00:00+00'"

_LATEST_CTE = """
latest AS (
    SELECT node_id, max(received_at) AS received_at FROM telemetry_raw {where} GROUP BY 1
),
newest AS (
    SELECT DISTINCT t.node_id, t.received_at, t.inside_temp, t.heater_on
    FROM telemetry_raw t JOIN latest USING (node_id, received_at)
)"""

LATEST_IN_RANGE_SQL = f"""
WITH {_LATEST_CTE.format(where=f"WHERE received_at BETWEEN {_START} AND {_AS_OF}").strip()}
SELECT n.node_id, c.name AS node_name, n.received_at, n.inside_temp, n.heater_on
FROM newest n LEFT JOIN node_config c USING (node_id)
"""

LATEST_READING_SQL = f"""
WITH {_LATEST_CTE.format(where="").strip()}
SELECT n.node_id, c.name AS node_name, n.received_at, n.inside_temp, n.heater_on
FROM newest n LEFT JOIN node_config c USING (node_id)
"""

NODE_DETAILS_SQL = f"""
WITH {_LATEST_CTE.format(where="").strip()}
SELECT n.node_id, c.name, c.target_temp, c.temp_tolerance, n.received_at, n.inside_temp,
       n.heater_on
FROM newest n LEFT JOIN node_config c USING (node_id)
"""

READINGS_WITH_NAMES_SQL = """
SELECT r.node_id, r.received_at, r.inside_temp, r.heater_on, c.name AS node_name
FROM (SELECT DISTINCT node_id, received_at, inside_temp, heater_on FROM telemetry_raw) r
LEFT JOIN node_config c USING (node_id)
"""

SILENT_NODES_SQL = f"""
WITH last AS (
    SELECT node_id, max(received_at) AS last_seen FROM telemetry_raw
    WHERE received_at <= {_AS_OF} GROUP BY 1
)
SELECT c.node_id, c.name, l.last_seen,
       (epoch_us({_AS_OF}) - epoch_us(l.last_seen)) / 1e6 AS silent_s
FROM node_config c LEFT JOIN last l USING (node_id)
WHERE l.last_seen IS NULL OR l.last_seen < {_START}
"""

REGISTRY_NODE_IDS_SQL = r"""
WITH p AS (
    SELECT entry_id, mac, regexp_replace(mac, '^\s+|\s+$', '', 'g') AS t FROM device_registry
),
q AS (
    SELECT entry_id, mac,
           CASE WHEN regexp_full_match(t, '([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}')
                  OR regexp_full_match(t, '([0-9A-Fa-f]{2}-){5}[0-9A-Fa-f]{2}')
                  OR regexp_full_match(t, '[0-9A-Fa-f]{12}')
                THEN lower(replace(replace(t, ':', ''), '-', '')) END AS h
    FROM p
),
r AS (
    SELECT entry_id, mac,
           CAST(('0x' || h) AS BIGINT) AS node_id,
           CASE WHEN h IS NOT NULL THEN
               substr(h, 1, 2) || ':' || substr(h, 3, 2) || ':' || substr(h, 5, 2) || ':' ||
               substr(h, 7, 2) || ':' || substr(h, 9, 2) || ':' || substr(h, 11, 2) END AS mac_norm
    FROM q
)
SELECT r.entry_id, r.mac, r.node_id, r.mac_norm, c.node_id IS NOT NULL AS configured
FROM r LEFT JOIN node_config c ON c.node_id = r.node_id
"""

_LIVE_CTES = STATS_CTE.format(upto=f"AND received_at <= {_AS_OF}") + f""",
live AS (
    SELECT *, (epoch_us(last_active) - epoch_us(connected_at)) / 1e6 AS duration_s,
           row_number() OVER (PARTITION BY node_id ORDER BY connected_at DESC,
                              session_id DESC) AS rk
    FROM s
    WHERE connected_at <= {_AS_OF}
      AND epoch_us({_AS_OF}) - epoch_us(last_active) <= 30000000
),
newest_live AS (SELECT * FROM live WHERE rk = 1)"""

FLEET_OVERVIEW_SQL = with_verdicts(
    _LIVE_CTES + ",\n" + _LATEST_CTE.format(
        where=f"WHERE received_at BETWEEN {_START} AND {_AS_OF}").strip(), """
SELECT n.node_id, c.name AS node_name, n.inside_temp, n.heater_on,
       l.session_id IS NOT NULL AS active, l.addr, l.msgs_rx, l.msgs_tx, l.errors,
       coalesce(l.last_active, n.received_at) AS last_active
FROM newest n LEFT JOIN node_config c USING (node_id)
LEFT JOIN newest_live l ON l.node_id = n.node_id
""")

NODE_STATUS_SQL = with_verdicts(
    _LIVE_CTES + ",\n" + _LATEST_CTE.format(where=f"WHERE received_at <= {_AS_OF}").strip(), """
SELECT r.node_id, c.name, c.target_temp, c.temp_tolerance, n.received_at, n.inside_temp,
       n.heater_on,
       CASE WHEN l.session_id IS NOT NULL THEN
           {'addr': l.addr, 'msgs_rx': l.msgs_rx, 'msgs_tx': l.msgs_tx, 'errors': l.errors,
            'duration_s': l.duration_s} END AS connection
FROM (SELECT DISTINCT node_id FROM history_requests) r
LEFT JOIN newest n ON n.node_id = r.node_id
LEFT JOIN node_config c ON c.node_id = n.node_id
LEFT JOIN newest_live l ON l.node_id = r.node_id
""")

FLEET_STATUS_LABELS_SQL = FLEET_OVERVIEW_SQL.rsplit("SELECT n.node_id", 1)[0] + """
SELECT n.node_id,
       coalesce(c.name, substr(h, 1, 2) || ':' || substr(h, 3, 2) || ':' || substr(h, 5, 2)
                || ':' || substr(h, 7, 2) || ':' || substr(h, 9, 2) || ':' || substr(h, 11, 2))
         AS label,
       CASE WHEN n.heater_on IS NULL THEN 'N/A' WHEN n.heater_on THEN 'ON' ELSE 'OFF' END
         AS heater_label,
       CASE WHEN l.session_id IS NOT NULL THEN l.addr ELSE 'N/A' END AS addr_label,
       strftime(coalesce(l.last_active, n.received_at), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(coalesce(l.last_active, n.received_at)) % 1000000 = 0 THEN ''
               WHEN epoch_us(coalesce(l.last_active, n.received_at)) % 1000 = 0
               THEN '.' || lpad(CAST(epoch_us(coalesce(l.last_active, n.received_at))
                                     % 1000000 // 1000 AS VARCHAR), 3, '0')
               ELSE '.' || lpad(CAST(epoch_us(coalesce(l.last_active, n.received_at))
                                     % 1000000 AS VARCHAR), 6, '0') END || '+00:00'
         AS last_active_label
FROM (SELECT *, lower(printf('%012x', node_id & 281474976710655)) AS h FROM newest) n
LEFT JOIN node_config c USING (node_id)
LEFT JOIN newest_live l ON l.node_id = n.node_id
"""
