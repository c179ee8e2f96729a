"""Configuration jobs: patch merges, naming, checks, defaults, history, commands, drift.

Jobs that change the configuration write it as a new version in a fresh folder under
the session's checkpoint folder and return what they wrote, read back; the version they
started from stays readable where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet import schemas
from thermofleet.operators import configuration as C
from thermofleet.operators import sessions as S
from thermofleet.session import work_dir
from thermofleet.sources import writers
from thermofleet.sources.tables import read_table


def merge_patches(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Merge all patches into the stored configuration as version 1 under ``root``."""
    config = read_table(spark, location, "node_config")
    patches = read_table(spark, location, "config_patches")
    writers.write_version(config, root, 0)
    path = writers.write_version(C.upsert_config(config, patches), root, 1)
    return writers.read_parquet(spark, path, schemas.NODE_CONFIG)


def apply_config_patches(spark: SparkSession, location: str) -> DataFrame:
    """The configuration after every patch, written as a new version and read back."""
    return merge_patches(spark, location, work_dir(spark, "node_config"))


def insert_node_names(spark: SparkSession, location: str) -> DataFrame:
    """Name candidates from patches, inserted or reported as conflicts.

    Writes the configuration with the inserted rows as a new version.
    """
    config = read_table(spark, location, "node_config")
    patches = read_table(spark, location, "config_patches")
    root = work_dir(spark, "node_config_names")
    candidates, new_config = C.insert_node_names(config, patches)
    writers.write_version(new_config, root, 1)
    result = f"{root}/candidates"
    writers.write_once(candidates, result)
    return spark.read.parquet(result)


def validate_config_patches(spark: SparkSession, location: str) -> DataFrame:
    """Each patch with the list of form limits it breaks."""
    return C.validate_config(read_table(spark, location, "config_patches"))


def effective_config(spark: SparkSession, location: str) -> DataFrame:
    """Effective target, tolerance and thresholds of every known node."""
    config = read_table(spark, location, "node_config")
    nodes = (read_table(spark, location, "telemetry_raw").select("node_id")
             .unionByName(config.select("node_id")))
    return C.effective_config(nodes, config)


def config_history(spark: SparkSession, location: str) -> DataFrame:
    """Merged settings after each patch, with validity intervals."""
    return C.config_history(read_table(spark, location, "node_config"),
                            read_table(spark, location, "config_patches"))


def _stats(spark: SparkSession, location: str) -> DataFrame:
    return S.session_stats(S.session_verdicts(read_table(spark, location, "device_messages"), keep=()))


def route_commands(spark: SparkSession, location: str) -> DataFrame:
    """For each patch: sent to a live session, incomplete, or offline."""
    return C.route_commands(read_table(spark, location, "config_patches"),
                            _stats(spark, location))


def node_config_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Stored configuration of every node named in a history request."""
    from thermofleet.operators.fleet import lookup_config
    return lookup_config(read_table(spark, location, "node_config"),
                         read_table(spark, location, "history_requests"))


def setpoint_drift(spark: SparkSession, location: str) -> DataFrame:
    """Last setpoint sent to each device against the stored one."""
    verdicts = S.session_verdicts(read_table(spark, location, "device_messages"))
    sent = (verdicts.filter((F.col("direction") == "out") & (F.col("kind") == "params")
                            & (F.col("verdict") == "sent") & F.col("node_id").isNotNull())
            .groupBy("node_id")
            .agg(F.max(F.struct("received_at", "seq", "target_temp", "temp_tolerance"))
                 .alias("_s")))
    stored = C.upsert_config(read_table(spark, location, "node_config"),
                             read_table(spark, location, "config_patches"))
    joined = sent.join(stored.select("node_id", F.col("target_temp").alias("stored_target"),
                                     F.col("temp_tolerance").alias("stored_tolerance")),
                       "node_id", "left")
    same = ((F.col("_s.target_temp") == F.col("stored_target"))
            & (F.col("_s.temp_tolerance") == F.col("stored_tolerance")))
    return joined.select(
        "node_id", F.col("_s.target_temp").alias("sent_target"),
        F.col("_s.temp_tolerance").alias("sent_tolerance"),
        F.col("_s.received_at").alias("sent_at"), "stored_target", "stored_tolerance",
        F.coalesce(same, F.lit(False)).alias("in_sync"))


_MERGED_CTE = """
merged AS (
    SELECT coalesce(p.node_id, o.node_id) AS node_id,
           coalesce(p.name, o.name) AS name,
           coalesce(p.target_temp, o.target_temp) AS target_temp,
           coalesce(p.temp_tolerance, o.temp_tolerance) AS temp_tolerance
    FROM node_config o
    FULL OUTER JOIN (
        SELECT node_id,
               arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
               arg_max(target_temp, seq) FILTER (WHERE target_temp IS NOT NULL) AS target_temp,
               arg_max(temp_tolerance, seq) FILTER (WHERE temp_tolerance IS NOT NULL)
                 AS temp_tolerance
        FROM config_patches GROUP BY node_id
    ) p ON p.node_id = o.node_id
)"""

APPLY_CONFIG_PATCHES_SQL = f"""
WITH {_MERGED_CTE.strip()}
SELECT node_id, name, target_temp, temp_tolerance FROM merged
"""

INSERT_NODE_NAMES_SQL = """
WITH firsts AS (
    SELECT node_id, arg_min(name, seq) AS name
    FROM config_patches WHERE name IS NOT NULL GROUP BY node_id
)
SELECT f.node_id, f.name,
       CASE WHEN c.node_id IS NOT NULL THEN 'conflict' ELSE 'inserted' END AS status
FROM firsts f LEFT JOIN node_config c USING (node_id)
"""

VALIDATE_CONFIG_PATCHES_SQL = """
SELECT seq, node_id,
       list_filter([
           CASE WHEN target_temp IS NOT NULL AND (isnan(target_temp)
                     OR target_temp < CAST(0 AS FLOAT) OR target_temp > CAST(30 AS FLOAT))
                THEN 'target_out_of_range' END,
           CASE WHEN temp_tolerance IS NOT NULL AND (isnan(temp_tolerance)
                     OR temp_tolerance < CAST(0.1 AS FLOAT) OR temp_tolerance > CAST(2 AS FLOAT))
                THEN 'tolerance_out_of_range' END], lambda x: x IS NOT NULL) AS reasons
FROM config_patches
"""

EFFECTIVE_CONFIG_SQL = """
WITH nodes AS (SELECT node_id FROM telemetry_raw UNION SELECT node_id FROM node_config),
e AS (
    SELECT n.node_id,
           coalesce(c.target_temp, CAST(19.0 AS FLOAT)) AS target_temp,
           coalesce(c.temp_tolerance, CAST(0.5 AS FLOAT)) AS temp_tolerance
    FROM nodes n LEFT JOIN node_config c USING (node_id)
)
SELECT node_id, target_temp, temp_tolerance,
       CAST(target_temp - temp_tolerance AS FLOAT) AS lo,
       CAST(target_temp + temp_tolerance AS FLOAT) AS hi
FROM e
"""

CONFIG_HISTORY_SQL = """
SELECT p.seq, p.node_id,
       coalesce(last_value(p.name IGNORE NULLS) OVER w, c.name) AS name,
       coalesce(last_value(p.target_temp IGNORE NULLS) OVER w, c.target_temp) AS target_temp,
       coalesce(last_value(p.temp_tolerance IGNORE NULLS) OVER w, c.temp_tolerance)
         AS temp_tolerance,
       p.updated_at AS valid_from,
       lead(p.updated_at) OVER (PARTITION BY p.node_id ORDER BY p.seq) AS valid_to
FROM config_patches p LEFT JOIN node_config c USING (node_id)
WINDOW w AS (PARTITION BY p.node_id ORDER BY p.seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

NODE_CONFIG_LOOKUP_SQL = """
SELECT r.node_id, c.name, c.target_temp, c.temp_tolerance, c.node_id IS NOT NULL AS configured
FROM (SELECT DISTINCT node_id FROM history_requests) r
LEFT JOIN node_config c USING (node_id)
"""


def _route_sql() -> str:
    from thermofleet.plans.gateway import with_verdicts
    return with_verdicts("""
live AS (
    SELECT p.seq, v.session_id, any_value(v.addr) AS addr,
           min(v.received_at) FILTER (WHERE v.verdict = 'opened') AS connected_at
    FROM config_patches p
    JOIN v ON v.node_id = p.node_id AND v.verdict IN ('opened', 'accepted')
          AND v.received_at <= p.updated_at
    WHERE p.target_temp IS NOT NULL AND p.temp_tolerance IS NOT NULL
    GROUP BY p.seq, p.updated_at, v.session_id
    HAVING epoch_us(p.updated_at) - epoch_us(max(v.received_at)) <= 30000000
       AND min(v.received_at) FILTER (WHERE v.verdict = 'opened') IS NOT NULL
),
best AS (
    SELECT seq,
           arg_max(session_id, CAST(epoch_us(connected_at) AS HUGEINT) * 10000000000 + session_id)
             AS session_id,
           arg_max(addr, CAST(epoch_us(connected_at) AS HUGEINT) * 10000000000 + session_id)
             AS addr
    FROM live GROUP BY seq
)""", """
SELECT p.seq, p.node_id,
       CASE WHEN p.target_temp IS NULL OR p.temp_tolerance IS NULL THEN 'incomplete'
            WHEN b.session_id IS NOT NULL THEN 'sent' ELSE 'offline' END AS status,
       b.addr, b.session_id, p.target_temp, p.temp_tolerance
FROM config_patches p LEFT JOIN best b USING (seq)
""")


def _drift_sql() -> str:
    from thermofleet.plans.gateway import with_verdicts
    return with_verdicts(_MERGED_CTE.strip() + """,
sent AS (
    SELECT node_id,
           arg_max({'v': target_temp}, CAST(epoch_us(received_at) AS HUGEINT) * 10000000000
                   + seq).v AS sent_target,
           arg_max({'v': temp_tolerance}, CAST(epoch_us(received_at) AS HUGEINT) * 10000000000
                   + seq).v AS sent_tolerance,
           max(received_at) AS sent_at
    FROM v
    WHERE direction = 'out' AND kind = 'params' AND verdict = 'sent' AND node_id IS NOT NULL
    GROUP BY node_id
)""", """
SELECT s.node_id, s.sent_target, s.sent_tolerance, s.sent_at,
       m.target_temp AS stored_target, m.temp_tolerance AS stored_tolerance,
       coalesce(s.sent_target = m.target_temp AND s.sent_tolerance = m.temp_tolerance, false)
         AS in_sync
FROM sent s LEFT JOIN merged m USING (node_id)
""")


ROUTE_COMMANDS_SQL = _route_sql()
SETPOINT_DRIFT_SQL = _drift_sql()
