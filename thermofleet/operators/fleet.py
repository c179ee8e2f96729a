"""Latest state per node, readings with names, and fleet views joined to sessions.

"Newest reading per node" is an aggregate, ``max`` of a struct led by ``received_at``,
not a window: partial aggregation keeps one row per node per task before the shuffle,
so a node holding a large share of the readings costs no more than any other. Exact
repeats share ``received_at`` and are identical, so they need no collapse here.

Joins to the configuration are plain equi-joins; the planner (with adaptive execution)
broadcasts the configuration when its measured size allows and otherwise sort-merges,
splitting skewed partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.ids import format_node_id
from thermofleet.functions.timegrid import seconds_between
from thermofleet.operators.rollups import distinct_readings, filter_readings

LATEST_COLUMNS = ["node_id", "node_name", "received_at", "inside_temp", "heater_on"]


def newest_per_node(readings: DataFrame) -> DataFrame:
    """The newest reading of each node: node_id, received_at, inside_temp, heater_on."""
    return (
        readings.groupBy("node_id")
        .agg(F.max(F.struct("received_at", "inside_temp", "heater_on")).alias("r"))
        .select("node_id", "r.received_at", "r.inside_temp", "r.heater_on")
    )


def with_config(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Left equi-join of readings to the node's stored name; unconfigured nodes stay."""
    names = config.select("node_id", F.col("name").alias("node_name"))
    return readings.join(names, "node_id", "left")


def readings_with_names(raw: DataFrame, config: DataFrame) -> DataFrame:
    """Every reading (repeats collapsed) with its node's stored name, null if none."""
    return with_config(distinct_readings(raw), config).select(
        "node_id", "received_at", "inside_temp", "heater_on", "node_name")


def latest_in_range(raw: DataFrame, config: DataFrame, start: dt.datetime,
                    end: dt.datetime, node_ids=None, ordered: bool = True) -> DataFrame:
    """Newest reading per node inside ``[start, end]`` with its name; others absent."""
    latest = newest_per_node(filter_readings(raw, start, end, node_ids))
    out = with_config(latest, config).select(*LATEST_COLUMNS)
    return out.orderBy("node_id") if ordered else out


def latest_reading(raw: DataFrame, config: DataFrame, node_ids=None) -> DataFrame:
    """Newest reading of all time per node, with its name."""
    latest = newest_per_node(filter_readings(raw, node_ids=node_ids))
    return with_config(latest, config).select(*LATEST_COLUMNS)


def node_details(raw: DataFrame, config: DataFrame, node_ids=None,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """Newest reading per node with its stored name, target and tolerance.

    A node with configuration but no reading gives no row.
    """
    latest = newest_per_node(filter_readings(raw, end=as_of, node_ids=node_ids))
    return latest.join(config, "node_id", "left").select(
        "node_id", "name", "target_temp", "temp_tolerance",
        "received_at", "inside_temp", "heater_on")


def lookup_config(config: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Stored configuration of each requested node, all-null when unconfigured."""
    wanted = node_ids.select("node_id").distinct()
    stored = config.withColumn("configured", F.lit(True))
    return wanted.join(stored, "node_id", "left").select(
        "node_id", "name", "target_temp", "temp_tolerance",
        F.coalesce("configured", F.lit(False)).alias("configured"))


def silent_nodes(raw: DataFrame, config: DataFrame, as_of: dt.datetime,
                 lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Configured nodes with no reading in ``[as_of - lookback, as_of]``, with last_seen."""
    upto = filter_readings(raw, end=as_of)
    last = upto.groupBy("node_id").agg(F.max("received_at").alias("last_seen"))
    since = F.lit(as_of - lookback)
    out = (config.select("node_id", "name")
           .join(last, "node_id", "left")
           .filter(F.col("last_seen").isNull() | (F.col("last_seen") < since)))
    return out.select("node_id", "name", "last_seen",
                      seconds_between(F.lit(as_of), "last_seen").alias("silent_s"))


def node_label(node_id: str = "node_id", name: str = "node_name"):
    """The node's stored name when not null, else its MAC form."""
    return F.coalesce(F.col(name), format_node_id(node_id))


def fleet_overview(raw: DataFrame, config: DataFrame, live: DataFrame, as_of: dt.datetime,
                   lookback: dt.timedelta = dt.timedelta(days=1),
                   compat: bool = False) -> DataFrame:
    """Nodes that reported in ``[as_of - lookback, as_of]`` with latest reading, name and
    their newest live session's counters (``live``: one row per node).

    With ``compat`` the names are left null, as the original fleet list showed them.
    """
    latest = latest_in_range(raw, config, as_of - lookback, as_of, ordered=False)
    conn = live.select("node_id", "addr", "msgs_rx", "msgs_tx", "errors",
                       F.col("last_active").alias("_s_last"), F.lit(True).alias("_live"))
    out = latest.join(conn, "node_id", "left")
    active = F.coalesce(F.col("_live"), F.lit(False))
    name = F.lit(None).cast("string") if compat else F.col("node_name")
    return out.select(
        "node_id", name.alias("node_name"), "inside_temp", "heater_on", active.alias("active"),
        "addr", "msgs_rx", "msgs_tx", "errors",
        F.coalesce(F.col("_s_last"), F.col("received_at")).alias("last_active")
    ).orderBy("node_id")


def node_status(node_ids: DataFrame, raw: DataFrame, config: DataFrame, live: DataFrame,
                as_of: dt.datetime) -> DataFrame:
    """One row per requested node, known or not: optional details and connection."""
    wanted = node_ids.select("node_id").distinct()
    details = node_details(raw, config, as_of=as_of)
    conn = live.select("node_id", F.struct(
        "addr", "msgs_rx", "msgs_tx", "errors", "duration_s").alias("connection"))
    return (wanted.join(details, "node_id", "left").join(conn, "node_id", "left")
            .select("node_id", "name", "target_temp", "temp_tolerance", "received_at",
                    "inside_temp", "heater_on", "connection"))


def rfc3339(ts) -> F.Column:
    """UTC time as RFC 3339 with '+00:00' and 0, 3 or 6 fraction digits, the fewest exact."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = (F.when(micros == 0, F.lit(""))
            .when(micros % 1000 == 0,
                  F.concat(F.lit("."), F.lpad((micros / 1000).cast("long").cast("string"), 3, "0")))
            .otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))))
    return F.when(c.isNotNull(), F.concat(base, frac, F.lit("+00:00")))


def status_labels(overview: DataFrame) -> DataFrame:
    """Display columns of fleet rows: label, heater text, address text, last-active text."""
    heater = (F.when(F.col("heater_on").isNull(), F.lit("N/A"))
              .when(F.col("heater_on"), F.lit("ON")).otherwise(F.lit("OFF")))
    addr = F.when(F.col("active") & F.col("addr").isNotNull(), F.col("addr")).otherwise(F.lit("N/A"))
    return overview.select("node_id", node_label().alias("label"), heater.alias("heater_label"),
                           addr.alias("addr_label"),
                           rfc3339("last_active").alias("last_active_label"))


def registry_node_ids(registry: DataFrame, config: DataFrame) -> DataFrame:
    """Installer-typed MACs parsed into node ids and canonical text, with a config flag."""
    from thermofleet.functions.ids import mac_to_node_id, normalize_mac
    parsed = registry.select("entry_id", "mac", mac_to_node_id("mac").alias("node_id"),
                             normalize_mac("mac").alias("mac_norm"))
    known = config.select("node_id", F.lit(True).alias("_known"))
    return parsed.join(known, "node_id", "left").select(
        "entry_id", "mac", "node_id", "mac_norm",
        F.coalesce(F.col("_known"), F.lit(False)).alias("configured"))
