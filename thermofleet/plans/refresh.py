"""The server's whole cycle as one job: store telemetry, merge settings, renew rollups, publish.

Each run commits five outputs under its number: appended readings, refused log rows with their
reasons, a version of the configuration, the rollups' changed buckets, and the fleet page. Last of
all it writes its manifest. Readers see what the newest manifest names, so they never meet half a
run. A run that failed left no manifest; the next one takes its number again, keeps the outputs
that it finished and writes the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofleet.operators import configuration as C
from thermofleet.operators import ingest as I
from thermofleet.operators import sessions as S
from thermofleet.operators.fleet import newest_per_node
from thermofleet.operators.rollups import filter_readings
from thermofleet.operators.scans import cut
from thermofleet.plans.gateway import AS_OF, STATS_CTE, with_verdicts
from thermofleet.plans.ingest import INGEST_GATEWAY_LOG_SQL, LOG_COLUMNS
from thermofleet.session import work_dir
from thermofleet.sources import writers
from thermofleet.sources.tables import read_table
from thermofleet.streaming.rollups import RollupStore, batch_name

REFUSED = T.StructType([T.StructField("seq", T.LongType()), T.StructField("reason", T.StringType())])


class FleetTables:
    """The stored tables of a fleet under one folder, as the newest manifest shows them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def run(self) -> int | None:
        """Number of the newest finished run."""
        return writers.latest_version(self.spark, f"{self.root}/manifest")

    def _store(self) -> RollupStore:
        return RollupStore(self.spark, f"{self.root}/store", upto=self.run())

    def readings(self, days: DataFrame | None = None) -> DataFrame:
        """Stored readings, of all days or ``days`` (column ``partition_date``)."""
        return self._store().readings(days)

    def rollups(self) -> DataFrame:
        """Stored rollups of all five grains."""
        return self._store().rollups()

    def refused(self) -> DataFrame:
        """Log rows that were not stored, with the reason, of all finished runs."""
        rows = writers.read_appended(self.spark, f"{self.root}/refused", REFUSED, with_batch=True)
        return rows.filter(F.col("batch") <= batch_name(self.run())).drop("batch")

    def config(self) -> DataFrame:
        """Stored configuration."""
        return self.spark.read.parquet(writers.version_path(f"{self.root}/config", self.run()))

    def page(self) -> DataFrame:
        """The published fleet page."""
        return self.spark.read.parquet(writers.version_path(f"{self.root}/page", self.run()))

    def finish(self, run: int) -> None:
        """Show readers what run ``run`` wrote, in one step."""
        now = self.spark.createDataFrame([(run, dt.datetime.now(dt.timezone.utc))], "run long, finished_at timestamp")
        writers.write_version(now, f"{self.root}/manifest", run)

    def create(self, readings: DataFrame, config: DataFrame) -> None:
        """Take over existing readings and configuration as run 0, unless that was done."""
        if self.run() is None:
            RollupStore(self.spark, f"{self.root}/store").apply_batch(readings, 0)
            writers.write_version(config.select(*C.CONFIG_COLUMNS), f"{self.root}/config", 0)
            self.finish(0)


def fleet_page(readings: DataFrame, config: DataFrame, live: DataFrame, as_of: dt.datetime,
               lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Nodes heard of in ``[as_of - lookback, as_of]`` with their newest reading, settings and
    newest live session (``live``)."""
    first = as_of - lookback
    recent = filter_readings(readings, first, as_of).filter(
        F.col("partition_date").between(F.lit(first.date()), F.lit(as_of.date())) & F.col("node_id").isNotNull())
    sessions = live.select("node_id", "addr", "msgs_rx", "msgs_tx", "errors",
                           F.col("last_active").alias("heard_at"), F.lit(True).alias("live"))
    return (newest_per_node(recent).join(config, "node_id", "left").join(sessions, "node_id", "left")
            .select("node_id", F.col("name").alias("node_name"), "target_temp", "temp_tolerance", "received_at",
                    "inside_temp", "heater_on", F.coalesce("live", F.lit(False)).alias("active"), "addr", "msgs_rx",
                    "msgs_tx", "errors", F.coalesce("heard_at", "received_at").alias("last_active")))


def refresh(tables: FleetTables, messages: DataFrame, patches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One run over a message log and settings patches; returns the page it published.

    Rows and patches that an earlier run handled change nothing.
    """
    spark, root, before = tables.spark, tables.root, tables.run()
    run = before + 1
    store = RollupStore(spark, f"{root}/store")
    verdicts = S.session_verdicts(messages, keep=LOG_COLUMNS)
    # Which rows are new is written first: once readings are stored, nothing would be.
    checked = f"{root}/checked/batch={batch_name(run)}"
    if not writers.is_committed(spark, checked):
        heard = cut(I.telemetry_readings(I.accepted_telemetry(verdicts)))
        kept, refused = I.pick_new_readings(heard, tables.readings(heard.select("partition_date").distinct()))
        refused = refused.unionByName(I.gateway_quarantine(verdicts))
        writers.write_once(kept.unionByName(refused, allowMissingColumns=True), checked)
    rows = spark.read.parquet(checked)
    writers.write_once(rows.filter("reason is not null").select("seq", "reason"),
                       f"{root}/refused/batch={batch_name(run)}")
    store.apply_batch(rows.filter("reason is null").drop("reason"), run)
    writers.write_version(C.upsert_config(tables.config(), patches), f"{root}/config", run)
    config = spark.read.parquet(writers.version_path(f"{root}/config", run))
    live = S.newest_live_session(verdicts, as_of)
    writers.write_version(fleet_page(store.readings(), config, live, as_of), f"{root}/page", run)
    tables.finish(run)
    return tables.page()


def refresh_fleet_page(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Bring the stored tables up to date with the gateway log and settings, and publish the page."""
    tables = FleetTables(spark, root or work_dir(spark, "fleet"))
    tables.create(read_table(spark, location, "telemetry_raw"), read_table(spark, location, "node_config"))
    return refresh(tables, read_table(spark, location, "device_messages"),
                   read_table(spark, location, "config_patches"), AS_OF)


_AS_OF = "TIMESTAMPTZ '2025-05-04 18:00:00+00'"

REFRESH_FLEET_PAGE_SQL = with_verdicts(STATS_CTE.format(upto=f"AND received_at <= {_AS_OF}") + f""",
live AS (
    SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY connected_at DESC, session_id DESC) AS newest
    FROM s WHERE connected_at <= {_AS_OF} AND epoch_us({_AS_OF}) - epoch_us(last_active) <= 30000000
),
readings AS (
    SELECT node_id, received_at, inside_temp, heater_on FROM telemetry_raw
    UNION ALL SELECT node_id, received_at, inside_temp, heater_on FROM ({INGEST_GATEWAY_LOG_SQL}) added
),
latest AS (
    SELECT * FROM readings
    WHERE node_id IS NOT NULL AND received_at BETWEEN {_AS_OF} - INTERVAL 24 HOUR AND {_AS_OF}
    QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY received_at DESC) = 1
),
set_values AS (
    SELECT node_id, arg_max(name, seq) FILTER (WHERE name IS NOT NULL) AS name,
           arg_max(target_temp, seq) FILTER (WHERE target_temp IS NOT NULL) AS target_temp,
           arg_max(temp_tolerance, seq) FILTER (WHERE temp_tolerance IS NOT NULL) AS temp_tolerance
    FROM config_patches GROUP BY 1
)""", """
SELECT l.node_id, coalesce(p.name, c.name) AS node_name,
       coalesce(p.target_temp, c.target_temp) AS target_temp,
       coalesce(p.temp_tolerance, c.temp_tolerance) AS temp_tolerance,
       l.received_at, l.inside_temp, l.heater_on, live.session_id IS NOT NULL AS active,
       live.addr, live.msgs_rx, live.msgs_tx, live.errors,
       coalesce(live.last_active, l.received_at) AS last_active
FROM latest l LEFT JOIN node_config c USING (node_id) LEFT JOIN set_values p USING (node_id)
LEFT JOIN live ON live.node_id = l.node_id AND live.newest = 1
""")
