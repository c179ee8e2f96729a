"""Catalog registration: the stored tables and the five rollup views, by name.

Stored files become external tables in a database of their own, created only when
absent; readings, configuration, journal and rollup views are then session views over
them. Registering twice changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermofleet import schemas
from thermofleet.functions.timegrid import GRAINS, VIEW_NAME
from thermofleet.operators import rollups as R
from thermofleet.sources.tables import table_path
from thermofleet.sources.writers import is_committed


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def database_for(location: str) -> str:
    """Name of the database holding the external tables of one folder of tables."""
    return "thermofleet_" + hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:10]


def _external(spark: SparkSession, db: str, name: str, path: str, schema) -> DataFrame:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({_ddl(schema)}) "
              f"USING parquet LOCATION '{path}'")
    return spark.table(f"{db}.{name}")


def register_tables(spark: SparkSession, location: str, journal_path: str | None = None
                    ) -> DataFrame:
    """Register readings, configuration, journal and rollup views; one row per name.

    ``telemetry_raw`` is the readings table with exact repeats collapsed. The journal is
    the one written at ``journal_path``, or empty when none was written.
    Returns ``name, kind ('table' or 'view'), row_count``.
    """
    db = database_for(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    raw = _external(spark, db, "telemetry_raw_stored", table_path(location, "telemetry_raw"),
                    schemas.READINGS)
    config = _external(spark, db, "node_config", table_path(location, "node_config"),
                       schemas.NODE_CONFIG)
    if journal_path and is_committed(spark, journal_path):
        journal = _external(spark, db, "node_activity_journal", journal_path, schemas.JOURNAL)
    else:
        journal = spark.createDataFrame([], schemas.JOURNAL)
    R.distinct_readings(raw).createOrReplaceTempView("telemetry_raw")
    config.createOrReplaceTempView("node_config")
    journal.createOrReplaceTempView("node_activity_journal")
    readings = spark.table("telemetry_raw")
    minutes = R.rollup_minute(readings, collapse_repeats=False)
    minutes.createOrReplaceTempView(VIEW_NAME["Minute"])
    for g in GRAINS[1:]:
        R.rollup_from_minutes(spark.table(VIEW_NAME["Minute"]), g) \
            .createOrReplaceTempView(VIEW_NAME[g])
    names = [("telemetry_raw", "table"), ("node_config", "table"),
             ("node_activity_journal", "table")] + [(VIEW_NAME[g], "view") for g in GRAINS]
    out = None
    for name, kind in names:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out
