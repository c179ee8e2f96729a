"""thermofleet: device-telemetry analytics for a fleet of heating controllers, on Spark.

Readings, configuration, gateway message logs and controller events are plain Spark
DataFrames. Every operator is a function from DataFrames to a DataFrame, built from
the DataFrame API so Catalyst can push filters into the Parquet scan, prune columns
and plan the shuffles. Only the gateway session rules, a true per-address recurrence,
run in Python, batch by batch over sorted partitions.

Subpackages:

* ``functions``  -- column expressions: time buckets, MAC ids, byte decoding, labels.
* ``sources``    -- typed table reads, the message-log reader, catalog registration,
                    idempotent writers.
* ``operators``  -- rollups, series, fleet state, configuration, control replay,
                    sessions, frames and ingest.
* ``plans``      -- named jobs ``(spark, location) -> DataFrame`` over a folder of tables.
* ``streaming``  -- Structured Streaming twins of the batch jobs.
"""

from thermofleet.session import build_session, use_utc, work_dir

__all__ = ["build_session", "use_utc", "work_dir"]
