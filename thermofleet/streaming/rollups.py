"""Streaming rollups: tumbling-window hours, and stored rollups kept current by batch.

``tumbling_rollup`` is the append-mode twin of the batch rollups up to weeks. Its state holds
one row per node and hour with the readings of that hour, each once; when the watermark has
passed an hour, its minutes are put together from them. Coarser buckets are windows over the
hours' event time, so each bucket is emitted once, when final.

``RollupStore`` keeps one stored table per grain current as readings stream in, late rows
included. Each micro-batch stores its new readings, then rebuilds only the buckets those
readings fall into: minutes from the stored readings, hours from the stored minutes, days
from the stored hours, weeks and months from the stored days. The rebuilt buckets are added as a new
version and a reader takes each bucket from its newest one, so a late row updates its
bucket and never adds a second one, and a repeat changes nothing. Nothing is overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofleet import schemas
from thermofleet.functions.timegrid import BUCKET_COLUMN, bucket_ceil, bucket_floor
from thermofleet.operators import ingest as I
from thermofleet.operators import rollups as R
from thermofleet.sources import writers
from thermofleet.streaming.core import END_FLAG


def hourly_rollup(readings: DataFrame, watermark: str = "4 days") -> DataFrame:
    """Append-mode hourly rollup of a reading stream with an event-time watermark."""
    return tumbling_rollup(readings, "Hour", watermark)


# Tumbling windows of each grain; Spark's windows start at the epoch, a Thursday, so weeks
# are shifted by four days to start on Monday. Months are not fixed-width windows and are
# kept current by ``RollupStore`` instead.
WINDOW_OF = {"Minute": ("1 minute", None), "Hour": ("1 hour", None), "Day": ("1 day", None),
             "Week": ("7 days", "4 days")}


def tumbling_rollup(readings: DataFrame, grain: str, watermark: str = "4 days") -> DataFrame:
    """Append-mode rollup of a reading stream at Minute, Hour, Day or Week grain.

    Columns as the batch rollup of the grain, with the bucket column named as it names it;
    coarse means are weighted by count exactly as the batch rollups' are.
    """
    from thermofleet.functions.timegrid import canonical_grain
    g = canonical_grain(grain)
    if g not in WINDOW_OF:
        raise ValueError("months have no fixed width; use RollupStore for them")
    minutes = _final_minutes(readings.withWatermark("received_at", watermark))
    if g == "Minute":
        return minutes.select("node_id", "ts", "last_raw",
                              F.col("n").alias("num_records"),
                              F.col("mn").alias("inside_temp_min"),
                              F.col("mx").alias("inside_temp_max"),
                              F.col("av").alias("inside_temp_avg"),
                              F.col("hr").alias("heater_ratio"))
    width, offset = WINDOW_OF[g]
    n = F.col("n")
    win = (F.window(F.window_time("w"), width, startTime=offset) if offset
           else F.window(F.window_time("w"), width))
    coarse = (minutes.groupBy(win.alias("b"), "node_id")
              .agg(F.sum(n).alias("num_records"), F.min("mn").alias("inside_temp_min"),
                   F.max("mx").alias("inside_temp_max"),
                   F.try_divide(F.sum(F.col("av") * n), F.sum(n)).alias("inside_temp_avg"),
                   F.try_divide(F.sum(F.col("hr").cast("double") * n), F.sum(n))
                   .alias("heater_ratio")))
    return coarse.select("node_id", F.col("b.start").alias(BUCKET_COLUMN[g]), "num_records",
                         "inside_temp_min", "inside_temp_max", "inside_temp_avg",
                         "heater_ratio")


def _final_minutes(readings: DataFrame) -> DataFrame:
    """Minutes of every hour that the watermark has passed; ``w`` is the hour's window.

    A row of state per hour instead of one per reading keeps the state small. The end marker
    counts as no reading; it is left out after the aggregation, for a filter before it would also
    keep it from moving the watermark.
    """
    reading = F.struct("received_at", "inside_temp", "heater_on", bucket_floor("received_at", "Minute").alias("ts"))
    if END_FLAG in readings.columns:
        reading = F.when(~F.col(END_FLAG), reading)
    hours = (readings.groupBy(F.window("received_at", "1 hour").alias("w"), "node_id")
             .agg(F.sort_array(F.collect_set(reading)).alias("found")).filter(F.size("found") > 0))
    # Readings are sorted by time, so a repeated one follows its first and a minute's lie together.
    once = hours.select("w", "node_id", F.filter("found", lambda r, i: ~r["received_at"].eqNullSafe(
        F.get("found", i - 1)["received_at"])).alias("found"))
    begins = once.withColumn("first", F.filter(
        F.sequence(F.lit(1), F.size("found")),
        lambda i: ~F.get("found", i - 1)["ts"].eqNullSafe(F.get("found", i - 2)["ts"])))
    parts = begins.select("w", "node_id", F.explode(F.transform("first", lambda i, k: F.slice(
        "found", i, F.coalesce(F.get("first", k + 1), F.size("found") + 1) - i))).alias("r"))

    def mean(values):
        known = F.filter(values, lambda v: v.isNotNull())
        return F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, v: total + v), F.size(known))

    return parts.select(
        "w", "node_id", F.col("r")[0]["ts"].alias("ts"), F.array_max("r.received_at").alias("last_raw"),
        F.size("r").cast("long").alias("n"), F.array_min("r.inside_temp").alias("mn"),
        F.array_max("r.inside_temp").alias("mx"), mean(F.col("r.inside_temp").cast("array<double>")).alias("av"),
        mean(F.transform("r.heater_on", lambda on: on.cast("double"))).cast("float").alias("hr"))


VALUES = ["num_records", "inside_temp_min", "inside_temp_max", "inside_temp_avg", "heater_ratio"]

STORED = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("bucket", T.TimestampType()),
    T.StructField("num_records", T.LongType()),
    T.StructField("inside_temp_min", T.FloatType()),
    T.StructField("inside_temp_max", T.FloatType()),
    T.StructField("inside_temp_avg", T.DoubleType()),
    T.StructField("heater_ratio", T.DoubleType()),
    T.StructField("sum_temp_n", T.DoubleType()),
    T.StructField("sum_heater_n", T.DoubleType()),
    T.StructField("partition_date", T.DateType()),
])

# The stored table that each coarser grain is built from, in the order of building.
BUILT_FROM = {"Hour": "Minute", "Day": "Hour", "Week": "Day", "Month": "Day"}

# The period that one partition of each grain's table covers.
PARTITION_OF = {"Minute": "Day", "Hour": "Day", "Day": "Month", "Week": "Month", "Month": "Month"}


def batch_name(batch_id: int) -> str:
    """Name of a batch in stored tables; names sort like the numbers."""
    return f"{batch_id:08d}"


class RollupStore:
    """Stored readings and one versioned rollup table per grain under one folder.

    With ``upto``, a reader sees the store as it was after that batch.
    """

    def __init__(self, spark: SparkSession, root: str, upto: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.upto = upto

    def _table(self, path: str, schema: T.StructType) -> DataFrame:
        rows = writers.read_appended(self.spark, path, schema, with_batch=True)
        return rows if self.upto is None else rows.filter(F.col("batch") <= batch_name(self.upto))

    def table_root(self, grain: str) -> str:
        """Folder of the stored table of ``grain``."""
        return f"{self.root}/rollups/{grain.lower()}"

    def readings(self, days: DataFrame | None = None) -> DataFrame:
        """Stored readings, of all days or ``days`` (column ``partition_date``); other partitions
        are not read."""
        rows = self._table(f"{self.root}/readings", schemas.READINGS).drop("batch")
        return rows if days is None else _of_partitions(rows, days)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's new readings and rebuild the buckets they fall into.

        A bucket is rebuilt if any of its parts is of this batch as stored, so a retried batch
        rebuilds the same ones. Stored rows keep their count-weighted sums, so coarser means are exact.
        """
        rows = batch.filter(~F.col(END_FLAG)) if END_FLAG in batch.columns else batch
        tag = batch_name(batch_id)
        candidates = rows.select(F.lit(0).cast("long").alias("seq"), *I.READING_COLUMNS)
        days = rows.select(F.to_date("received_at").alias("partition_date")).distinct()
        kept, _ = I.pick_new_readings(candidates, self.readings(days))
        kept = kept.withColumn("partition_date", F.to_date("received_at"))
        self._append(kept.select(*schemas.READINGS.fieldNames()), f"{self.root}/readings", tag)

        stored = self._table(f"{self.root}/readings", schemas.READINGS)
        days = stored.filter(F.col("batch") == tag).select("partition_date").distinct()
        self._write(_minutes(_of_partitions(stored, days)), "Minute", tag)
        for grain, finer in BUILT_FROM.items():
            touched = days.select(bucket_floor(F.col("partition_date").cast("timestamp"), grain).alias("bucket"))
            parts = self._newest(finer, _partitions(touched, grain, finer), within=grain)
            self._write(_composed(parts), grain, tag)

    def _append(self, rows: DataFrame, folder: str, tag: str) -> None:
        """Append rows gathered by partition, so that each has few files however many tasks made it."""
        writers.append_partitioned(rows.hint("rebalance", "partition_date"), folder, tag)

    def _write(self, rows: DataFrame, grain: str, tag: str) -> None:
        """Store those of the buckets that batch ``tag`` has changed."""
        period = F.to_date(bucket_floor("bucket", PARTITION_OF[grain]))
        changed = rows.filter(F.col("batch") == tag).withColumn("partition_date", period)
        self._append(changed.select(*STORED.fieldNames()), self.table_root(grain), tag)

    def _newest(self, grain: str, partitions: DataFrame | None = None, within: str | None = None) -> DataFrame:
        """Newest version of each bucket of ``grain``, of all or the given partitions, with its
        ``batch``; and with the bucket of the coarser grain ``within`` as ``whole``."""
        versions = self._table(self.table_root(grain), STORED)
        keys = ["node_id", "bucket"]
        if partitions is not None:
            versions = _of_partitions(versions, partitions)
        if within is not None:
            # Dealt by the coarser bucket, versions need no second shuffle to be put together.
            versions = versions.withColumn("whole", bucket_floor("bucket", within)).repartition("node_id", "whole")
            keys.append("whole")
        newest = Window.partitionBy(*keys).orderBy(F.desc("batch"))
        return versions.withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1).drop("_r")

    def rollups(self) -> DataFrame:
        """Every grain's buckets, each from its newest version."""
        tables = [self._newest(g).select(F.lit(g.lower()).alias("grain"), "node_id", "bucket",
                                         *VALUES) for g in PARTITION_OF]
        return reduce(DataFrame.unionByName, tables)


def _of_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Stored ``rows`` of these partitions. The few dates go to every task, whatever size Spark
    expects them to have: otherwise it would shuffle the whole table by date to join them."""
    return rows.join(F.broadcast(partitions), "partition_date", "left_semi")


def _partitions(buckets: DataFrame, grain: str, finer: str) -> DataFrame:
    """Partitions of the ``finer`` table that hold parts of these buckets of ``grain``; a
    week may reach into a second month."""
    last = bucket_ceil("bucket", grain) - F.expr("INTERVAL 1 SECOND")
    ends = [F.to_date(bucket_floor(t, PARTITION_OF[finer])) for t in (F.col("bucket"), last)]
    return buckets.select(F.explode(F.array(*ends)).alias("partition_date")).distinct()


def _minutes(readings: DataFrame) -> DataFrame:
    """Minute buckets of unique readings, with their count-weighted sums and newest batch."""
    n, ratio = F.col("num_records"), F.col("heater_ratio").cast("double")
    return (R.rollup_minute(readings, collapse_repeats=False, batch=F.max("batch"))
            .select("node_id", F.col("ts").alias("bucket"), "num_records", "inside_temp_min",
                    "inside_temp_max", "inside_temp_avg", ratio.alias("heater_ratio"),
                    (F.col("inside_temp_avg") * n).alias("sum_temp_n"),
                    (ratio * n).alias("sum_heater_n"), "batch"))


def _composed(parts: DataFrame) -> DataFrame:
    """Buckets ``whole`` put together from the stored rows of a finer grain, with their newest batch."""
    return (parts.groupBy("node_id", "whole")
            .agg(F.sum("num_records").alias("num_records"),
                 F.min("inside_temp_min").alias("inside_temp_min"),
                 F.max("inside_temp_max").alias("inside_temp_max"),
                 F.sum("sum_temp_n").alias("sum_temp_n"),
                 F.sum("sum_heater_n").alias("sum_heater_n"), F.max("batch").alias("batch"))
            .withColumnRenamed("whole", "bucket")
            .withColumn("inside_temp_avg", F.try_divide("sum_temp_n", "num_records"))
            .withColumn("heater_ratio", F.try_divide("sum_heater_n", "num_records")))
