"""Rollups of readings from minutes to months, and range queries over them.

The minute rollup is the base: per node and UTC minute, the latest receive time, the
row count and the temperature and heater statistics. Coarser grains are built from
minutes, weighting each minute's mean by its row count, nulls included: a minute whose
mean is null adds its count to the denominator only. That two-level rule is the stored
views' semantics and is kept exactly.

Plan shape. Readings may hold exact repeats, so the minute rollup first collapses rows
on ``(node_id, received_at)``. Both the collapse and the minute aggregate are keyed by
``(node_id, minute)``: one hash exchange on those columns serves both, and the raw rows
cross the network once. Hashing on the minute, not on the node alone, spreads a hot
node over many tasks. Coarser grains then shuffle only minute rows, with map-side
partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.functions.timegrid import (
    BUCKET_COLUMN, GRAINS, bucket_ceil, bucket_floor, canonical_grain)

MINUTE_COLUMNS = ["node_id", "ts", "last_raw", "num_records", "inside_temp_min",
                  "inside_temp_max", "inside_temp_avg", "heater_ratio"]


def distinct_readings(raw: DataFrame) -> DataFrame:
    """One row per reading: exact repeats of ``(node_id, received_at)`` collapse to one."""
    return raw.dropDuplicates(["node_id", "received_at"])


def rollup_minute(raw: DataFrame, collapse_repeats: bool = True, **more: F.Column) -> DataFrame:
    """Per node and UTC minute: last_raw, num_records, min/max/mean temperature, heater share.

    ``raw`` holds stored rows, repeats allowed; pass ``collapse_repeats=False`` only for
    input already unique on ``(node_id, received_at)``. ``more`` are further aggregates by name.
    """
    rows = raw.withColumn("ts", bucket_floor("received_at", "Minute"))
    if collapse_repeats:
        rows = (rows.repartition("node_id", "ts")
                .dropDuplicates(["node_id", "ts", "received_at"]))
    return (
        rows.groupBy("node_id", "ts")
        .agg(F.max("received_at").alias("last_raw"),
             F.count(F.lit(1)).alias("num_records"),
             F.min("inside_temp").alias("inside_temp_min"),
             F.max("inside_temp").alias("inside_temp_max"),
             F.avg(F.col("inside_temp").cast("double")).alias("inside_temp_avg"),
             F.avg(F.col("heater_on").cast("int")).cast("float").alias("heater_ratio"),
             *[column.alias(name) for name, column in more.items()])
        .select(*MINUTE_COLUMNS, *more)
    )


def rollup_from_minutes(minutes: DataFrame, grain: str) -> DataFrame:
    """Coarse rollup (Hour, Day, Week or Month) from minute rows, count-weighted means."""
    g = canonical_grain(grain)
    if g == "Minute":
        raise ValueError("the minute rollup is built from readings, not from minutes")
    bucket = BUCKET_COLUMN[g]
    n = F.col("num_records")
    return (
        minutes.withColumn(bucket, bucket_floor("ts", g))
        .groupBy("node_id", bucket)
        .agg(F.sum(n).alias("num_records"),
             F.min("inside_temp_min").alias("inside_temp_min"),
             F.max("inside_temp_max").alias("inside_temp_max"),
             F.try_divide(F.sum(F.col("inside_temp_avg") * n), F.sum(n))
             .alias("inside_temp_avg"),
             F.try_divide(F.sum(F.col("heater_ratio").cast("double") * n), F.sum(n))
             .alias("heater_ratio"))
    )


def rollup(raw: DataFrame, grain: str) -> DataFrame:
    """The rollup of ``grain`` over stored rows (repeats collapse), bucket column as stored."""
    g = canonical_grain(grain)
    minutes = rollup_minute(raw)
    return minutes if g == "Minute" else rollup_from_minutes(minutes, g)


def _as_point(df: DataFrame, grain: str) -> DataFrame:
    """Rename a rollup to point columns (ts, num_records, min/max/avg temp, heater_ratio)."""
    g = canonical_grain(grain)
    return df.select(
        F.lit(g).alias("grain"), "node_id", F.col(BUCKET_COLUMN[g]).alias("ts"),
        "num_records",
        F.col("inside_temp_min").cast("float").alias("min_temp"),
        F.col("inside_temp_max").cast("float").alias("max_temp"),
        F.col("inside_temp_avg").cast("float").alias("avg_temp"),
        F.col("heater_ratio").cast("float").alias("heater_ratio"))


def points(raw: DataFrame, grain: str, minutes: DataFrame | None = None) -> DataFrame:
    """History points of one grain over all readings: rollup values rounded to float."""
    g = canonical_grain(grain)
    minutes = rollup_minute(raw) if minutes is None else minutes
    base = minutes if g == "Minute" else rollup_from_minutes(minutes, g)
    return _as_point(base, g)


def filter_readings(raw: DataFrame, start: dt.datetime | None = None,
                    end: dt.datetime | None = None, node_ids=None) -> DataFrame:
    """Readings of the given nodes with ``start <= received_at <= end`` (both inclusive)."""
    out = raw
    if start is not None:
        out = out.filter(F.col("received_at") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("received_at") <= F.lit(end))
    if node_ids is not None:
        out = out.filter(F.col("node_id").isin(list(node_ids)))
    return out


def all_grain_points(minutes: DataFrame, grains=GRAINS) -> DataFrame:
    """Points of several grains from one minute rollup in a single aggregation.

    Each minute row is tagged with its bucket at every grain; one ``groupBy(grain,
    node_id, ts)`` then builds all grains together, so the minute rows are shuffled once
    whatever the number of grains. A Minute bucket holds exactly one minute row and keeps
    its values unchanged.
    """
    grains = [canonical_grain(g) for g in grains]
    tagged = minutes.select(
        "node_id", "num_records", "inside_temp_min", "inside_temp_max",
        "inside_temp_avg", F.col("heater_ratio").cast("double").alias("heater_ratio"),
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("grain"),
                     (F.col("ts") if g == "Minute" else bucket_floor("ts", g)).alias("ts"))
            for g in grains])).alias("b"))
    n = F.col("num_records")
    minute = F.col("grain") == F.lit("Minute")

    def weighted(c: str):
        return (F.when(minute, F.max(c))
                .otherwise(F.try_divide(F.sum(F.col(c) * n), F.sum(n))))

    return (
        tagged.select("b.grain", "node_id", "b.ts", "num_records", "inside_temp_min",
                      "inside_temp_max", "inside_temp_avg", "heater_ratio")
        .groupBy("grain", "node_id", "ts")
        .agg(F.sum(n).alias("num_records"),
             F.min("inside_temp_min").cast("float").alias("min_temp"),
             F.max("inside_temp_max").cast("float").alias("max_temp"),
             weighted("inside_temp_avg").cast("float").alias("avg_temp"),
             weighted("heater_ratio").cast("float").alias("heater_ratio"))
    )


def range_query(raw: DataFrame, grains, start: dt.datetime, end: dt.datetime,
                node_ids=None, ordered: bool = False) -> DataFrame:
    """Points of each grain whose bucket *start* lies in ``[start, end]``.

    A bucket starting at ``end`` is returned whole and one starting before ``start`` is
    dropped whole. The raw scan is cut to ``[floor(start), ceil(end))`` of the widest
    grain, a filter Parquet can apply, before any shuffle; the bucket filter stays.
    All grains come from one minute rollup and one coarse aggregation: two shuffles.
    """
    grains = [canonical_grain(g) for g in ([grains] if isinstance(grains, str) else grains)]
    widest = max(grains, key=GRAINS.index)
    lo = F.lit(start)
    hi = F.lit(end)
    scan = raw.filter((F.col("received_at") >= bucket_floor(lo, widest))
                      & (F.col("received_at") < bucket_ceil(hi, widest)))
    if node_ids is not None:
        scan = scan.filter(F.col("node_id").isin(list(node_ids)))
    out = all_grain_points(rollup_minute(scan), grains).filter(F.col("ts").between(lo, hi))
    if ordered:
        out = out.orderBy("grain", "node_id", "ts")
    return out


def grain_count_reconciliation(raw: DataFrame) -> DataFrame:
    """Per node and calendar month: reading count against the sums of each rollup."""
    readings = distinct_readings(raw)
    month = bucket_floor("received_at", "Month")
    raw_counts = (readings.groupBy("node_id", month.alias("month_start"))
                  .agg(F.count(F.lit(1)).alias("raw_count")))
    minutes = rollup_minute(raw)
    minute_sum = (minutes.groupBy("node_id", bucket_floor("ts", "Month").alias("month_start"))
                  .agg(F.sum("num_records").alias("minute_sum")))
    sums = [raw_counts, minute_sum]
    for g, name in (("Hour", "hour_sum"), ("Day", "day_sum"), ("Month", "month_count")):
        r = rollup_from_minutes(minutes, g)
        sums.append(r.groupBy("node_id", bucket_floor(BUCKET_COLUMN[g], "Month")
                              .alias("month_start"))
                    .agg(F.sum("num_records").alias(name)))
    out = sums[0]
    for s in sums[1:]:
        out = out.join(s, ["node_id", "month_start"], "left")
    cols = ["raw_count", "minute_sum", "hour_sum", "day_sum", "month_count"]
    consistent = F.lit(True)
    for c in cols[1:]:
        consistent = consistent & F.coalesce(F.col(c) == F.col("raw_count"), F.lit(False))
    return out.select("node_id", "month_start", *[F.col(c).cast("long") for c in cols],
                      consistent.alias("consistent"))
