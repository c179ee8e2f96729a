"""Per-node configuration: patch merges, insert-only naming, checks, defaults, commands.

A patch sets the fields it carries and leaves null fields unchanged, so it can never
clear a field; an empty string is a value. Patches apply in ``seq`` order. The merge is
an aggregate, not a loop: per node and field, the value of the highest-seq patch that
sets the field (``max`` of ``struct(seq, value)`` over non-null values), coalesced with
the stored value. Merging batch by batch therefore gives the same result as one merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.operators.sessions import live_at

FIELDS = ["name", "target_temp", "temp_tolerance"]
CONFIG_COLUMNS = ["node_id", *FIELDS]

# Device defaults of the heater controller: target 19.0 °C, tolerance 0.5 °C.
DEFAULT_TARGET = 19.0
DEFAULT_TOLERANCE = 0.5

# Settings form limits: target 0 to 30 °C, tolerance 0.1 to 2 °C, inclusive.
TARGET_RANGE = (0.0, 30.0)
TOLERANCE_RANGE = (0.1, 2.0)


def _f32(x: float):
    return F.lit(x).cast("float")


def latest_patch_values(patches: DataFrame) -> DataFrame:
    """Per node: the last non-null value of each field by seq (null when never set)."""
    aggs = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("v"))))
            .alias(f"_{c}") for c in FIELDS]
    grouped = patches.groupBy("node_id").agg(*aggs)
    return grouped.select("node_id", *[F.col(f"_{c}.v").alias(c) for c in FIELDS])


def upsert_config(config: DataFrame, patches: DataFrame) -> DataFrame:
    """The configuration after all patches: new nodes inserted, set fields overwritten."""
    latest = latest_patch_values(patches).alias("p")
    old = config.select(*CONFIG_COLUMNS).alias("o")
    joined = old.join(latest, F.col("o.node_id") == F.col("p.node_id"), "full_outer")
    return joined.select(
        F.coalesce(F.col("p.node_id"), F.col("o.node_id")).alias("node_id"),
        *[F.coalesce(F.col(f"p.{c}"), F.col(f"o.{c}")).alias(c) for c in FIELDS])


def insert_node_names(config: DataFrame, patches: DataFrame):
    """Insert-only naming from each node's first named patch.

    Returns ``(candidates, new_config)``: candidates carry status 'inserted' or
    'conflict'; the new configuration gains one row per inserted name with null
    target and tolerance.
    """
    firsts = (patches.filter(F.col("name").isNotNull())
              .groupBy("node_id")
              .agg(F.min(F.struct("seq", "name")).alias("_f"))
              .select("node_id", F.col("_f.name").alias("name")))
    known = config.select("node_id", F.lit(True).alias("_known"))
    candidates = firsts.join(known, "node_id", "left").select(
        "node_id", "name",
        F.when(F.col("_known"), F.lit("conflict")).otherwise(F.lit("inserted")).alias("status"))
    inserted = candidates.filter(F.col("status") == "inserted").select(
        "node_id", "name", F.lit(None).cast("float").alias("target_temp"),
        F.lit(None).cast("float").alias("temp_tolerance"))
    new_config = config.select(*CONFIG_COLUMNS).unionByName(inserted)
    return candidates, new_config


def out_of_range(c, lo: float, hi: float):
    """True when the float value is set and outside ``[lo, hi]`` (NaN is outside)."""
    col = F.col(c)
    return col.isNotNull() & (F.isnan(col) | (col < _f32(lo)) | (col > _f32(hi)))


def validate_config(patches: DataFrame) -> DataFrame:
    """Per patch: reasons it breaks the form limits, in a fixed order; empty when valid."""
    reasons = F.array_compact(F.array(
        F.when(out_of_range("target_temp", *TARGET_RANGE), F.lit("target_out_of_range")),
        F.when(out_of_range("temp_tolerance", *TOLERANCE_RANGE),
               F.lit("tolerance_out_of_range"))))
    return patches.select("seq", "node_id", reasons.alias("reasons"))


def thresholds(target, tolerance):
    """Switching thresholds ``(lo, hi) = target -/+ tolerance``, in 32-bit float."""
    t = F.col(target) if isinstance(target, str) else target
    d = F.col(tolerance) if isinstance(tolerance, str) else tolerance
    return (t - d).cast("float"), (t + d).cast("float")


def effective_config(node_ids: DataFrame, config: DataFrame) -> DataFrame:
    """Heater settings per node with device defaults filled per field, plus lo and hi."""
    nodes = node_ids.select("node_id").distinct()
    joined = nodes.join(config.select("node_id", "target_temp", "temp_tolerance"),
                        "node_id", "left")
    target = F.coalesce(F.col("target_temp"), _f32(DEFAULT_TARGET))
    tolerance = F.coalesce(F.col("temp_tolerance"), _f32(DEFAULT_TOLERANCE))
    lo, hi = thresholds(target, tolerance)
    return joined.select("node_id", target.alias("target_temp"),
                         tolerance.alias("temp_tolerance"), lo.alias("lo"), hi.alias("hi"))


def config_history(config: DataFrame, patches: DataFrame) -> DataFrame:
    """The merged settings of a node right after each patch, with validity intervals."""
    w = Window.partitionBy("node_id").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    old = config.select("node_id", *[F.col(c).alias(f"_old_{c}") for c in FIELDS])
    merged = patches.join(old, "node_id", "left")
    return merged.select(
        "seq", "node_id",
        *[F.coalesce(F.last(c, ignorenulls=True).over(run), F.col(f"_old_{c}")).alias(c)
          for c in FIELDS],
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"))


def route_commands(patches: DataFrame, stats: DataFrame) -> DataFrame:
    """Per patch: 'incomplete' without both values, else 'sent' to a live session or 'offline'.

    ``stats`` are session rows (``session_stats``) of the whole log. A session is live at
    the patch's time when it opened at or before it and its last activity up to that
    time is at most 30 s earlier.
    """
    complete = F.col("target_temp").isNotNull() & F.col("temp_tolerance").isNotNull()
    want = patches.filter(complete).select("seq", "node_id", F.col("updated_at").alias("t"))
    live = live_at(want, stats)
    out = (patches.select("seq", "node_id", "target_temp", "temp_tolerance", complete.alias("_c"))
           .join(live.select("seq", "addr", "session_id"), "seq", "left"))
    status = (F.when(~F.col("_c"), F.lit("incomplete"))
              .when(F.col("session_id").isNotNull(), F.lit("sent"))
              .otherwise(F.lit("offline")))
    return out.select("seq", "node_id", status.alias("status"), "addr", "session_id",
                      "target_temp", "temp_tolerance")
