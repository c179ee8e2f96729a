"""How well the gateway and its radio links hold up, from rebuilt sessions and verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.operators import gateway_rules as G


def connected_spans(stats: DataFrame) -> DataFrame:
    """When each node was connected: node_id, start, end, both inclusive and never overlapping.

    Sessions of a node that overlap or touch make one span. Sessions without a node are left out.
    """
    by_time = Window.partitionBy("node_id").orderBy("connected_at", "session_id")
    before = F.max("last_active").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("connected_at") > F.col("_before"), F.lit(True)).cast("int")
    return (stats.filter("node_id is not null").withColumn("_before", before)
            .withColumn("_span", F.sum(opens).over(by_time))
            .groupBy("node_id", "_span")
            .agg(F.min("connected_at").alias("start"), F.max("last_active").alias("end"))
            .select("node_id", "start", "end"))


def connected_nodes_hourly(stats: DataFrame) -> DataFrame:
    """Per UTC hour, the most nodes connected at one instant and the mean number of them.

    A sweep over the starts and ends of connected spans counts nodes within each minute; a second,
    small one over the minutes carries the count on. Only the latter runs in one task, on a row a
    minute at most. Hours without a connection between the first and the last have zeros.
    """
    spans = connected_spans(stats)
    ends = F.explode(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                             F.struct(F.col("end").alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    instants = (spans.select(ends.alias("e")).groupBy("e.t")
                .agg(F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends"))
                .withColumn("minute", F.date_trunc("minute", "t")))
    moved = F.col("starts") - F.col("ends")
    # At its last instant a span still counts, so an instant's ends come off after it.
    during = F.sum(moved).over(Window.partitionBy("minute").orderBy("t")) + F.col("ends")
    hour = F.date_trunc("hour", "minute")
    left = F.unix_micros(hour) + 3_600_000_000 - F.unix_micros("t")
    minutes = (instants.withColumn("during", during).groupBy("minute")
               .agg(F.max("during").alias("most"), F.sum(moved).alias("moved"), F.sum(moved * left).alias("weight")))
    carried = F.coalesce(F.sum("moved").over(
        Window.partitionBy().orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hours = (minutes.withColumn("carried", carried).groupBy(hour.alias("hour"))
             .agg(F.max(F.col("carried") + F.col("most")).alias("most"), F.sum("moved").alias("moved"),
                  F.sum("weight").alias("weight")))
    every = hours.select(F.explode(F.sequence(F.min("hour"), F.max("hour"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    entering = F.coalesce(F.sum("moved").over(
        Window.partitionBy().orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (every.join(hours, "hour", "left").withColumn("entering", entering)
            .select("hour", F.greatest("entering", F.coalesce("most", F.lit(0))).alias("peak"),
                    (F.col("entering") + F.coalesce("weight", F.lit(0)) / F.lit(3.6e9)).alias("mean_connected")))


def session_frame_loss(verdicts: DataFrame) -> DataFrame:
    """Frames that each session's device sent, and how many were accepted, rejected and lost.

    ``verdicts`` has the messages' nonces, which number a session's frames from 0. They are counted
    as a set, so gaps are never listed and a long session spreads over many tasks. Nonces use all
    64 bits, so the counts are decimals.
    """
    rows = verdicts.filter(F.col("session_id").isNotNull() & F.col("nonce").isNotNull()
                           & F.col("verdict").isin(G.ACCEPTED, G.STALE, G.ERROR))
    seen = rows.groupBy("session_id", "nonce").agg(
        F.bool_or(F.col("verdict") == G.ACCEPTED).alias("accepted"),
        F.first("node_id", ignorenulls=True).alias("node_id"), F.first("addr").alias("addr"))
    sent = (seen.filter("accepted").groupBy("session_id")
            .agg(F.first("node_id", ignorenulls=True).alias("node_id"), F.first("addr").alias("addr"),
                 (F.max("nonce") + 1).cast("decimal(20,0)").alias("frames_sent"), F.count("*").alias("accepted")))
    refused = (seen.filter("not accepted").select("session_id", "nonce").join(sent, "session_id")
               .filter(F.col("nonce") < F.col("frames_sent"))
               .groupBy("session_id").agg(F.count("*").alias("rejected")))
    rejected = F.coalesce("rejected", F.lit(0))
    return sent.join(refused, "session_id", "left").select(
        "session_id", "node_id", "addr", "frames_sent", "accepted", rejected.alias("rejected"),
        (F.col("frames_sent") - F.col("accepted") - rejected).cast("decimal(20,0)").alias("lost"))
