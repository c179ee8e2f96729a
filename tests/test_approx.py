"""Approximate summaries stay within their stated error of the exact values."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from thermofleet.operators.rollups import distinct_readings
from thermofleet.plans import gateway, quality
from thermofleet.sources.tables import read_table


def _rank_ok(values, q, got, n):
    """``got`` is an observed value whose rank lies within 1% of n of the exact rank."""
    if got is None:
        return n == 0
    if got not in values:
        return False
    exact = q * (n - 1)
    lo = bisect.bisect_left(values, got)
    hi = bisect.bisect_right(values, got) - 1
    slack = max(1.0, 0.01 * n)
    return lo - slack <= exact <= hi + slack


def test_temperature_quantiles(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    got = {(r.node_id, r.day): r for r in quality.approx_temp_quantiles_daily(spark, loc).collect()}
    readings = distinct_readings(read_table(spark, loc, "telemetry_raw"))
    groups = (readings.groupBy("node_id", F.to_date("received_at").alias("day"))
              .agg(F.sort_array(F.collect_list("inside_temp")).alias("v")).collect())
    assert len(groups) == len(got)
    for g in groups:
        values = [x for x in g.v if x is not None]
        row = got[(g.node_id, g.day)]
        assert row.n == len(values)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(values, q, getattr(row, name), len(values)), (g.node_id, g.day, name)


def test_active_nodes_estimate(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    got = {r.day: r for r in quality.approx_active_nodes_daily(spark, loc).collect()}
    raw = read_table(spark, loc, "telemetry_raw")
    exact = (distinct_readings(raw).groupBy(F.to_date("received_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.countDistinct("node_id").alias("nodes")).collect())
    assert len(exact) == len(got)
    for e in exact:
        row = got[e.day]
        assert row.readings == e.readings
        assert row.approx_nodes >= 1
        assert abs(row.approx_nodes - e.nodes) <= 0.05 * e.nodes


def test_heartbeat_quantiles(spark, data_dir):
    loc = f"{data_dir}/sf0.01"
    got = {(r.node_id, r.day): r for r in gateway.heartbeat_latency_quantiles(spark, loc).collect()}
    hb = gateway.match_heartbeats(spark, loc)
    v = gateway.session_verdicts(spark, loc).select(F.col("seq").alias("ping_seq"), "node_id",
                                                    F.to_date("received_at").alias("day"))
    groups = (hb.join(v, "ping_seq").groupBy("node_id", "day")
              .agg(F.count(F.lit(1)).alias("pings"), F.count_if("answered").alias("answered"),
                   F.sort_array(F.collect_list("delay_ms")).alias("d")).collect())
    assert len(groups) == len(got)
    for g in groups:
        row = got[(g.node_id, g.day)]
        assert (row.pings, row.answered) == (g.pings, g.answered)
        values = [x for x in g.d if x is not None]
        assert _rank_ok(values, 0.5, row.p50_ms, len(values))
        assert _rank_ok(values, 0.95, row.p95_ms, len(values))
