"""Gateway sessions rebuilt from the landed message log.

``session_verdicts`` states the rules of ``gateway_rules`` as column expressions. Each address's
log is cut into epochs at rows where no session can be open. The first valid handshake of an epoch
opens a session, in which the highest accepted nonce is a running maximum and the last activity a
running value. If a session ends inside its epoch, the rows after it take another round.

Days of an address that no session can join are scanned apart, in one pass after one shuffle. Only
where joined days hold very many rows are they scanned in chunks, which takes several passes. No
address is gathered into one task.

Everything downstream (counters, live sessions, heartbeats, journal, daily counts) is
plain DataFrame work over the verdict rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.functions.timegrid import partition_date, seconds_between
from thermofleet.operators import gateway_rules as G
from thermofleet.operators.scans import cut, neighbour, running, running_max_before, stored

# Nonces are unsigned 64-bit; shifting by 2**63 gives a signed key with the same order.
NONCE_SHIFT = 9223372036854775808

#: Most rows of one address that a task scans in one piece.
WHOLE_ROWS = 1 << 20


def nonce_key(nonce) -> F.Column:
    """Signed 64-bit key of an unsigned nonce, ordered like the nonce; 0 when null."""
    c = F.col(nonce) if isinstance(nonce, str) else nonce
    shift = F.lit(str(NONCE_SHIFT)).cast("decimal(20,0)")
    return F.coalesce((c - shift).cast("long"), F.lit(0).cast("long"))


def _can_activate() -> F.Column:
    """Whether a row can open or refresh a session: a valid handshake, or a decodable frame over 9 bytes."""
    return (F.col("_inbound") & F.col("_valid") & F.col("_kind").isNotNull()
            & ((F.col("_frame_len") > G.SHORT_FRAME_BYTES) | (F.col("_kind") == "handshake")))


def _runs(prepared: DataFrame) -> DataFrame:
    """The days of each address, joined into runs (``_run``: the first day) where a session may be
    open at midnight. ``_whole`` tells whether a run is small enough to be scanned in one piece."""
    days = prepared.groupBy("addr", "_day").agg(
        F.min("_t_us").alias("_from"), F.max(F.when(_can_activate(), F.col("_t_us"))).alias("_active"),
        F.count("*").alias("_rows"))
    upto = Window.partitionBy("addr").orderBy("_day")
    active = F.max("_active").over(upto.rowsBetween(Window.unboundedPreceding, -1))
    starts = active.isNull() | (F.col("_from") - active > G.SESSION_TIMEOUT_US)
    runs = (days.withColumn("_starts", starts)
            .withColumn("_run", F.max(F.when(F.col("_starts"), F.col("_day"))).over(upto)))
    size = F.sum("_rows").over(Window.partitionBy("addr", "_run"))
    known = F.col("addr").isNotNull() & F.col("_day").isNotNull()
    # Stored, so that Spark sees its size and can send it to the log instead of dealing the log out for it.
    return stored(runs.select("addr", "_day", "_run", (known & (size <= WHOLE_ROWS)).alias("_whole")),
                  "session_runs")


def _run_epochs(rows: DataFrame) -> DataFrame:
    """``session_epochs`` for runs scanned in one piece; ``_epoch`` is the time it starts at."""
    order = Window.partitionBy("addr", "_run").orderBy("_t_us", "seq")
    active = F.max(F.when(_can_activate(), F.col("_t_us"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("_active").isNull() | (F.col("_t_us") - F.col("_active") > G.SESSION_TIMEOUT_US)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_active", active)
            .withColumn("_epoch", F.max(F.when(fresh, F.col("_t_us"))).over(upto)).drop("_active"))


def _round(rows: DataFrame, whole: bool) -> DataFrame:
    """``rows`` judged by the first session of their epoch; ``_over`` marks those it can't judge,
    from the first row on that finds it silent for more than 30 s. Epochs are scanned in one piece
    if ``whole``, else in chunks."""
    at = F.struct("_t_us", "seq")
    keys, order = ["addr", "_epoch"], ["_t_us", "seq"]
    upto = (Window.partitionBy("addr", "_run", "_epoch").orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)) if whole else None
    before = upto and upto.rowsBetween(Window.unboundedPreceding, -1)
    handshake = F.coalesce(F.col("_kind") == "handshake", F.lit(False))
    opens = F.col("_inbound") & F.col("_valid") & handshake
    opening = F.struct("_t_us", "seq", "_sender")
    if whole:
        begun = rows.withColumn("_first", F.min(F.when(opens, opening)).over(upto))
    else:
        begun = rows.join(rows.filter(opens).groupBy(*keys).agg(F.min(opening).alias("_first")), keys, "left")
    inside = F.col("_first").isNotNull() & (at > F.struct("_first._t_us", "_first.seq"))
    long = F.col("_frame_len") > G.SHORT_FRAME_BYTES
    sound = (F.col("_inside") & F.col("_inbound") & long & F.col("_valid") & F.col("_kind").isNotNull()
             & ~handshake)
    met = (begun.withColumn("_inside", inside)
           .withColumn("_sound", sound).withColumn("_raises", F.when(F.col("_sound"), F.col("_nonce_key"))))
    topped = (met.withColumn("_top", F.max("_raises").over(before)) if whole
              else running_max_before(met, keys, "_day", order, "_raises", "_top"))
    stale = F.coalesce(F.col("_nonce_key") <= F.col("_top"), F.lit(False))
    opened = F.coalesce(F.col("seq") == F.col("_first.seq"), F.lit(False))
    active = F.when(opened | (F.col("_sound") & ~stale), F.col("_t_us"))
    timed = (topped.withColumn("_last", F.last(active, ignorenulls=True).over(before)) if whole
             else running(topped, keys, "_day", order, lasts={"_last": active}, strict=True))
    silent = F.col("_inside") & (F.col("_t_us") - F.col("_last") > G.SESSION_TIMEOUT_US)
    verdict = (F.when(opened, G.OPENED)
               .when(~F.col("_inbound"), F.when(F.col("_inside"), G.SENT).otherwise(G.UNSENT))
               .when(~F.col("_inside"), G.NO_SESSION)
               .when(~long, G.SHORT).when(stale, G.STALE)
               .when(F.col("_sound"), G.ACCEPTED).otherwise(G.ERROR))
    met_by = opened | F.col("_inside")
    return timed.select(
        *rows.columns, silent.alias("_silent"), verdict.alias("verdict"),
        F.when(met_by, F.col("_first.seq")).alias("session_id"),
        F.when(met_by, F.col("_first._sender")).alias("node_id"))


def _settled(left: DataFrame, whole: bool) -> list[DataFrame]:
    """The rows of ``left``, numbered into epochs, judged in as many rounds as they take."""
    settled = []
    while True:
        judged = cut(_round(left, whole))
        if judged.filter("_silent").isEmpty():
            return [*settled, judged]
        marked = running(judged, ["addr", "_epoch"], "_day", ["_t_us", "seq"],
                         lasts={"_over": F.when(F.col("_silent"), F.lit(True))})
        settled.append(marked.filter("_over is null"))
        left = marked.filter("_over").select(*left.columns)


def session_verdicts(messages: DataFrame, keep=None) -> DataFrame:
    """Every message with its verdict and, when a session met it, session_id and node_id.

    ``keep`` lists message columns carried through unchanged (default: all of them).
    """
    keep = list(messages.columns if keep is None else keep)
    for c in ("seq", "addr", "received_at"):
        if c not in keep:
            keep.append(c)
    if {"node_id", "session_id", "verdict"} & set(keep):
        raise ValueError("message columns may not be named verdict, session_id or node_id")
    prepared = messages.select(
        *keep,
        F.unix_micros("received_at").alias("_t_us"),
        F.to_date("received_at").alias("_day"),
        F.coalesce(F.col("direction") == "in", F.lit(False)).alias("_inbound"),
        F.col("kind").alias("_kind"),
        F.col("frame_len").alias("_frame_len"),
        F.coalesce(F.col("valid"), F.lit(False)).alias("_valid"),
        F.when(F.col("nonce").isNotNull(), nonce_key("nonce")).alias("_nonce_key"),
        F.col("sender_id").alias("_sender"))
    runs = _runs(prepared)
    dealt = prepared.join(runs, ["addr", "_day"], "left")
    settled = _settled(_run_epochs(dealt.filter("_whole").drop("_whole")), whole=True)
    if not runs.filter("not _whole").isEmpty():
        rest = dealt.filter(~F.coalesce("_whole", F.lit(False))).select(*prepared.columns)
        settled += _settled(cut(session_epochs(rest)), whole=False)
    columns = [*keep, "verdict", "session_id", "node_id"]
    return reduce(DataFrame.unionAll, [part.select(*columns) for part in settled])


VERDICT_COLUMNS = ["seq", "addr", "received_at", "verdict", "session_id", "node_id"]


def session_stats(verdicts: DataFrame) -> DataFrame:
    """Per session: addr, node, connected_at, last_active, duration and counters."""
    v = F.col("verdict")
    active = v.isin(G.OPENED, G.ACCEPTED)
    out = (
        verdicts.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.first("addr").alias("addr"),
             F.first("node_id", ignorenulls=True).alias("node_id"),
             F.min(F.when(v == G.OPENED, F.col("received_at"))).alias("connected_at"),
             F.max(F.when(active, F.col("received_at"))).alias("last_active"),
             F.count_if(v == G.ACCEPTED).alias("msgs_rx"),
             F.count_if(v == G.SENT).alias("msgs_tx"),
             F.count_if(v.isin(G.STALE, G.ERROR)).alias("errors"))
    )
    return out.select("session_id", "addr", "node_id", "connected_at", "last_active",
                      seconds_between("last_active", "connected_at").alias("duration_s"),
                      "msgs_rx", "msgs_tx", "errors")


def live_sessions(verdicts: DataFrame, as_of: dt.datetime,
                  timeout: dt.timedelta = dt.timedelta(seconds=30)) -> DataFrame:
    """Sessions open at ``as_of`` (counted up to it), newest per node marked."""
    upto = verdicts.filter(F.col("received_at") <= F.lit(as_of))
    stats = session_stats(upto)
    live = stats.filter(
        (F.col("connected_at") <= F.lit(as_of))
        & (seconds_between(F.lit(as_of), "last_active") <= timeout.total_seconds()))
    rank = F.row_number().over(Window.partitionBy("node_id")
                               .orderBy(F.desc("connected_at"), F.desc("session_id")))
    return live.withColumn("newest_for_node", rank == 1).select(
        "session_id", "node_id", "addr", "connected_at", "last_active", "duration_s",
        "msgs_rx", "msgs_tx", "errors", "newest_for_node")


def newest_live_session(verdicts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The newest live session of each node at ``as_of``."""
    return (live_sessions(verdicts, as_of).filter("newest_for_node")
            .drop("newest_for_node"))


def sessionize_gap(messages: DataFrame, timeout: dt.timedelta = dt.timedelta(seconds=30)
                   ) -> DataFrame:
    """Split accepted inbound traffic into sessions on silences over ``timeout``.

    Scanned per address in UTC-day chunks (``operators.scans``), so a busy address
    spreads over many tasks.
    """
    used = (messages.filter((F.col("direction") == "in") & F.col("valid")
                            & F.col("kind").isin("telemetry", "ping"))
            .select("seq", "addr", "received_at", F.to_date("received_at").alias("_day")))
    order = ["received_at", "seq"]
    prev = cut(neighbour(used, "addr", "_day", order, ["received_at"], "previous", "_p_"))
    starts = prev.withColumn(
        "_start", ~F.col("_p_exists")
        | (seconds_between("received_at", "_p_received_at") > timeout.total_seconds()))
    labelled = running(starts, "addr", "_day", order,
                       lasts={"gap_session_id": F.when(F.col("_start"), F.col("seq"))})
    return labelled.select("seq", "addr", "received_at", "gap_session_id")


def session_epochs(prepared: DataFrame) -> DataFrame:
    """Number each address's rows into epochs that start with no session open.

    Only a valid, decodable inbound row (a handshake, or a frame over 9 bytes) can open or
    refresh a session. A row more than 30 s after the last such row of its address finds
    any session expired, so the walk can restart there with empty state: ``_epoch``
    counts those rows. Scanned in UTC-day chunks, so no address sits in one task.
    """
    order = ["_t_us", "seq"]
    last = cut(running(prepared, "addr", "_day", order, strict=True,
                       lasts={"_act_t": F.when(_can_activate(), F.col("_t_us"))}))
    fresh = (F.col("_act_t").isNull()
             | (F.col("_t_us") - F.col("_act_t") > G.SESSION_TIMEOUT_US))
    flagged = last.withColumn("_fresh", fresh.cast("int")).drop("_act_t")
    return running(flagged, "addr", "_day", order, sums={"_epoch": F.col("_fresh")}).drop(
        "_fresh")


def pong_replies(verdicts: DataFrame) -> DataFrame:
    """Each accepted inbound ping yields the pong owed, echoing its payload."""
    return verdicts.filter((F.col("direction") == "in") & (F.col("kind") == "ping")
                           & (F.col("verdict") == G.ACCEPTED)).select(
        F.col("seq").alias("ping_seq"), "addr", "session_id",
        F.col("received_at").alias("due_at"), "ping_id")


def match_heartbeats(verdicts: DataFrame, timeout_ms: float = 1500.0) -> DataFrame:
    """Each accepted ping with the first sent pong strictly after it in its session.

    Pings and sent pongs of a session are merged and scanned in UTC-day chunks, so one
    long session does not sit in one task. Inside a chunk, walking backwards in time, a
    running ``min`` over a range frame of strictly later instants gives each ping its
    earliest later pong (ties by seq); the frame only grows, so the cost is linear. A
    ping with no later pong in its day takes the first pong of the nearest later day of
    its session, from a small per-day table.
    """
    pings = verdicts.filter((F.col("direction") == "in") & (F.col("kind") == "ping")
                            & (F.col("verdict") == G.ACCEPTED))
    pongs = verdicts.filter((F.col("direction") == "out") & (F.col("kind") == "pong")
                            & (F.col("verdict") == G.SENT))
    both = (pings.select("session_id", "seq", "received_at", F.lit(True).alias("is_ping"))
            .unionByName(pongs.select("session_id", "seq", "received_at",
                                      F.lit(False).alias("is_ping")))
            .withColumn("_day", F.to_date("received_at")))
    pong = F.when(~F.col("is_ping"), F.struct("received_at", "seq"))
    later = (Window.partitionBy("session_id", "_day")
             .orderBy(F.desc(F.unix_micros("received_at")))
             .rangeBetween(Window.unboundedPreceding, -1))
    local = both.withColumn("_near", F.min(pong).over(later))
    firsts = local.groupBy("session_id", "_day").agg(
        F.min(F.when(~F.col("is_ping"), F.struct("received_at", "seq"))).alias("_first"))
    after = (Window.partitionBy("session_id").orderBy(F.desc("_day"))
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = firsts.select("session_id", "_day", F.min("_first").over(after).alias("_next"))
    matched = (local.filter("is_ping").join(carried, ["session_id", "_day"], "left")
               .withColumn("_pong", F.coalesce("_near", "_next")))
    delay = (F.unix_micros("_pong.received_at")
             - F.unix_micros("received_at")).cast("double") / 1000.0
    return matched.select(
        F.col("seq").alias("ping_seq"), "session_id", F.col("_pong.seq").alias("pong_seq"),
        delay.alias("delay_ms"),
        F.coalesce(delay <= timeout_ms, F.lit(False)).alias("answered"))


def verdict_counts_daily(verdicts: DataFrame) -> DataFrame:
    """Rows per address, UTC day and verdict."""
    return (verdicts.groupBy("addr", partition_date("received_at").alias("day"), "verdict")
            .agg(F.count(F.lit(1)).alias("rows")))


def activity_journal(verdicts: DataFrame) -> DataFrame:
    """One row per node and instant of traffic that opened or refreshed a session."""
    return (verdicts.filter(F.col("verdict").isin(G.OPENED, G.ACCEPTED)
                            & F.col("node_id").isNotNull())
            .select("node_id", "received_at", partition_date("received_at")
                    .alias("partition_date"))
            .dropDuplicates(["node_id", "received_at"]))


def reconnect_gaps(stats: DataFrame) -> DataFrame:
    """For every session but a node's first: the previous session and the gap to it."""
    w = Window.partitionBy("node_id").orderBy("connected_at", "session_id")
    prev = F.lag(F.struct("session_id", "last_active")).over(w)
    return (stats.withColumn("_prev", prev).filter(F.col("_prev").isNotNull())
            .select("session_id", "node_id",
                    F.col("_prev.session_id").alias("prev_session_id"),
                    seconds_between("connected_at", "_prev.last_active").alias("gap_s")))


def connected_time_daily(stats: DataFrame) -> DataFrame:
    """Seconds each node was connected per UTC day: union of its session intervals.

    Intervals are split at midnight by exploding the days they cover; overlaps are
    merged per node and day with a running maximum of interval ends.
    """
    days = F.explode(F.sequence(F.to_date("connected_at"), F.to_date("last_active")))
    pieces = stats.select("node_id", "connected_at", "last_active", days.alias("day"))
    day_start = F.to_timestamp(F.col("day"))
    day_end = day_start + F.expr("INTERVAL 1 DAY")
    clipped = pieces.select(
        "node_id", "day",
        F.greatest("connected_at", day_start).alias("s"),
        F.least("last_active", day_end).alias("e"),
        (F.to_date("connected_at") == F.col("day")).alias("starts_here"))
    w = Window.partitionBy("node_id", "day").orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    merged = clipped.withColumn("_prev_end", prev_end).select(
        "node_id", "day", "starts_here",
        F.when(F.col("_prev_end").isNull(), seconds_between("e", "s"))
        .otherwise(F.greatest(F.lit(0.0),
                              seconds_between("e", F.greatest("s", "_prev_end"))))
        .alias("len_s"))
    out = (merged.groupBy("node_id", "day")
           .agg(F.sum("len_s").alias("connected_s"),
                F.max(F.col("starts_here").cast("int")).alias("_starts")))
    return out.filter((F.col("connected_s") > 0) | (F.col("_starts") == 1)).select(
        "node_id", "day", "connected_s")


def heartbeat_latency_quantiles(heartbeats: DataFrame, verdicts: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Per node and day of the ping: exact ping counts, approximate p50/p95 delay."""
    pings = verdicts.filter((F.col("direction") == "in") & (F.col("kind") == "ping")
                            & (F.col("verdict") == G.ACCEPTED)).select(
        F.col("seq").alias("ping_seq"), "node_id", partition_date("received_at").alias("day"))
    hb = heartbeats.join(pings, "ping_seq")
    q = F.percentile_approx("delay_ms", [0.5, 0.95], accuracy)
    out = (hb.groupBy("node_id", "day")
           .agg(F.count(F.lit(1)).alias("pings"),
                F.count_if("answered").alias("answered"),
                q.alias("_q")))
    return out.select("node_id", "day", "pings", "answered",
                      F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"))


def live_at(requests: DataFrame, stats: DataFrame,
            timeout: dt.timedelta = dt.timedelta(seconds=30), key: str = "seq") -> DataFrame:
    """For each request ``(key, node_id, t)``, the node's newest session live at ``t``.

    A session's activities are never more than the timeout apart, so it is live at ``t``
    exactly when ``connected_at <= t <= last_active + timeout``. The interval join is
    bucketed by UTC day: each session is listed under the days its live span touches and
    each request under its own day, so a node's requests meet only the sessions of the
    same day instead of all of them. Of several live sessions the newest connected_at
    wins, then the larger session_id. Requests without one are absent.
    """
    secs = int(timeout.total_seconds())
    until = F.col("last_active") + F.make_dt_interval(secs=F.lit(secs))
    spans = stats.select(
        "node_id", "session_id", "addr", "connected_at", until.alias("_until"),
        F.explode(F.sequence(F.to_date("connected_at"), F.to_date(until))).alias("_day"))
    req = requests.select(key, "node_id", "t", F.to_date("t").alias("_day"))
    pairs = req.join(spans, ["node_id", "_day"]).filter(
        (F.col("connected_at") <= F.col("t")) & (F.col("t") <= F.col("_until")))
    best = (pairs.groupBy(key)
            .agg(F.max(F.struct("connected_at", "session_id", "addr")).alias("_s")))
    return best.select(key, F.col("_s.session_id").alias("session_id"),
                       F.col("_s.addr").alias("addr"),
                       F.col("_s.connected_at").alias("connected_at"))
