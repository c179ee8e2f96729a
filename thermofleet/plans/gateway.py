"""Gateway jobs over the landed message log: verdicts, sessions, heartbeats, journal.

The ``*_SQL`` constants restate each result in SQL over the tables registered by name.
The session verdicts are stated as a recursive walk over each address's rows, a
formulation independent of the Spark one, and the other statements build on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from thermofleet.operators import connections as L
from thermofleet.operators import sessions as S
from thermofleet.sources.tables import read_table

UTC = dt.timezone.utc

# The instant the fleet views are computed for.
AS_OF = dt.datetime(2025, 5, 4, 18, 0, 0, tzinfo=UTC)


def _verdicts(spark: SparkSession, location: str, *keep: str) -> DataFrame:
    """Verdicts of the message log with the message columns ``keep``."""
    return S.session_verdicts(read_table(spark, location, "device_messages"), keep)


def session_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every logged message with its verdict, session and node."""
    return _verdicts(spark, location).select(*S.VERDICT_COLUMNS)


def session_stats(spark: SparkSession, location: str) -> DataFrame:
    """Per rebuilt session: address, node, times, duration and counters."""
    return S.session_stats(_verdicts(spark, location))


def live_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Sessions open at the fixed instant, newest per node marked."""
    return S.live_sessions(_verdicts(spark, location), AS_OF).drop("duration_s")


def sessionize_gap(spark: SparkSession, location: str) -> DataFrame:
    """Accepted inbound traffic split into sessions on silences over 30 s."""
    return S.sessionize_gap(read_table(spark, location, "device_messages"))


def pong_replies(spark: SparkSession, location: str) -> DataFrame:
    """The pong owed for every accepted ping."""
    return S.pong_replies(_verdicts(spark, location, "direction", "kind", "ping_id"))


def match_heartbeats(spark: SparkSession, location: str) -> DataFrame:
    """Every accepted ping, answered or timed out by its session's next pong."""
    return S.match_heartbeats(_verdicts(spark, location, "direction", "kind"))


def verdict_counts_daily(spark: SparkSession, location: str) -> DataFrame:
    """Rows per address, day and verdict."""
    return S.verdict_counts_daily(_verdicts(spark, location))


def connected_time_daily(spark: SparkSession, location: str) -> DataFrame:
    """Connected seconds per node and UTC day, overlapping sessions counted once."""
    return S.connected_time_daily(S.session_stats(_verdicts(spark, location)))


def reconnect_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Disconnected time between each node's consecutive sessions."""
    return S.reconnect_gaps(S.session_stats(_verdicts(spark, location)))


def heartbeat_latency_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per node and day: ping counts and approximate median and p95 pong delay."""
    verdicts = _verdicts(spark, location, "direction", "kind")
    return S.heartbeat_latency_quantiles(S.match_heartbeats(verdicts), verdicts)


def connected_nodes_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Most and mean number of nodes connected at once, per hour, to size the gateway."""
    return L.connected_nodes_hourly(S.session_stats(_verdicts(spark, location)))


def session_frame_loss(spark: SparkSession, location: str) -> DataFrame:
    """Frames lost between device and gateway in each session, to find bad radio links."""
    return L.session_frame_loss(_verdicts(spark, location, "nonce"))


# Recursive walk over each address's rows in (received_at, seq) order, carrying the
# open session (sid, node, last activity, highest nonce) from row to row.
_WALK_CTES = """
m AS (
    SELECT seq, addr, received_at, direction, kind, frame_len, nonce, valid, sender_id,
           epoch_us(received_at) AS t,
           row_number() OVER (PARTITION BY addr ORDER BY received_at, seq) AS rn
    FROM device_messages
),
walk AS (
    SELECT addr, rn, seq, received_at, verdict,
           CASE WHEN verdict = 'opened' THEN seq END AS sid,
           CASE WHEN verdict = 'opened' THEN sender_id END AS node,
           CASE WHEN verdict = 'opened' THEN t END AS last_t,
           CAST(NULL AS DECIMAL(20, 0)) AS hi
    FROM (
        SELECT m.*,
               CASE WHEN direction <> 'in' THEN 'unsent'
                    WHEN kind = 'handshake' AND valid THEN 'opened'
                    ELSE 'no_session' END AS verdict
        FROM m WHERE rn = 1
    ) f0
    UNION ALL
    SELECT addr, rn, seq, received_at, verdict,
           CASE WHEN verdict = 'opened' THEN seq WHEN alive THEN psid END,
           CASE WHEN verdict = 'opened' THEN sender_id WHEN alive THEN pnode END,
           CASE WHEN verdict IN ('opened', 'accepted') THEN t WHEN alive THEN plast END,
           CASE WHEN verdict = 'opened' THEN NULL
                WHEN verdict = 'accepted' AND nonce IS NOT NULL THEN nonce
                WHEN alive THEN phi END
    FROM (
        SELECT x.*,
               CASE WHEN direction <> 'in' THEN CASE WHEN alive THEN 'sent' ELSE 'unsent' END
                    WHEN NOT alive THEN CASE WHEN kind = 'handshake' AND valid
                                             THEN 'opened' ELSE 'no_session' END
                    WHEN frame_len <= 9 THEN 'short'
                    WHEN nonce IS NOT NULL AND phi IS NOT NULL AND nonce <= phi THEN 'stale'
                    WHEN NOT valid OR kind IS NULL OR kind = 'handshake' THEN 'error'
                    ELSE 'accepted' END AS verdict
        FROM (
            SELECT m.*, w.sid AS psid, w.node AS pnode, w.last_t AS plast, w.hi AS phi,
                   (w.sid IS NOT NULL AND m.t - w.last_t <= 30000000) AS alive
            FROM walk w JOIN m ON m.addr = w.addr AND m.rn = w.rn + 1
        ) x
    ) y
),
v AS (
    SELECT d.*, w.verdict,
           CASE WHEN w.verdict IN ('no_session', 'unsent') THEN NULL ELSE w.sid END
             AS session_id,
           CASE WHEN w.verdict IN ('no_session', 'unsent') THEN NULL ELSE w.node END
             AS node_id
    FROM walk w JOIN device_messages d USING (seq)
)"""


def with_verdicts(ctes: str, select: str) -> str:
    """A statement over the verdict walk ``v``, with extra CTEs before its SELECT."""
    extra = f",\n{ctes.strip()}" if ctes.strip() else ""
    return f"WITH RECURSIVE {_WALK_CTES.strip()}{extra}\n{select.strip()}\n"


SESSION_VERDICTS_SQL = with_verdicts("", """
SELECT seq, addr, received_at, verdict, session_id, node_id FROM v
""")

STATS_CTE = """
s AS (
    SELECT session_id, any_value(addr) AS addr, any_value(node_id) AS node_id,
           min(received_at) FILTER (WHERE verdict = 'opened') AS connected_at,
           max(received_at) FILTER (WHERE verdict IN ('opened', 'accepted')) AS last_active,
           count(*) FILTER (WHERE verdict = 'accepted') AS msgs_rx,
           count(*) FILTER (WHERE verdict = 'sent') AS msgs_tx,
           count(*) FILTER (WHERE verdict IN ('stale', 'error')) AS errors
    FROM v WHERE session_id IS NOT NULL {upto}
    GROUP BY session_id
)"""

SESSION_STATS_SQL = with_verdicts(STATS_CTE.format(upto=""), """
SELECT session_id, addr, node_id, connected_at, last_active,
       (epoch_us(last_active) - epoch_us(connected_at)) / 1e6 AS duration_s,
       msgs_rx, msgs_tx, errors
FROM s
""")

VERDICT_COUNTS_DAILY_SQL = with_verdicts("", """
SELECT addr, CAST(received_at AS DATE) AS day, verdict, count(*) AS rows
FROM v GROUP BY 1, 2, 3
""")

PONG_REPLIES_SQL = with_verdicts("", """
SELECT seq AS ping_seq, addr, session_id, received_at AS due_at, ping_id
FROM v WHERE direction = 'in' AND kind = 'ping' AND verdict = 'accepted'
""")

_AS_OF = "TIMESTAMPTZ '2025-05-04 18:00:00+00'"

LIVE_SESSIONS_SQL = with_verdicts(
    STATS_CTE.format(upto=f"AND received_at <= {_AS_OF}") + f""",
live AS (
    SELECT * FROM s
    WHERE connected_at <= {_AS_OF}
      AND epoch_us({_AS_OF}) - epoch_us(last_active) <= 30000000
)""", """
SELECT session_id, node_id, addr, connected_at, last_active, msgs_rx, msgs_tx, errors,
       row_number() OVER (PARTITION BY node_id ORDER BY connected_at DESC, session_id DESC) = 1
         AS newest_for_node
FROM live
""")

MATCH_HEARTBEATS_SQL = with_verdicts("""
p AS (SELECT seq, session_id, received_at FROM v
      WHERE direction = 'in' AND kind = 'ping' AND verdict = 'accepted'),
q AS (SELECT seq, session_id, received_at FROM v
      WHERE direction = 'out' AND kind = 'pong' AND verdict = 'sent'),
first_pong AS (
    SELECT p.seq AS ping_seq, p.session_id, p.received_at AS ping_at,
           arg_min(q.seq, CAST(epoch_us(q.received_at) AS HUGEINT) * 10000000000 + q.seq) AS pong_seq,
           min(q.received_at) AS pong_at
    FROM p LEFT JOIN q ON q.session_id = p.session_id AND q.received_at > p.received_at
    GROUP BY 1, 2, 3
)""", """
SELECT ping_seq, session_id, pong_seq,
       (epoch_us(pong_at) - epoch_us(ping_at)) / 1000.0 AS delay_ms,
       coalesce((epoch_us(pong_at) - epoch_us(ping_at)) / 1000.0 <= 1500, false) AS answered
FROM first_pong
""")

SESSIONIZE_GAP_SQL = """
WITH used AS (
    SELECT seq, addr, received_at,
           lag(received_at) OVER (PARTITION BY addr ORDER BY received_at, seq) AS prev
    FROM device_messages
    WHERE direction = 'in' AND valid AND kind IN ('telemetry', 'ping')
),
flagged AS (
    SELECT *, CASE WHEN prev IS NULL OR epoch_us(received_at) - epoch_us(prev) > 30000000
                   THEN seq END AS start_seq
    FROM used
)
SELECT seq, addr, received_at,
       last_value(start_seq IGNORE NULLS) OVER (
           PARTITION BY addr ORDER BY received_at, seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap_session_id
FROM flagged
"""

RECONNECT_GAPS_SQL = with_verdicts(STATS_CTE.format(upto=""), """
SELECT session_id, node_id, prev_session_id, gap_s FROM (
    SELECT session_id, node_id,
           lag(session_id) OVER w AS prev_session_id,
           (epoch_us(connected_at) - epoch_us(lag(last_active) OVER w)) / 1e6 AS gap_s
    FROM s WINDOW w AS (PARTITION BY node_id ORDER BY connected_at, session_id)
) WHERE prev_session_id IS NOT NULL
""")

CONNECTED_TIME_DAILY_SQL = with_verdicts(STATS_CTE.format(upto="") + """,
pieces AS (
    SELECT node_id, CAST(d AS DATE) AS day,
           greatest(connected_at, CAST(d AS TIMESTAMPTZ)) AS s,
           least(last_active, CAST(d AS TIMESTAMPTZ) + INTERVAL 1 DAY) AS e,
           CAST(connected_at AS DATE) = CAST(d AS DATE) AS starts_here
    FROM (SELECT *, unnest(generate_series(CAST(connected_at AS DATE),
                                           CAST(last_active AS DATE), INTERVAL 1 DAY)) AS d
          FROM s)
),
ordered AS (
    SELECT *, max(e) OVER (PARTITION BY node_id, day ORDER BY s, e
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
    FROM pieces
),
islands AS (
    SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                OVER (PARTITION BY node_id, day ORDER BY s, e
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
    FROM ordered
),
merged AS (
    SELECT node_id, day, island, (epoch_us(max(e)) - epoch_us(min(s))) / 1e6 AS len_s,
           bool_or(starts_here) AS starts_here
    FROM islands GROUP BY 1, 2, 3
)""", """
SELECT node_id, day, sum(len_s) AS connected_s FROM merged
GROUP BY 1, 2 HAVING sum(len_s) > 0 OR bool_or(starts_here)
""")

# Every instant at which the number of connected nodes can be highest, asked one by one.
CONNECTED_NODES_HOURLY_SQL = with_verdicts(STATS_CTE.format(upto="") + """,
c AS (SELECT node_id, session_id, connected_at AS a, last_active AS b FROM s WHERE node_id IS NOT NULL),
h AS (SELECT unnest(generate_series(date_trunc('hour', min(a)), date_trunc('hour', max(b)),
                                    INTERVAL 1 HOUR)) AS hour FROM c),
asked AS (SELECT hour, hour AS t FROM h UNION SELECT date_trunc('hour', a), a FROM c),
peaks AS (SELECT hour, max(n) AS peak FROM (
    SELECT hour, t, count(DISTINCT node_id) AS n
    FROM asked LEFT JOIN c ON c.a <= t AND t <= c.b GROUP BY 1, 2) GROUP BY 1),
reach AS (SELECT *, max(b) OVER (PARTITION BY node_id ORDER BY a, session_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM c),
parts AS (SELECT greatest(a, coalesce(reached, a)) AS a, b FROM reach WHERE reached IS NULL OR b > reached),
means AS (SELECT hour, sum(epoch_us(least(b, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour))) / 3.6e9 AS m
          FROM h JOIN parts ON a < hour + INTERVAL 1 HOUR AND b > hour GROUP BY 1)""", """
SELECT hour, peak, coalesce(m, 0) AS mean_connected FROM peaks LEFT JOIN means USING (hour)
""")

SESSION_FRAME_LOSS_SQL = with_verdicts("""
a AS (SELECT session_id, any_value(node_id) AS node_id, any_value(addr) AS addr,
             max(nonce) AS top, count(*) AS accepted
      FROM v WHERE verdict = 'accepted' AND nonce IS NOT NULL GROUP BY 1),
r AS (SELECT session_id, count(DISTINCT nonce) AS rejected FROM v JOIN a USING (session_id)
      WHERE verdict IN ('stale', 'error') AND nonce <= top AND NOT EXISTS (
          SELECT 1 FROM v g WHERE g.session_id = v.session_id AND g.nonce = v.nonce AND g.verdict = 'accepted')
      GROUP BY 1)""", """
SELECT session_id, node_id, addr, CAST(top AS HUGEINT) + 1 AS frames_sent, accepted,
       coalesce(rejected, 0) AS rejected, CAST(top AS HUGEINT) + 1 - accepted - coalesce(rejected, 0) AS lost
FROM a LEFT JOIN r USING (session_id)
""")
