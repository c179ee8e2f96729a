"""UTC time buckets for the five grains: Minute, Hour, Day, Week (Monday) and Month.

``bucket_floor`` truncates to the start of the bucket. ``bucket_ceil`` is the floor plus
one bucket, so a time already on a boundary still advances (02:00 at Hour gives 03:00);
at Month it is the first day of the next month. ``bucket_ceil_compat`` keeps the
dashboard's original rule, which adds a nominal 30 days to an unaligned month time.

Functions taking a Python ``grain`` build a single expression; the ``*_by`` variants take
a grain column and build a ``CASE`` over the five grains, for tables of requests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("Minute", "Hour", "Day", "Week", "Month")

# date_trunc unit of each grain; 'week' truncates to Monday 00:00.
TRUNC_UNIT = {"Minute": "minute", "Hour": "hour", "Day": "day", "Week": "week", "Month": "month"}

# Interval of one calendar bucket.
BUCKET_INTERVAL = {
    "Minute": "INTERVAL 1 MINUTE",
    "Hour": "INTERVAL 1 HOUR",
    "Day": "INTERVAL 1 DAY",
    "Week": "INTERVAL 7 DAYS",
    "Month": "INTERVAL 1 MONTH",
}

# Nominal width of a grain in seconds; a month counts as 30 days.
NOMINAL_SECONDS = {
    "Minute": 60,
    "Hour": 3600,
    "Day": 86400,
    "Week": 7 * 86400,
    "Month": 30 * 86400,
}

# Default look-back of a history request: the width of the next coarser grain
# (Minute 1 hour, Hour 1 day, Day 7 days, Week 30 days); Month has none, so 365 days.
DEFAULT_LOOKBACK_SECONDS = {
    "Minute": 3600,
    "Hour": 86400,
    "Day": 7 * 86400,
    "Week": 30 * 86400,
    "Month": 365 * 86400,
}

# Bucket column of each rollup, as the stored views name it.
BUCKET_COLUMN = {
    "Minute": "ts",
    "Hour": "bucket_start",
    "Day": "bucket_date",
    "Week": "week_monday",
    "Month": "month_start",
}

# Name of each stored rollup view.
VIEW_NAME = {
    "Minute": "v_telemetry_by_minute",
    "Hour": "v_telemetry_hourly",
    "Day": "v_telemetry_daily",
    "Week": "v_telemetry_weekly",
    "Month": "v_telemetry_monthly",
}


def canonical_grain(grain: str) -> str:
    """Accept 'hour' or 'Hour' from Python callers; return the canonical name."""
    for g in GRAINS:
        if g.lower() == grain.strip().lower():
            return g
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_floor(ts: Column | str, grain: str) -> Column:
    """Start of the UTC bucket containing ``ts``."""
    return F.date_trunc(TRUNC_UNIT[canonical_grain(grain)], _col(ts))


def add_buckets(ts: Column | str, grain: str, n: int = 1) -> Column:
    """``ts`` plus ``n`` calendar buckets (months are calendar months)."""
    g = canonical_grain(grain)
    step = F.expr(BUCKET_INTERVAL[g])
    out = _col(ts)
    for _ in range(n):
        out = out + step
    return out


def bucket_ceil(ts: Column | str, grain: str) -> Column:
    """Floor plus one calendar bucket; an aligned time still advances one bucket."""
    return add_buckets(bucket_floor(ts, grain), grain, 1)


def bucket_ceil_compat(ts: Column | str, grain: str) -> Column:
    """The dashboard's original ceiling: an unaligned month time gets floor + 30 days."""
    g = canonical_grain(grain)
    floor = bucket_floor(ts, g)
    if g != "Month":
        return add_buckets(floor, g, 1)
    return (F.when(floor == _col(ts), add_buckets(floor, g, 1))
            .otherwise(floor + F.expr("INTERVAL 30 DAYS")))


def _by_grain(grain: Column, build) -> Column:
    expr = None
    for g in GRAINS:
        expr = (F.when(grain == F.lit(g), build(g)) if expr is None
                else expr.when(grain == F.lit(g), build(g)))
    return expr


def _unit_by(grain: Column) -> Column:
    """date_trunc unit of a grain column; null for an unknown grain."""
    return F.when(grain.isin(*GRAINS), F.lower(grain))


def bucket_floor_by(ts: Column | str, grain: Column) -> Column:
    """``bucket_floor`` with the grain taken from a column (null for an unknown grain).

    One ``date_trunc`` with a per-row unit, so nested uses stay small in generated code.
    """
    return F.call_function("date_trunc", _unit_by(grain), _col(ts))


def add_bucket_by(ts: Column | str, grain: Column) -> Column:
    """``ts`` plus one calendar bucket of the grain column (calendar month for Month)."""
    t = _col(ts)
    return F.when(grain == F.lit("Month"), t + F.expr("INTERVAL 1 MONTH")).otherwise(
        t + F.make_dt_interval(secs=nominal_seconds_by(grain)))


def bucket_ceil_by(ts: Column | str, grain: Column) -> Column:
    """``bucket_ceil`` with the grain taken from a column."""
    return add_bucket_by(bucket_floor_by(ts, grain), grain)


def bucket_ceil_compat_by(ts: Column | str, grain: Column) -> Column:
    """``bucket_ceil_compat`` with the grain taken from a column."""
    floor = bucket_floor_by(ts, grain)
    return F.when((grain == F.lit("Month")) & (floor != _col(ts)),
                  floor + F.expr("INTERVAL 30 DAYS")).otherwise(add_bucket_by(floor, grain))


def nominal_seconds_by(grain: Column) -> Column:
    """Nominal width of the grain in seconds (Month = 30 days)."""
    return _by_grain(grain, lambda g: F.lit(NOMINAL_SECONDS[g]).cast("long"))


def lookback_by(grain: Column) -> Column:
    """Default look-back of a request at this grain, as a day-time interval."""
    return _by_grain(
        grain, lambda g: F.make_dt_interval(secs=F.lit(DEFAULT_LOOKBACK_SECONDS[g])))


def partition_date(ts: Column | str) -> Column:
    """UTC calendar date of a reading: the partition column of stored tables."""
    return F.to_date(_col(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / 1e6
