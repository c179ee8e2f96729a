"""Helpers comparing a Spark result with a reference statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLE_NAMES = ["telemetry_raw", "device_messages", "node_config", "config_patches",
               "controller_events", "sensor_words", "frame_captures", "history_requests",
               "device_registry", "device_events"]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``location`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{location}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for row in res.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x))
                 for x in row)


def assert_matches(df, con, sql: str, key, rel: float = 1e-6, columns=None):
    """Assert the Spark result equals the statement's rows, matched on ``key``."""
    columns = list(columns or df.columns)
    a = sorted(spark_rows(df, columns), key=_sort_key)
    b = sorted(duck_rows(con, sql, columns), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} reference {len(b)}"
    kidx = [columns.index(k) for k in key]
    keys_a = [tuple(r[i] for i in kidx) for r in a]
    assert len(set(keys_a)) == len(keys_a), "key is not unique in the result"
    bmap = {tuple(r[i] for i in kidx): r for r in b}
    bad = []
    for r in a:
        k = tuple(r[i] for i in kidx)
        other = bmap.get(k)
        if other is None:
            bad.append(("missing in reference", k))
            continue
        for c, x, y in zip(columns, r, other):
            if not _close(x, y, rel):
                bad.append((c, k, x, y))
    assert not bad, f"{len(bad)} differences, first: {bad[:5]}"
