"""Running aggregates over ordered groups that may be very large.

A window partitioned by a key alone sorts that key's whole history in one task; one
busy key can hold a large share of a table. These scans split each key's history into
chunks that follow the order (for example UTC days), run the window inside each
``(key, chunk)``, and carry each chunk's summary forward with a second, small window over
the per-chunk table. The result equals the single-window scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermofleet.session import checkpoint_root, work_dir


def running_max_before(df: DataFrame, keys, chunk: str, order, value: str,
                       out: str) -> DataFrame:
    """Add ``out``: max of ``value`` over the key's earlier rows in ``order`` (null if none).

    ``chunk`` must be a column of ``df`` that never decreases along ``order`` within a
    key, such as the UTC date of the ordering time.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    local = (Window.partitionBy(*keys, chunk).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, -1))
    per_chunk = df.groupBy(*keys, chunk).agg(F.max(value).alias("_chunk_max"))
    earlier = (Window.partitionBy(*keys).orderBy(chunk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_chunk.select(*keys, chunk, F.max("_chunk_max").over(earlier).alias("_carry"))
    return (df.withColumn("_local", F.max(value).over(local))
            .join(carried, [*keys, chunk], "left")
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_local", "_carry"))


def cut(df: DataFrame) -> DataFrame:
    """Materialise a scan pass in the session's shared checkpoint folder.

    A chunked pass reads its input twice (rows and chunk summaries); chained passes would
    otherwise re-run every earlier pass once per branch. A reliable checkpoint writes the
    pass once and cuts the lineage; it survives the loss of executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    Cuts the lineage like ``cut``, but by column and with a size that Spark plans by.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _chunk_windows(keys, chunk, order):
    local = Window.partitionBy(*keys, chunk).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(chunk)
    return local, earlier


def running(df: DataFrame, keys, chunk: str, order, lasts=None, sums=None,
            strict: bool = False) -> DataFrame:
    """Add running columns over each key's rows in ``order``, chunk by chunk.

    ``lasts`` maps an output name to a column expression: the output is the last non-null
    value of that expression at or before the row (strictly before it with ``strict``).
    ``sums`` maps a name to an expression summed over the rows up to and including the
    row (before it with ``strict``). ``order`` is a list of column names and ``chunk`` a
    column that never decreases along it within a key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    lasts, sums = dict(lasts or {}), dict(sums or {})
    local, earlier = _chunk_windows(keys, chunk, order)
    upto = local.rowsBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow)
    whole = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    values = {**lasts, **sums}
    base = df.select("*", *[expr.alias(f"_v_{n}") for n, expr in values.items()])
    scanned = base.select(
        "*",
        *[F.last(f"_v_{n}", ignorenulls=True).over(upto).alias(f"_l_{n}") for n in lasts],
        *[F.sum(f"_v_{n}").over(upto).alias(f"_l_{n}") for n in sums],
        *[F.last(f"_v_{n}", ignorenulls=True).over(whole).alias(f"_w_{n}") for n in lasts],
        *[F.sum(f"_v_{n}").over(whole).alias(f"_w_{n}") for n in sums])
    # A chunk's summary is the running value at its last row. Reading the window's own
    # output keeps both branches the same subtree, so the exchange below is reused and the
    # grouping keeps its (key, chunk) partitioning.
    tail = F.max(F.struct(*[F.col(o) for o in order],
                          *[F.col(f"_w_{n}").alias(f"_s_{n}") for n in values]))
    summaries = scanned.groupBy(*keys, chunk).agg(tail.alias("_tail")).select(
        *keys, chunk, *[F.col(f"_tail._s_{n}").alias(f"_s_{n}") for n in values])
    carried = summaries.select(
        *keys, chunk,
        *[F.last(f"_s_{n}", ignorenulls=True).over(before).alias(f"_c_{n}") for n in lasts],
        *[F.sum(f"_s_{n}").over(before).alias(f"_c_{n}") for n in sums])
    joined = scanned.join(carried, [*keys, chunk], "left")
    outs = [F.coalesce(F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in lasts]
    outs += [(F.coalesce(F.col(f"_l_{n}"), F.lit(0)) + F.coalesce(F.col(f"_c_{n}"), F.lit(0)))
             .alias(n) for n in sums]
    return joined.select(*df.columns, *outs)


def neighbour(df: DataFrame, keys, chunk: str, order, values, direction: str = "previous",
              prefix: str = "prev_") -> DataFrame:
    """Add the previous (or next) row's ``values`` within each key, chunk by chunk.

    Also adds ``{prefix}exists``, false for a key's first (or last) row. A chunk's first
    row takes the last row of the nearest earlier non-empty chunk (or, for ``next``, a
    chunk's last row takes the first row of the nearest later one).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    values = [values] if isinstance(values, str) else list(values)
    local, earlier = _chunk_windows(keys, chunk, order)
    row = F.struct(*[F.col(v).alias(v) for v in values])
    # The edge row's struct also carries the window output, so the window is not pruned
    # from the edge branch and both branches share one exchange.
    ordered_row = F.struct(*[F.col(o) for o in order], row.alias("r"), F.col("_near"))
    if direction == "previous":
        near = F.lag(row).over(local)
        edge = F.max(ordered_row)["r"]
        across = F.lag("_edge").over(earlier)
    elif direction == "next":
        near = F.lead(row).over(local)
        edge = F.min(ordered_row)["r"]
        across = F.lead("_edge").over(earlier)
    else:
        raise ValueError("direction is 'previous' or 'next'")
    windowed = df.withColumn("_near", near)
    edges = windowed.groupBy(*keys, chunk).agg(edge.alias("_edge"))
    carried = edges.select(*keys, chunk, across.alias("_across"))
    joined = windowed.join(carried, [*keys, chunk], "left")
    got = F.coalesce(F.col("_near"), F.col("_across"))
    return joined.select(*df.columns, *[got[v].alias(f"{prefix}{v}") for v in values],
                         got.isNotNull().alias(f"{prefix}exists"))
