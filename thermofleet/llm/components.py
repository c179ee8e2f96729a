"""Connected components of a link table, by alternating star contraction.

Every step links each node's neighbours to the smallest node near it, so paths shrink by half
or more. All steps are joins and grouped minima over the links; each writes its result to the
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermofleet.llm.work import stored


def _ordered(links: DataFrame, a: str, b: str) -> DataFrame:
    return links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v")


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: longs) as node, component: the smallest node it is connected to.

    Links with a null end or to the node itself say nothing; nodes without links are absent.
    """
    edges = stored(_ordered(links.dropna(), "a", "b").distinct(), "components")
    while True:
        state = edges.groupBy("u").agg(F.count("*").alias("n"))
        open_ends = (state.select((F.col("n") > 1).alias("open"))
                     .union(edges.select(F.col("v").alias("u")).distinct()
                            .join(state, "u").select(F.lit(True))))
        if not open_ends.agg(F.max("open")).first()[0]:
            break
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), "low").distinct()
        least = large.groupBy("u").agg(F.min("low").alias("least"))
        small = (large.join(least, "u").filter("low != least")
                 .select(F.col("low").alias("u"), F.col("least").alias("v"))
                 .union(least).distinct())
        edges = stored(small, "components")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
