"""Typed scans of the stored tables.

``read_table`` applies the declared schema, so a renamed or retyped column fails at
read time instead of producing wrong results. Nullability in the declared schema is
documentation: Spark reads Parquet columns as nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermofleet import schemas
from thermofleet.session import use_utc

#: Bytes of a stored table per partition of the shuffles that read it.
PARTITION_BYTES = 4 << 20


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables (``<name>.parquet``)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def spread_work(spark: SparkSession, path: str) -> None:
    """Deal the table at ``path`` out to so many tasks that a task's memory doesn't grow with it.

    Scans and shuffles take 16 MB a task unless the session says otherwise: stored readings need
    seven bytes each, and many times that in memory. Shuffles start with a number of partitions
    that follows the table's size and is only ever raised; adaptive execution joins small ones.
    """
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, "16m")
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    wanted = files.getContentSummary(at).getLength() // PARTITION_BYTES if files.exists(at) else 0
    if wanted > int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(name, str(wanted))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    use_utc(spark)
    path = table_path(location, name)
    spread_work(spark, path)
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], schemas.TABLES[name])
