"""Idempotent writers: write-once folders, versioned tables and key-checked appends.

Parquet has no ``MERGE``. Every write here goes to a folder of its own and is skipped
when that folder already holds a committed result (``_SUCCESS``), so a retried batch or
a rerun writes nothing twice. The readings table is a base snapshot plus appended
folders, each partitioned by ``partition_date``; an append first removes keys already
present in the table, so repeating it appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty flag file at ``path``."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (it left a ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str, partition_by=None) -> bool:
    """Write ``df`` as Parquet to ``path`` unless a committed write is already there.

    Returns True when it wrote. Nothing is ever deleted: an attempt that failed before
    its commit left its files under ``_temporary``, which readers skip.
    """
    spark = df.sparkSession
    if is_committed(spark, path):
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str)
                                      else partition_by))
    writer.parquet(path)
    return True


def version_path(root: str, version: int) -> str:
    """Folder of one version of a versioned table."""
    return f"{root.rstrip('/')}/version={version:08d}"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``; earlier ones stay."""
    path = version_path(root, version)
    write_once(df, path)
    return path


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root``, or None."""
    best = None
    for name in list_children(spark, root):
        if name.startswith("version="):
            v = int(name.split("=", 1)[1])
            if is_committed(spark, version_path(root, v)) and (best is None or v > best):
                best = v
    return best


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a folder written here, with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def new_keys(candidates: DataFrame, stored: DataFrame, keys=("node_id", "received_at")
             ) -> DataFrame:
    """Candidates whose key is not in ``stored``."""
    return candidates.join(stored.select(*keys), list(keys), "left_anti")


def append_partitioned(df: DataFrame, table_root: str, batch: str) -> str:
    """Append ``df`` to the table at ``table_root`` as folder ``batch=<batch>``,
    partitioned by ``partition_date``; a committed batch is never written again."""
    path = f"{table_root.rstrip('/')}/batch={batch}"
    write_once(df, path, partition_by="partition_date")
    return path


def read_appended(spark: SparkSession, table_root: str, schema, with_batch: bool = False
                  ) -> DataFrame:
    """All batches appended under ``table_root`` (empty when none).

    Spark commits a write by moving its files out of ``_temporary``, and listing skips
    ``_``-prefixed paths, so a batch whose write never committed contributes nothing.
    With ``with_batch`` the batch name is kept as string column ``batch``; zero-padded
    batch numbers therefore sort in commit order.
    """
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    if not any(n.startswith("batch=") for n in list_children(spark, table_root)):
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("batch", F.lit(None).cast("string")) if with_batch else empty
    from pyspark.sql import types as T
    names = [f.name for f in schema.fields]
    declared = T.StructType(list(schema.fields) + (
        [] if "batch" in names else [T.StructField("batch", T.StringType())]))
    df = (spark.read.schema(declared).option("basePath", table_root)
          .parquet(f"{table_root.rstrip('/')}/batch=*"))
    if with_batch:
        cols.append(F.col("batch"))
    return df.select(*cols)


def with_reason(df: DataFrame, reason) -> DataFrame:
    """Tag rejected rows with a reason column."""
    return df.withColumn("reason", reason if not isinstance(reason, str) else F.lit(reason))
