"""Landed gateway message logs: typed reads of Parquet or JSON-lines logs, batch or stream.

The schema is declared, never inferred. A JSON line that does not parse, or whose fields
do not fit the schema, keeps its text in ``_corrupt_record`` and is rejected with reason
'malformed'; every other row gets the shape checks of ``operators.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermofleet import schemas
from thermofleet.operators.ingest import reject_reason

CORRUPT = "_corrupt_record"


def _reader(spark: SparkSession, streaming: bool, schema: T.StructType):
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schema)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet",
                  streaming: bool = False, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a landed message log with the declared schema, adding ``reject_reason``.

    ``fmt`` is 'parquet' or 'json' (JSON lines); with ``streaming`` the log is read as a
    file stream of ``max_files_per_trigger`` files per micro-batch.
    """
    if fmt == "parquet":
        reader = _reader(spark, streaming, schemas.MESSAGES)
        if streaming:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(path)
        return df.withColumn("reject_reason", reject_reason(df))
    if fmt != "json":
        raise ValueError("fmt is 'parquet' or 'json'")
    with_corrupt = T.StructType(list(schemas.MESSAGES.fields)
                                + [T.StructField(CORRUPT, T.StringType())])
    reader = (_reader(spark, streaming, with_corrupt)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    if streaming:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.json(path)
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed")).otherwise(reject_reason(df))
    return df.withColumn("reject_reason", reason)


def well_formed(checked: DataFrame) -> DataFrame:
    """Rows of a checked log that passed every shape rule, in the declared schema."""
    return checked.filter(F.col("reject_reason").isNull()).select(*schemas.MESSAGES.fieldNames())


def rejects(checked: DataFrame) -> DataFrame:
    """Rows of a checked log that failed, with ``seq`` (null if unparsed) and the reason."""
    cols = ["seq", "reject_reason"] + ([CORRUPT] if CORRUPT in checked.columns else [])
    return checked.filter(F.col("reject_reason").isNotNull()).select(*cols)
