"""Intermediate tables in the cluster's shared folder, and bounded slices of batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from thermofleet.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint, but compressed and by column, so later steps read
    only what they need and a lost executor costs no recomputation.
    """
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def slices(texts: list[str], max_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of at most ``max_chars`` characters together; a
    longer text gets a range of its own. Keeps numpy temporaries small."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def text_parts(batches: Iterator[pa.RecordBatch], max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the column ``text`` of each part has at most ``max_bytes`` or one
    row. Cutting before Python strings are made keeps their memory small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
