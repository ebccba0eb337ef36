"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame) -> list[DataFrame]:
    """vec_id and embedding of the rows that can be compared, one table for each length of vector.

    Left out are vectors that are null, empty or zero, that hold null or non-finite
    components, or that are the only one of their length, and rows without vec_id.
    There is at least one table; it may be empty.
    """
    table = table.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    sound = table.where(
        "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    )
    lengths = sound.groupBy(F.size("embedding").alias("length")).count().where("count > 1").collect()
    return [sound.where(F.size("embedding") == n) for n in sorted(r.length for r in lengths) or [0]]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)
