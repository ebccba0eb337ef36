"""Structured Streaming job that cleans order export files as they land.

New files under the landing folder are read incrementally with the declared
order-line schema.  Each micro-batch is merged into a
:class:`CleanedOrdersStore`.  A merge has the same result when it is repeated, so
a batch that Spark runs again after a failure does no harm, and the checkpoint
folder keeps which files were already read.  Together they give every line exactly
one effect across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from .incremental import CleanedOrdersStore


def run_order_stream(
    spark: SparkSession,
    landing: str,
    store: CleanedOrdersStore,
    checkpoint: str,
    batch_bytes: int = 1 << 30,
) -> None:
    """Process every file available under ``landing`` now, then stop.

    Rerunning with the same ``checkpoint`` resumes after the last committed
    batch and reads only files that landed since.  A batch holds files of about
    ``batch_bytes``, and one file at least, so that a backlog of many small files
    does not take many batches.
    """
    lines = (
        spark.readStream.schema(schemas.ORDER_ROWS)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(landing)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch)

    query = (
        lines.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
