"""Running a streaming query into a keyed batch table and reading its result.

Each micro-batch writes its own folder, so a replayed batch after a
failure or a restart replaces itself and a restart continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.sources.keyed_batches import BATCH_COLUMN, open_table, read_batches, read_latest, write_batch

DEFAULT_TRIGGER = "4 seconds"


def start(
    result: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``result`` with a ``foreachBatch`` handler and a checkpoint.

    ``available_now`` processes everything available, in as many batches as the source
    limits allow, and stops; otherwise a processing-time ``trigger`` runs forever.
    """
    writer = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def batch_writer(spark: SparkSession, path: str, reset: bool = False) -> Callable[[DataFrame, int], None]:
    """A handler that writes each micro-batch's rows to batch ``N`` of the table at ``path``.

    Readers order these rows by batch number, so the table takes one checkpoint only."""
    folder = open_table(spark, path, reset)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id, sole=True)

    return handle


def split_writer(
    outputs: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
) -> Callable[[DataFrame, int], None]:
    """A handler that derives several outputs from one micro-batch, reading it once.
    Each output folder comes from :func:`tidewater.sources.keyed_batches.open_table`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for path, derive in outputs:
                write_batch(derive(batch), path, batch_id)
        finally:
            batch.unpersist()

    return handle


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish, raising its failure if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def read_upserted(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], order: Sequence[str] = (BATCH_COLUMN,)
) -> DataFrame:
    """The latest row per key over all batches written by an update-mode query."""
    return read_latest(spark, path, schema, key, order)


def read_last_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the newest batch written by a complete-mode query."""
    rows = read_batches(spark, path, schema)
    newest = rows.select(F.max(BATCH_COLUMN)).scalar()
    return rows.where(F.col(BATCH_COLUMN) == newest).drop(BATCH_COLUMN)
