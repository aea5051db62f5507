"""Helpers to define a streaming job and run it until all available input is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter

from channelmill.operators.frames import union_all
from channelmill.sources.tables import ParquetTable


def stream_tables(
    tables: Sequence[ParquetTable], handler: Callable[..., None], checkpoint: str
) -> DataStreamWriter:
    """Build a job that calls `handler` with each micro-batch's epoch ID and each table's new rows.

    Progress is saved in `checkpoint`. Rows are delivered only after their write is committed.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        changes = (
            batch_df.where(isnotnull(name)).select(f"{name}.*")
            for name in batch_df.columns
        )
        handler(
            epoch_id, *(table.rows_announced(df) for table, df in zip(tables, changes))
        )

    stream_df = union_all(
        table.watch().select(struct("*").alias(f"table_{index}"))
        for index, table in enumerate(tables)
    )
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )


def drain(job: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available input, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()
