"""Write a stream's micro-batches to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from os.path import commonprefix
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sunsift.schemas import Table
from sunsift.sources.store import Transaction, MissingTableError, Store, Snapshot
from sunsift.workspace import temporary_scratch

BATCH_BYTES = 8 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, using the schema of ``table``.

    A backlog is read in batches of whole files of up to ``batch_bytes`` each, or in a single batch
    if None. Unlike Spark's default, files older than a week are included.
    """
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(path)


def read_table_stream(
    snapshot: Snapshot, table: Table, whole_uploads: bool = False
) -> DataFrame:
    """Read a table's current rows as a stream.

    An upload spans many of the table's files, so ``whole_uploads`` reads everything in one batch.
    """
    # A glob pattern lets the file source read individual files and multiple directories.
    paths = snapshot.paths(table)
    if not paths:
        raise MissingTableError(
            f"There are no files of {table.name} in {snapshot.uri}."
        )
    parent = commonprefix(paths).rpartition("/")[0]
    relative_paths = ",".join(path.removeprefix(f"{parent}/") for path in paths)
    batch_bytes = None if whole_uploads else BATCH_BYTES
    return read_parquet_stream(
        snapshot.spark, f"{parent}/{{{relative_paths}}}", table, batch_bytes
    )


def get_trigger_options(every: str | None) -> dict[str, Any]:
    """Return ``processingTime`` options for ``every`` (e.g. '5 minutes'), else ``availableNow``."""
    return {"processingTime": every} if every else {"availableNow": True}


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[Transaction, Any], object],
    prepare_batch: Callable[[DataFrame], Any] = lambda batch_df: batch_df,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the store in a transaction.

    ``write_batch`` receives the transaction and the result of ``prepare_batch``. The batch ID is
    committed with the writes, so a batch replayed after a restart is not written twice. Progress
    and state are checkpointed in the store under ``name``. The query triggers at the interval
    ``every`` (e.g. '5 minutes'); if None, it processes the available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = (
            store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or name
        )
        store.refresh()
        if batch_id <= store.last_batch(stream_id):
            # Streaming state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_scratch(store.spark):
            prepared = prepare_batch(batch_df)
            with store.change() as txn:
                write_batch(txn, prepared)
                txn.record_batch(stream_id, batch_id)

    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.uri}/_streams/{name}")
        .trigger(**get_trigger_options(every))
        .foreachBatch(process_batch)
        .start()
    )
