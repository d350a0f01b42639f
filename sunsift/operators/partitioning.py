"""Helpers for tuning how Spark partitions rows across tasks."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from sunsift.schemas import BY_DAY, Partitioning, Table
from sunsift.sources.literals import create_literal_df

TARGET_ROWS_PER_TASK = 500_000

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
# Spark's minimum file split size, and the smallest input that justifies a separate parsing task.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10
_CHUNKING_THRESHOLD_BYTES = 8 << 20
# Rows are distributed in runs of consecutive IDs, which compress well together.
_RUNS_PER_CHUNK = 2000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a small input that would leave cores idle during expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    if 2 * _MIN_TASK_BYTES <= size_bytes < parallelism * _MIN_SPLIT_BYTES:
        return rows.repartition(min(parallelism, size_bytes // _MIN_TASK_BYTES), *keys)
    return rows


def rebalance_for_write(
    rows: DataFrame, partitioning: Partitioning | None = BY_DAY
) -> DataFrame:
    """Rebalance by the partition column to avoid writing many small files.

    Adaptive query execution (AQE) splits large table partitions across tasks based on their size.
    """
    if partitioning is None:
        return rows
    partition_col, partition_expr = partitioning
    return (
        rows.withColumn(partition_col, expr(partition_expr))
        .hint("rebalance", partition_col)
        .drop(partition_col)
    )


def needs_chunking(stored: DataFrame, table: Table) -> bool:
    """Return whether a table supports :func:`repartition_in_chunks` and is large enough for it."""
    supports_chunking = table.partitioning is not None and table.id_column is not None
    return supports_chunking and estimate_size_bytes(stored) > _CHUNKING_THRESHOLD_BYTES


def repartition_in_chunks(
    rows: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Repartition rows retained from ``stored`` to at most about ``TARGET_ROWS_PER_TASK`` per task.

    This is an alternative to :func:`rebalance_for_write`, where AQE sizes tasks by compressed bytes
    and cannot split one map task's output for a table partition. Here, cumulative partition row
    counts define a global offset range, which is split into equal chunks.
    """
    spark = rows.sparkSession
    partition_hash = expr(f"hash({table.partitioning.value})")
    spans, total_rows = [], 0
    for key, count in sorted(stored.groupBy(partition_hash).count().collect()):
        spans.append((key, total_rows, count))
        total_rows += count
    num_tasks = max(
        math.ceil(total_rows / TARGET_ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    chunk_size = max(math.ceil(total_rows / num_tasks), 1)
    id_bucket = f"{table.id_column} DIV {math.ceil(chunk_size / _RUNS_PER_CHUNK)}"
    row_offset = f"coalesce(span_start + pmod(xxhash64({id_bucket}), span_rows), 0)"
    spans_df = create_literal_df(
        spark, spans, "span_folder int, span_start bigint, span_rows bigint"
    )
    return (
        rows.join(broadcast(spans_df), partition_hash == col("span_folder"), "left")
        .selectExpr(*rows.columns, f"int({row_offset} DIV {chunk_size}) AS portion")
        .repartitionById(num_tasks, "portion")
        .drop("portion")
    )


def rebalance_and_sort_by_day(rows: DataFrame) -> DataFrame:
    """Apply :func:`rebalance_for_write` and sort partitions by day to avoid a sort on write."""
    sorted_df = rebalance_for_write(rows).sortWithinPartitions(BY_DAY.value)
    # observe() prevents the optimizer from eliminating a sort that precedes a join.
    return sorted_df.observe(f"day_order_{uuid.uuid4().hex}", F.count("*"))


def stage_break(rows: DataFrame) -> DataFrame:
    """Start a new codegen stage and discard the known output partitioning, without a shuffle.

    The JVM does not JIT-compile methods over 8000 bytes, a limit that whole-stage codegen can
    exceed for a long chain of transformations on wide rows.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)
