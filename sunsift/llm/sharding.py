"""Split an ordered table into contiguous shards of nearly equal size, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from sunsift.llm.columns import unique_column_name, with_struct_fields
from sunsift.workspace import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: Column | str,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard``, zero-based ``slot`` within it, and global ``byte_offset``.

    Rows are sorted by ``order`` (ascending, nulls first) and split into equal byte ranges. Each
    row is assigned by its midpoint, so a shard's size differs from the mean by at most the largest
    row; with few or very large rows, some shards may be empty. Ties are broken by a row hash, which
    also spreads a hot key across tasks. Duplicate rows get separate slots. A null or negative
    ``size`` is treated as 0.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    offsets_df = _with_prefix_sums(
        df, col(size) if isinstance(size, str) else size, order
    )
    midpoint_x2 = "CAST(2 * byte_offset + bytes AS DECIMAL(25, 0))"
    sharded_df = offsets_df.withColumn(
        "shard",
        expr(
            f"int(least({midpoint_x2} * {num_shards} div greatest(2 * total, 1), {num_shards - 1}))"
        ),
    )
    shard_starts = sharded_df.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    assignment_col = unique_column_name(df, "place")
    result = sharded_df.join(broadcast(shard_starts), "shard").selectExpr(
        "row.*",
        f"struct(shard, position - first_position AS slot, byte_offset) AS {assignment_col}",
    )
    return with_struct_fields(result, col(assignment_col)).drop(assignment_col)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard, with file name order matching slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _with_prefix_sums(df: DataFrame, size: Column, order: Sequence[str]) -> DataFrame:
    """Return each ``row`` with its global position, byte offset and the ``total`` byte count.

    The range partitions are materialized because Spark resamples their boundaries in each job.
    Only the partition totals, one row each, are combined in a single task and broadcast.
    """
    hashable_cols = [
        col("`" + name.replace("`", "``") + "`")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    size = greatest(size.cast("long"), lit(0))
    sort_keys = {f"key_{i}": col(name) for i, name in enumerate(order)}
    sort_keys |= {"tie_break": xxhash64(size, *hashable_cols), "bytes": size}
    partitioned_df = materialize(
        df.select(
            struct("*").alias("row"),
            *(key.alias(name) for name, key in sort_keys.items()),
        )
        .repartitionByRange(*sort_keys)
        .withColumn("part", spark_partition_id())
    )
    partition_offsets = (
        partitioned_df.groupBy("part")
        .agg(F.sum("bytes").alias("part_bytes"), count("*").alias("part_rows"))
        .selectExpr(
            "part",
            "sum(part_bytes) OVER (ORDER BY part) - part_bytes AS bytes_before",
            "sum(part_rows) OVER (ORDER BY part) - part_rows AS rows_before",
            "sum(part_bytes) OVER () AS total",
        )
    )
    window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = partitioned_df.withColumns(
        {
            "bytes_so_far": F.sum("bytes").over(window),
            "rows_so_far": count("*").over(window),
        }
    )
    return running_totals.join(broadcast(partition_offsets), "part").selectExpr(
        "row",
        "bytes",
        "total",
        "bytes_before + bytes_so_far - bytes AS byte_offset",
        "rows_before + rows_so_far - 1 AS position",
    )
