"""Top-N selection and row numbering without collecting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, expr, row_number

from sunsift.workspace import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key with a 1-based ``position``.

    Spark applies the limit to each input partition before shuffling, so a hot key contributes at
    most ``n`` rows per partition.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows overall with a 1-based ``position``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def with_global_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a global 1-based ``position`` to a DataFrame of any size.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    Only these counts, one row per partition, are processed in a single task and broadcast.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            f"monotonically_increasing_id() % {_ROWS_PER_PARTITION} AS position",
        )
    )
    partition_offsets = (
        sorted_df.groupBy("range_no")
        .count()
        .selectExpr(
            "range_no", "sum(count) OVER (ORDER BY range_no) - count + 1 AS range_start"
        )
    )
    return (
        sorted_df.join(broadcast(partition_offsets), "range_no")
        .withColumn("position", expr("range_start + position"))
        .drop("range_no", "range_start")
    )
