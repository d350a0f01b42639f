"""Whole-group statistics, such as exact medians, that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from sunsift.operators.joins import lookup
from sunsift.operators.ranking import with_global_position
from sunsift.workspace import materialize

MAX_MEDIAN_VALUES_IN_TASK = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    single_task_fn: Transform,
    distributed_fn: Transform,
) -> DataFrame:
    """Apply ``single_task_fn`` to groups within ``max_rows`` and ``distributed_fn`` to the rest.

    The input to ``distributed_fn`` includes a ``group_size`` column. Keys must not be null.
    """
    group_sizes = df.groupBy(*keys).agg(expr("count(*) AS group_size"))
    large_groups = group_sizes.filter(col("group_size") > max_rows)
    if large_groups.isEmpty():
        return single_task_fn(df)
    large_groups = materialize(large_groups)
    small_group_results = single_task_fn(lookup(df, large_groups, keys, "left_anti"))
    return small_group_results.unionByName(
        distributed_fn(lookup(df, large_groups, keys, "inner"))
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    max_values_in_task: int = MAX_MEDIAN_VALUES_IN_TASK,
) -> DataFrame:
    """Compute the ``count`` and exact ``median`` of a non-null double column per key.

    Spark's ``median`` buffers a group's values in one task. Large groups instead use a distributed
    sort to find their middle values, with ``id_col`` as a tiebreaker so that equal values can span
    partitions.
    """

    def compute_in_single_task(group_rows: DataFrame) -> DataFrame:
        median = F.median(value_col).alias("median")
        return group_rows.groupBy(*keys).agg(expr("count(*) AS count"), median)

    def compute_distributed(group_rows: DataFrame) -> DataFrame:
        ranked = with_global_position(group_rows, [*keys, value_col, id_col])
        median_positions = (
            ranked.groupBy(*keys)
            .agg(expr("min(position) + max(position) AS ends"))
            .selectExpr("explode(array(ends DIV 2, (ends + 1) DIV 2)) AS position")
        )
        return (
            ranked.join(materialize(median_positions), "position", "left_semi")
            .groupBy(*keys, col("group_size").alias("count"))
            .agg(avg(value_col).alias("median"))
        )

    values = df.select(*keys, value_col, id_col)
    return apply_by_group_size(
        values, keys, max_values_in_task, compute_in_single_task, compute_distributed
    )
