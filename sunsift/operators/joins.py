"""Join helpers that handle skewed keys.

Master data grows with the fleet, so Spark broadcasts a table only while its size is within
``spark.sql.autoBroadcastJoinThreshold``. Larger tables are shuffled, and hot keys are split.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sunsift.operators.partitioning import estimate_size_bytes, stage_break
from sunsift.workspace import collect_aggregates


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str] | Column, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` that has few rows per key.

    Adaptive query execution (AQE) splits a hot key only if each side has its own shuffle and no
    downstream step relies on the join's partitioning. Without the stage breaks, an aggregation on
    the join key before or after the join would keep the hot key in a single task.
    """
    condition = on if isinstance(on, Column) else list(on)
    return stage_break(rows.join(stage_break(table), condition, how))


def apply_lookups(
    rows: DataFrame,
    keys: Sequence[str],
    add_columns: Callable[[DataFrame], DataFrame],
    tables: Sequence[DataFrame],
) -> DataFrame:
    """Apply ``add_columns``, a chain of lookups against ``tables`` that depends only on ``keys``.

    If all tables can be broadcast, the lookups run directly on ``rows`` without shuffling them.
    Otherwise they run on the distinct keys, so wide rows are shuffled once rather than per table.
    """
    if all(map(fits_broadcast, tables)):
        return add_columns(rows)
    key_aliases = {key: f"found_{key}" for key in keys}
    enriched_keys = add_columns(rows.select(*keys).distinct()).withColumnsRenamed(
        key_aliases
    )
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return lookup(rows, enriched_keys, join_condition).drop(*key_aliases.values())


def filter_to_range(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is between its minimum and maximum in ``other``.

    The bounds are collected first because Parquet row group pruning requires literal predicates.
    """
    lower_bound, upper_bound = collect_aggregates(
        other.select(column), F.min(column), F.max(column)
    )
    return rows.filter(col(column).between(lit(lower_bound), lit(upper_bound)))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's broadcast threshold."""
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_bytes(table) <= int(number) << 10 * " kmgtp".index(unit or " ")
