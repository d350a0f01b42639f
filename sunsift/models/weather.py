"""Separate daily weather effects from device baselines without irradiance data.

For each site, log current is fitted by least squares as a device effect plus a day effect. Most
sites are solved in a single task. Sites exceeding ``max_rows_in_task`` are partitioned by device
and their partial normal equations are summed. The system's size depends only on the number of days.
"""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from sunsift.models import day_effects
from sunsift.operators.joins import lookup
from sunsift.operators.large_groups import apply_by_group_size
from sunsift.workspace import checkpoint, materialize

MAX_ROWS_PER_TASK = 500_000

_SITE_DAY_KEY = ["site_id", "reading_date"]
_DEVICE_KEY = ["site_id", "hw_id"]
_SUM_COLUMNS = ("coefficient", "right_side", "weight")
_EQUATIONS_SCHEMA = (
    "site_id bigint, reading_date date, other_date date,"
    " coefficient double, right_side double, weight double"
)
_DAY_EFFECTS_SCHEMA = "site_id bigint, reading_date date, day_effect double"

cloudpickle.register_pickle_by_value(day_effects)


def adjust_for_weather(
    validated: DataFrame, max_rows_in_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the expected current and actual-to-expected ratio for each positive reading."""
    rows = validated.filter("site_id IS NOT NULL AND idc_total > 0").selectExpr(
        "validated_id", *_DEVICE_KEY, "reading_date", "ln(idc_total) AS log_current"
    )
    fit_large_sites = partial(_fit_split_sites, rows_per_part=max_rows_in_task)
    fitted = apply_by_group_size(
        rows, ["site_id"], max_rows_in_task, _fit_whole_sites, fit_large_sites
    )
    return fitted.selectExpr(
        "validated_id",
        *_DEVICE_KEY,
        "reading_date",
        "exp(log_expected) AS expected_idc",
        "exp(log_current - log_expected) AS performance_ratio",
    )


def _fit_whole_sites(rows: DataFrame) -> DataFrame:
    schema = StructType([*rows.schema, StructField("log_expected", DoubleType())])
    return rows.groupBy("site_id").applyInArrow(day_effects.fit_site, schema)


def _fit_split_sites(rows: DataFrame, rows_per_part: int) -> DataFrame:
    bucket = pmod(xxhash64("hw_id"), ceil(col("group_size") / rows_per_part))
    device_days = checkpoint(
        rows.groupBy(*_DEVICE_KEY, "reading_date", bucket.alias("part")).agg(
            expr("double(count(*)) AS weight"), expr("avg(log_current) AS log_current")
        )
    )
    day_effects_df = materialize(
        device_days.groupBy("site_id", "part")
        .applyInArrow(day_effects.partial_equations, _EQUATIONS_SCHEMA)
        .groupBy(*_SITE_DAY_KEY, "other_date")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .groupBy("site_id")
        .applyInArrow(day_effects.solve_equations, _DAY_EFFECTS_SCHEMA)
    )
    device_effects_df = (
        lookup(device_days, day_effects_df, _SITE_DAY_KEY)
        .groupBy(*_DEVICE_KEY)
        .agg(
            expr(
                "sum(weight * (log_current - day_effect)) / sum(weight) AS device_effect"
            )
        )
    )
    return lookup(
        lookup(rows, day_effects_df, _SITE_DAY_KEY), device_effects_df, _DEVICE_KEY
    ).selectExpr(
        *rows.drop("group_size").columns, "day_effect + device_effect AS log_expected"
    )
