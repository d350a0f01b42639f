"""Compute each tracker's normal voltage band by iterative sigma clipping.

A tracker has about one value a day, so its values are collected into an array and clipped in a
single pass. A group larger than ``max_values_in_task`` stays distributed and is clipped by repeated
aggregation instead. Both paths produce the same band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    greatest,
    inline,
    least,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from sunsift.functions.channels import (
    FIXED_POINT_SCALE,
    per_tracker,
    ticks,
    unpivot_trackers,
)
from sunsift.functions.text import name_key
from sunsift.operators.joins import lookup
from sunsift.operators.large_groups import apply_by_group_size
from sunsift.operators.merge import union_all
from sunsift.workspace import checkpoint, materialize

CLIP_SIGMAS = 3
MIN_VALUES = 10
MAX_VALUES_PER_TASK = 100_000

_POSITION_KEY = ["site_id", "inverter_key"]
_TRACKER_KEY = [*_POSITION_KEY, "mppt_no"]


def compute_voltage_bands(
    validated: DataFrame, max_values_in_task: int = MAX_VALUES_PER_TASK
) -> DataFrame:
    """Return each tracker's total and retained voltage counts, clipped mean and band limits."""
    positive_voltage = f"IF(vdc_{{n}} > 0, {ticks('vdc_{n}')}, NULL) AS value_{{n}}"
    rows = (
        validated.dropna(subset="site_id")
        .withColumn("inverter_key", name_key("inverter_name"))
        .selectExpr(*_POSITION_KEY, *per_tracker(positive_voltage))
    )
    bands = apply_by_group_size(
        rows,
        _POSITION_KEY,
        max_values_in_task,
        _sigma_clip_arrays,
        _sigma_clip_distributed,
    )
    return bands.filter(f"value_count >= {MIN_VALUES}").selectExpr(
        *_TRACKER_KEY,
        "bigint(value_count) AS value_count",
        "bigint(kept_count) AS kept_count",
        f"mean / {FIXED_POINT_SCALE} AS mean_volts",
        f"(mean - {CLIP_SIGMAS} * sigma) / {FIXED_POINT_SCALE} AS low_volts",
        f"(mean + {CLIP_SIGMAS} * sigma) / {FIXED_POINT_SCALE} AS high_volts",
    )


def _clip_threshold(sigma: Column) -> Column:
    """Return the maximum distance from the mean, with a tolerance that retains boundary values."""
    return sigma * (CLIP_SIGMAS * (1 + 1e-12)) + 1e-6


def _band_struct(inliers: Column, count: Column, mean: Column, sigma: Column) -> Column:
    return struct(
        inliers.alias("kept"),
        count.alias("kept_count"),
        mean.alias("mean"),
        sigma.alias("sigma"),
    )


def _sigma_clip_once(values: Column) -> Column:
    """Return an array's count, mean and sigma, and the values within the clipping threshold.

    Each sum is passed to the ``finish`` function of ``F.aggregate``, so that it is computed once.
    """
    count = size(values)

    def finish_sum(total: Column) -> Column:
        mean = total / count

        def finish_sum_of_squares(sum_of_squares: Column) -> Column:
            sigma = sqrt(sum_of_squares / count)
            inliers = F.filter(
                values, lambda value: F.abs(value - mean) <= _clip_threshold(sigma)
            )
            return _band_struct(inliers, count, mean, sigma)

        return aggregate(
            values,
            lit(0.0),
            lambda acc, value: acc + (value - mean) ** 2,
            finish_sum_of_squares,
        )

    return aggregate(values, lit(0.0), lambda acc, value: acc + value, finish_sum)


def _sigma_clip_arrays(rows: DataFrame) -> DataFrame:
    """Sigma-clip each tracker's voltages by folding over their array.

    Each step either removes a value or converges, so the array length bounds the number of steps.
    """

    def clip_step(band: Column, _: Column) -> Column:
        has_converged = size(band["kept"]) == band["kept_count"]
        return when(has_converged, band).otherwise(_sigma_clip_once(band["kept"]))

    initial_band = _band_struct(col("voltages"), lit(0), lit(0.0), lit(0.0))
    band = aggregate("voltages", initial_band, clip_step)
    return (
        rows.groupBy(*_POSITION_KEY)
        .agg(*map(expr, per_tracker("collect_list(value_{n}) AS voltages_{n}")))
        .selectExpr(
            *_POSITION_KEY, unpivot_trackers("mppt_no", voltages="voltages_{n}")
        )
        .select(
            *_TRACKER_KEY, size("voltages").alias("value_count"), inline(array(band))
        )
        .drop("kept")
    )


def _sigma_clip_distributed(rows: DataFrame) -> DataFrame:
    """Sigma-clip by narrowing each group's bounds on every pass, without shuffling the values."""
    values = checkpoint(
        rows.selectExpr(
            *_POSITION_KEY, unpivot_trackers("mppt_no", value="value_{n}")
        ).dropna()
    )
    mean = col("mean")
    threshold = _clip_threshold(col("sigma"))
    bounds = {
        "low": greatest("least", mean - threshold),
        "high": least("most", mean + threshold),
    }
    converged, remaining = [], values
    while True:
        stats = materialize(
            remaining.groupBy(*_TRACKER_KEY)
            .agg(
                expr("count(*) AS kept_count"),
                expr("avg(value) AS mean"),
                expr("stddev_pop(value) AS sigma"),
                expr("min(value) AS least"),
                expr("max(value) AS most"),
            )
            .withColumns(bounds)
            .selectExpr("*", "low = least AND high = most AS settled")
        )
        converged.append(
            stats.filter("settled").select(*_TRACKER_KEY, "kept_count", "mean", "sigma")
        )
        ranges = stats.filter("NOT settled").select(*_TRACKER_KEY, "low", "high")
        if ranges.isEmpty():
            counts = values.groupBy(*_TRACKER_KEY).agg(expr("count(*) AS value_count"))
            return counts.join(union_all(converged), _TRACKER_KEY)
        remaining = lookup(values, ranges, _TRACKER_KEY, "inner").filter(
            "value BETWEEN low AND high"
        )
