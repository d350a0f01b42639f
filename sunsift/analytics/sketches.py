"""Fleet-wide estimates using mergeable sketches, which scan once and shuffle fixed-size state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, percentile_approx

from sunsift.functions.channels import CURRENT, VOLTAGE, percent_deviation, ticks
from sunsift.functions.sql_text import sql_call
from sunsift.functions.text import name_key
from sunsift.schemas import CURRENTS, VOLTAGES

QUANTILES = {"p01": 0.01, "p05": 0.05, "p25": 0.25, "p50": 0.5}


def estimate_deviation_quantiles(
    validated: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the lower quantiles of string deviation per day and measurement type.

    The relative rank error is at most ``1 / accuracy``.
    """
    stack_args = ", ".join(
        f"'{measurement_type}', {sql_call('array', map(ticks, channels))}"
        for measurement_type, channels in ((CURRENT, CURRENTS), (VOLTAGE, VOLTAGES))
    )
    return (
        validated.selectExpr(
            "reading_date", f"stack(2, {stack_args}) AS (measurement_type, channels)"
        )
        .selectExpr("*", "array_max(channels) AS best")
        .selectExpr("*", "explode(channels) AS value")
        .filter("value IS NOT NULL")
        .groupBy("reading_date", "measurement_type")
        .agg(
            expr("count(*) AS readings"),
            percentile_approx(
                expr(percent_deviation("value", "best")),
                list(QUANTILES.values()),
                accuracy,
            ).alias("quantiles"),
        )
        .selectExpr(
            "*", *(f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
        )
        .drop("quantiles")
    )


def estimate_distinct_devices(
    readings: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct device counts per day, week and month, with about 1% error by default.

    HyperLogLog sketches are built per day, then merged for the weekly and monthly estimates.
    """
    stack_args = """
        'day', reading_date,
        'week', trunc(reading_date, 'week'),
        'month', trunc(reading_date, 'month')
    """
    return (
        readings.selectExpr("reading_date", "trim(hw_id) AS device")
        .filter("reading_date IS NOT NULL AND device != ''")
        .groupBy("reading_date")
        .agg(
            expr("count(*) AS row_count"),
            hll_sketch_agg("device", log2_registers).alias("sketch"),
        )
        .selectExpr(
            "row_count", "sketch", f"stack(3, {stack_args}) AS (grain, period_start)"
        )
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS devices"),
        )
    )


def find_frequent_issue_sites(issues: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find sites that account for at least ``min_share`` of an issue type, using a top-k sketch.

    Sites below ``min_share / 2`` are never returned. The sketch is sized to keep its error under
    ``min_share / 8``, and the cutoff is midway between ``min_share / 2`` and ``min_share``.
    """
    top_k_sql = (
        f"approx_top_k(site_key, {round(2 / min_share)}, {round(30 / min_share)})"
    )
    return (
        issues.filter("site_name IS NOT NULL")
        .withColumn("site_key", name_key("site_name"))
        .groupBy("issue_type")
        .agg(expr("count(*) AS type_issues"), expr(f"{top_k_sql} AS top"))
        .selectExpr(
            "issue_type", "inline(top) AS (site_key, estimated_issues)", "type_issues"
        )
        .filter(col("estimated_issues") >= col("type_issues") * (0.75 * min_share))
    )
