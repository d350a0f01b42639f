"""Predict an inverter's expected daily current, as a reference for measuring losses.

Log current is modelled as a device level plus the site's daily weather effect. Levels are fitted on
earlier days. The weather effect is estimated from the site's other devices, falling back to the
fleet. Leave-one-out sums exclude the device's own contribution and avoid a pairwise self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from sunsift.functions.channels import per_tracker
from sunsift.functions.sql_text import sorted_array_median, total
from sunsift.models.holdout import HELD_OUT_DATES, Evaluation, first_held_out_date
from sunsift.operators.joins import lookup
from sunsift.operators.names import with_design
from sunsift.workspace import checkpoint

# A device's level uses only its recent days, so that it adapts to a persistent fault or a repair.
LEVEL_WINDOW_DAYS = 9

_DEVICE_KEY = ["site_id", "hw_id"]
_SITE_DAY_KEY = ["site_id", "reading_date"]
# Weather effects are quantized before summing, so that subtracting a device's own sum is exact.
_QUANTIZATION_STEPS = 1_000_000


def predict_current(
    validated: DataFrame,
    inverter_aliases: DataFrame,
    rulebook: DataFrame,
    held_out_dates: int = HELD_OUT_DATES,
    level_days: int = LEVEL_WINDOW_DAYS,
) -> Evaluation:
    """Predict ``idc_total`` on the latest dates, without a device's own readings for those dates.

    A device's level is the median of its latest ``level_days`` days with readings. The errors are
    median absolute errors in amperes; the baseline (``plain_guess``) is the device's training mean.
    """
    cutoff = first_held_out_date(validated, held_out_dates)
    readings = validated.filter("site_id IS NOT NULL AND idc_total > 0")
    string_count = total(per_tracker("double(strings_per_mppt_{n})"))
    readings = with_design(
        readings, inverter_aliases, rulebook, ["strings_per_mppt"]
    ).selectExpr(
        "validated_id",
        *_DEVICE_KEY,
        "reading_date",
        "idc_total",
        "ln(idc_total) AS log_current",
        f"ln({string_count}) AS log_strings",
    )
    devices = checkpoint(
        _fit_device_levels(readings.filter(col("reading_date") < cutoff), level_days)
    )
    holdout = checkpoint(
        _with_device_level(readings.filter(col("reading_date") >= cutoff), devices)
    )

    with_weather = _with_peer_weather_effect(
        holdout, holdout, _SITE_DAY_KEY, "site_weather"
    )
    with_weather = _with_peer_weather_effect(
        with_weather, holdout, ["reading_date"], "fleet_weather"
    )
    predictions = checkpoint(
        with_weather.selectExpr(
            "validated_id",
            *_DEVICE_KEY,
            "reading_date",
            "idc_total",
            "exp(level + coalesce(site_weather, fleet_weather, 0)) AS expected_idc",
            "plain_guess",
        )
    )
    (errors,) = predictions.selectExpr(
        "percentile_approx(abs(expected_idc - idc_total), 0.5)",
        "percentile_approx(abs(plain_guess - idc_total), 0.5)",
    ).collect()
    return Evaluation(predictions.drop("plain_guess"), *errors)


def _fit_device_levels(train_df: DataFrame, level_days: int) -> DataFrame:
    """Fit each device's level as the median weather-adjusted log current of its latest days."""
    device_days = checkpoint(
        train_df.groupBy(*_DEVICE_KEY, "reading_date")
        .agg(
            expr("avg(log_current) AS log_current"),
            expr("avg(log_strings) AS log_strings"),
            expr("sum(double(idc_total)) AS amps"),
            expr("count(*) AS cases"),
        )
        .selectExpr(
            "*",
            "log_current - avg(log_current) OVER (PARTITION BY site_id, hw_id) AS swing",
        )
    )
    weather = device_days.groupBy(*_SITE_DAY_KEY).agg(expr("avg(swing) AS weather"))
    latest = f"slice(sort_array(collect_list(struct(reading_date, level)), false), 1, {level_days})"
    return (
        lookup(device_days, weather, _SITE_DAY_KEY)
        .selectExpr("*", "log_current - weather AS level")
        .groupBy(*_DEVICE_KEY)
        .agg(
            expr(f"sort_array({latest}.level) AS levels"),
            expr("max_by(log_strings, reading_date) AS log_strings"),
            expr("sum(amps) AS amps"),
            expr("sum(cases) AS cases"),
        )
        .selectExpr(
            *_DEVICE_KEY,
            f"{sorted_array_median('levels')} AS level",
            "log_strings",
            "amps",
            "cases",
        )
    )


def _with_device_level(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``level`` and ``plain_guess``. An unseen device's level comes from its string count."""
    ((per_string_level, fleet_level, fleet_mean),) = devices.selectExpr(
        "avg(level - log_strings)", "avg(level)", "sum(amps) / sum(cases)"
    ).collect()
    device_stats = devices.selectExpr(
        *_DEVICE_KEY, "level AS own_level", "amps / cases AS own_mean"
    )
    estimates = {
        "level": coalesce(
            "own_level", col("log_strings") + per_string_level, lit(fleet_level)
        ),
        "plain_guess": coalesce("own_mean", lit(fleet_mean)),
    }
    return (
        lookup(readings, device_stats, _DEVICE_KEY)
        .withColumns(estimates)
        .filter("level IS NOT NULL")
    )


def _with_peer_weather_effect(
    readings: DataFrame, peers: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the mean residual of known devices with the same ``keys`` but a different ``hw_id``."""
    residuals = peers.filter("own_level IS NOT NULL").selectExpr(
        *keys,
        "hw_id",
        f"rint((log_current - own_level) * {_QUANTIZATION_STEPS}) AS swing",
    )
    device_totals = residuals.groupBy(*keys, "hw_id").agg(
        expr("sum(swing) AS own_sum"), expr("count(*) AS own_count")
    )
    group_totals = residuals.groupBy(*keys).agg(
        expr("sum(swing) AS all_sum"), expr("count(*) AS all_count")
    )
    peer_mean = f"try_divide(all_sum - coalesce(own_sum, 0), all_count - coalesce(own_count, 0)) / {_QUANTIZATION_STEPS}"
    return lookup(
        lookup(readings, device_totals, [*keys, "hw_id"]), group_totals, keys
    ).selectExpr(*readings.columns, f"{peer_mean} AS {output_col}")
