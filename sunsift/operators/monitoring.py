"""String monitoring: compare each PV string with the best-performing string on its inverter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from sunsift.functions.channels import (
    CURRENT,
    FIXED_POINT_SCALE,
    VOLTAGE,
    VOLTAGE_CATEGORY,
    WEAK_CURRENT_THRESHOLD,
    WEAK_VOLTAGE_THRESHOLD,
    current_category,
    percent_deviation,
    ticks,
)
from sunsift.functions.sql_text import any_null, sql_call, round4
from sunsift.operators.partitioning import rebalance_and_sort_by_day
from sunsift.operators.sieve import build_duplicate_bloom_filter, split_by_bloom_filter
from sunsift.schemas import CHANNELS, CURRENTS, READING_KEY, TRACKERS, VOLTAGES

# Grouping key for one inverter-day within an upload.
MONITORING_GROUP = ("upload_id", "raw_site_id", *READING_KEY)
MONITORING_KEY = (*MONITORING_GROUP, "string_number", "measurement_type")
MONITORING_COLUMNS = (
    *MONITORING_KEY,
    "avg_value",
    "max_current",
    "max_voltage",
    "deviation_percent",
    "is_anomaly",
    "current_category",
)


def build_string_monitoring(readings: DataFrame) -> DataFrame:
    """Build one labelled row per upload, inverter, day, string and measurement type.

    Rows stay in wide format through the only shuffle. Channel maxima are then computed per row,
    and the twelve channels are unpivoted last.
    """
    return label_strings(compute_channel_means(readings))


def build_monitoring_by_day(readings: DataFrame) -> DataFrame:
    """Build :func:`build_string_monitoring` rows for writing, shuffling single-row groups once."""
    singletons, possible_duplicates = _split_singleton_groups(readings)
    return label_strings_by_day(
        compute_channel_means(possible_duplicates).union(_convert_to_ticks(singletons))
    )


def filter_monitorable_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a complete grouping key and at least one non-null channel."""
    required = [*MONITORING_GROUP, sql_call("coalesce", CHANNELS)]
    return readings.filter(f"NOT {any_null(required)}")


def count_strings(readings: DataFrame) -> DataFrame:
    """Count each group's monitoring rows as ``strings`` without building them.

    Each reading is reduced to a bitmask of non-null channels. Only readings that may share a group
    are aggregated.
    """
    mask_expr = " | ".join(
        f"IF({name} IS NULL, 0, {1 << i})" for i, name in enumerate(CHANNELS)
    )
    channel_masks = filter_monitorable_readings(readings).selectExpr(
        *MONITORING_GROUP, f"{mask_expr} AS filled"
    )
    singletons, possible_duplicates = _split_singleton_groups(channel_masks)
    merged = possible_duplicates.groupBy(*MONITORING_GROUP).agg(
        expr("bit_or(filled) AS filled")
    )
    return merged.union(singletons).selectExpr(
        *MONITORING_GROUP, "bit_count(filled) AS strings"
    )


def compute_channel_means(readings: DataFrame) -> DataFrame:
    """Compute the mean of each channel per group, in fixed-point ticks."""
    return _aggregate_channels(_convert_to_ticks(readings), "avg({0}) AS {0}")


def compute_channel_sums(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per group: ``<channel>_sum`` in ticks and ``<channel>_count``."""
    singletons, possible_duplicates = map(
        _convert_to_ticks, _split_singleton_groups(readings)
    )
    sums = _aggregate_channels(
        possible_duplicates, "sum({0}) AS {0}_sum", "count({0}) AS {0}_count"
    )
    return sums.union(_project_channels(singletons, "{0}", "bigint({0} IS NOT NULL)"))


def compute_means_from_sums(sums: DataFrame) -> DataFrame:
    """Merge :func:`compute_channel_sums` batches into the :func:`compute_channel_means` result."""
    singletons, possible_duplicates = _split_singleton_groups(sums)
    means = _aggregate_channels(
        possible_duplicates, "try_divide(sum({0}_sum), sum({0}_count)) AS {0}"
    )
    return means.union(_project_channels(singletons, "try_divide({0}_sum, {0}_count)"))


def label_strings(means: DataFrame) -> DataFrame:
    """Unpivot :func:`compute_channel_means` output and add each string's deviation and labels."""
    return _add_anomaly_labels(
        _with_channel_maxima(means).selectExpr(
            "*", "posexplode_outer(means) AS (channel, mean)"
        )
    )


def label_strings_by_day(means: DataFrame) -> DataFrame:
    """Build :func:`label_strings` rows for writing, rebalanced and sorted by day before unpivoting.

    A cross join with the channel indices preserves the sort order. With a generator such as
    ``posexplode``, Spark would sort again on twelve times as many rows.
    """
    channels = means.sparkSession.range(0, len(CHANNELS), 1, 1).selectExpr(
        "int(id) AS channel"
    )
    channel_rows = rebalance_and_sort_by_day(_with_channel_maxima(means)).crossJoin(
        broadcast(channels)
    )
    return _add_anomaly_labels(channel_rows.selectExpr("*", "means[channel] AS mean"))


def _with_channel_maxima(means: DataFrame) -> DataFrame:
    return means.selectExpr(
        *MONITORING_GROUP,
        f"{sql_call('array', CHANNELS)} AS means",
        f"{sql_call('greatest', CURRENTS)} AS best_current",
        f"{sql_call('greatest', VOLTAGES)} AS best_voltage",
    )


def _add_anomaly_labels(channel_rows: DataFrame) -> DataFrame:
    is_current = f"channel < {len(TRACKERS)}"
    max_value = f"IF({is_current}, best_current, best_voltage)"
    return (
        channel_rows.filter("mean IS NOT NULL")
        .selectExpr(
            "*", f"{round4(percent_deviation('mean', max_value))} AS deviation_percent"
        )
        .selectExpr(
            *MONITORING_GROUP,
            f"channel % {len(TRACKERS)} + 1 AS string_number",
            f"IF({is_current}, '{CURRENT}', '{VOLTAGE}') AS measurement_type",
            f"mean / {FIXED_POINT_SCALE} AS avg_value",
            f"best_current / {FIXED_POINT_SCALE} AS max_current",
            f"best_voltage / {FIXED_POINT_SCALE} AS max_voltage",
            "deviation_percent",
            f"deviation_percent <= IF({is_current}, {WEAK_CURRENT_THRESHOLD}, {WEAK_VOLTAGE_THRESHOLD}) AS is_anomaly",
            f"IF({is_current}, {current_category('deviation_percent')}, '{VOLTAGE_CATEGORY}')"
            " AS current_category",
        )
    )


def _convert_to_ticks(readings: DataFrame) -> DataFrame:
    channel_exprs = (f"{ticks(name)} AS {name}" for name in CHANNELS)
    return filter_monitorable_readings(readings).selectExpr(
        *MONITORING_GROUP, *channel_exprs
    )


def _split_singleton_groups(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into known single-row groups (no aggregation needed) and possible duplicates."""
    return split_by_bloom_filter(
        df, MONITORING_GROUP, build_duplicate_bloom_filter(df, MONITORING_GROUP)
    )


def _project_channels(df: DataFrame, *templates: str) -> DataFrame:
    channel_exprs = (
        template.format(name) for name in CHANNELS for template in templates
    )
    return df.selectExpr(*MONITORING_GROUP, *channel_exprs)


def _aggregate_channels(df: DataFrame, *templates: str) -> DataFrame:
    agg_exprs = (
        expr(template.format(name)) for name in CHANNELS for template in templates
    )
    return df.groupBy(*MONITORING_GROUP).agg(*agg_exprs)
