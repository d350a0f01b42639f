"""Audit staged and stored readings for issues not covered by the six validation checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from sunsift.functions.channels import CURRENT, FIXED_POINT_SCALE, VOLTAGE, ticks
from sunsift.functions.sql_text import sql_call, count_true, total
from sunsift.functions.text import name_key
from sunsift.operators.checks import ERROR, SITE_NOT_FOUND
from sunsift.operators.joins import lookup, filter_to_range
from sunsift.operators.names import with_inverter_key, with_site
from sunsift.operators.ranking import first_per_key
from sunsift.schemas import (
    CURRENTS,
    FILE_ROW_KEY,
    PAYLOAD_TYPES,
    READING_KEY,
    READINGS,
    INGESTION_ORDER,
    VOLTAGES,
)
from sunsift.workspace import checkpoint

# Allowed error in a reported total: absolute tolerance (amperes or volts) plus relative tolerance.
TOLERANCE_UNITS = 0.05
TOLERANCE_PERCENT = 1

_READINGS_STRUCT_SQL = sql_call("struct", READINGS)


def find_channel_total_mismatches(staged: DataFrame) -> DataFrame:
    """Find rows whose reported total current or mean voltage does not match their channels.

    The comparison cross-multiplies fixed-point integers, so it is exact at the tolerance boundary.
    """
    current_count_sql = count_true(f"{name} IS NOT NULL" for name in CURRENTS)
    voltage_count_sql = count_true(f"{name} != 0" for name in VOLTAGES)
    unpivot_sql = f"""stack(2,
        '{CURRENT}', idc_total, bigint({total(map(ticks, CURRENTS))}), {current_count_sql},
        '{VOLTAGE}', vdc_avg, bigint({total(map(ticks, VOLTAGES))}), {voltage_count_sql}
    ) AS (measurement_type, reported, channel_sum, channels)"""
    abs_diff_sql = f"abs(bigint({ticks('reported')}) * divisor - channel_sum)"
    abs_tolerance = round(TOLERANCE_UNITS * FIXED_POINT_SCALE)
    return (
        staged.selectExpr("staging_id", unpivot_sql)
        .selectExpr("*", f"IF(measurement_type = '{CURRENT}', 1, channels) AS divisor")
        .filter("channels > 0")
        .filter(
            f"({abs_diff_sql} - {abs_tolerance} * divisor) * 100 > abs(channel_sum) * {TOLERANCE_PERCENT}"
        )
        .selectExpr(
            "staging_id",
            "measurement_type",
            "reported",
            f"channel_sum / (divisor * {FIXED_POINT_SCALE}) AS from_channels",
            "channels",
        )
    )


def duplicate_reading_keys(staged: DataFrame) -> DataFrame:
    """Find duplicate reading keys in staging, and count their uploads and distinct versions.

    Duplicate keys are identified first, so the two distinct counts run only on their rows.
    """
    keyed_readings = staged.dropna(subset=READING_KEY)
    duplicate_keys = (
        keyed_readings.groupBy(*READING_KEY).count().filter("count > 1").drop("count")
    )
    return (
        lookup(keyed_readings, duplicate_keys, READING_KEY, "left_semi")
        .groupBy(*READING_KEY)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT struct(upload_id)) AS upload_count"),
            expr(f"count(DISTINCT {_READINGS_STRUCT_SQL}) AS version_count"),
        )
        .selectExpr(
            *READING_KEY,
            "row_count",
            "upload_count",
            "row_count > upload_count AS repeated_in_upload",
            "version_count",
        )
    )


def count_null_keys(staged: DataFrame) -> DataFrame:
    """Count null and blank values per upload and key column, with the first affected row."""

    def build_column_stats_sql(column: str) -> str:
        is_blank_sql = (
            f"trim({column}) = ''" if PAYLOAD_TYPES[column] == "string" else "false"
        )
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS row_count,
            count_if({column} IS NULL) AS null_rows,
            count_if({is_blank_sql}) AS blank_rows,
            min(IF({column} IS NULL OR {is_blank_sql}, row_no, NULL)) AS first_row_no
        )"""

    column_stats = expr(
        f"{sql_call('array', map(build_column_stats_sql, READING_KEY))} AS tallies"
    )
    return (
        staged.groupBy("upload_id")
        .agg(column_stats)
        .selectExpr("upload_id", "inline(tallies)")
    )


def reconcile_history(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile each staged upload against the raw history, row by row."""

    def deduplicate_payloads(
        df: DataFrame, id_column: str, payload_alias: str
    ) -> DataFrame:
        deduplicated = first_per_key(
            df.dropna(subset=FILE_ROW_KEY), FILE_ROW_KEY, [id_column]
        )
        return deduplicated.selectExpr(
            *FILE_ROW_KEY, f"{sql_call('struct', PAYLOAD_TYPES)} AS {payload_alias}"
        )

    history_payloads = deduplicate_payloads(
        filter_to_range(history, staged, "upload_id"), "raw_history_id", "copy"
    )
    return (
        deduplicate_payloads(staged, "staging_id", "original")
        .join(history_payloads, list(FILE_ROW_KEY), "full")
        .groupBy("upload_id")
        .agg(
            expr("count_if(copy IS NULL) AS only_staging"),
            expr("count_if(original IS NULL) AS only_history"),
            expr("count_if(original = copy) AS equal_rows"),
            expr("count_if(original != copy) AS different_rows"),
        )
        .filter("only_staging + equal_rows + different_rows > 0")
        .selectExpr("*", "only_staging + different_rows = 0 AS fully_copied")
    )


def resend_changes(staged: DataFrame, validated: DataFrame) -> DataFrame:
    """Return each validated value that differs in the latest staged row with the same key."""
    keyed_readings = staged.dropna(subset=["upload_id", *READING_KEY])
    latest_readings = first_per_key(
        keyed_readings, READING_KEY, [desc(name) for name in INGESTION_ORDER]
    )
    value_pairs = (
        f"struct('{name}' AS column_name, old.{name} AS old_value, new.{name} AS new_value)"
        for name in READINGS
    )
    return (
        validated.alias("old")
        .join(latest_readings.alias("new"), list(READING_KEY))
        .selectExpr(
            "validated_id",
            "staging_id",
            "upload_id",
            f"inline({sql_call('array', value_pairs)})",
        )
        .filter("NOT old_value <=> new_value")
        .select(
            "validated_id",
            "column_name",
            "staging_id",
            "upload_id",
            "old_value",
            "new_value",
        )
    )


def find_spelling_duplicates(
    validated: DataFrame, inverter_aliases: DataFrame
) -> DataFrame:
    """Find validated rows that duplicate a newer row's inverter and day under another spelling."""
    dedup_key = ["site_id", "device_key", "inverter_key", "reading_date"]
    normalized = (
        with_inverter_key(validated.filter("site_id IS NOT NULL"), inverter_aliases)
        .withColumn("device_key", name_key("hw_id"))
        .selectExpr(
            *dedup_key,
            "validated_id",
            "source_upload_id",
            f"{_READINGS_STRUCT_SQL} AS readings",
        )
    )
    duplicate_keys = (
        normalized.groupBy(*dedup_key).count().filter("count > 1").drop("count")
    )
    duplicate_rows = checkpoint(
        lookup(normalized, duplicate_keys, dedup_key, "left_semi")
    )
    latest_rows = first_per_key(
        duplicate_rows, dedup_key, [desc("source_upload_id"), desc("validated_id")]
    )
    latest_rows = latest_rows.selectExpr(
        *dedup_key, "validated_id AS kept_validated_id", "readings AS kept_readings"
    )
    return (
        lookup(duplicate_rows, latest_rows, dedup_key)
        .filter("validated_id != kept_validated_id")
        .selectExpr(
            "validated_id",
            "kept_validated_id",
            "site_id",
            "inverter_key",
            "reading_date",
            "readings != kept_readings AS readings_differ",
        )
    )


def find_recoverable_rows(
    history: DataFrame,
    issues: DataFrame,
    validated: DataFrame,
    sites: DataFrame,
    site_aliases: DataFrame,
) -> DataFrame:
    """Find history rows whose only error was an unknown site that now resolves.

    Rows whose reading key is already in ``validated`` are excluded.
    """
    only_site_errors = (
        issues.filter(col("severity") == ERROR)
        .groupBy(*FILE_ROW_KEY)
        .agg(expr(f"every(issue_type = '{SITE_NOT_FOUND.issue_type}') AS only_site"))
        .filter("only_site")
    )
    keyed_history = history.dropna(subset=READING_KEY).select(
        "raw_history_id", *FILE_ROW_KEY, *READING_KEY
    )
    rejected = lookup(keyed_history, only_site_errors, FILE_ROW_KEY, "left_semi")
    resolved = with_site(rejected, sites, site_aliases).filter("site_id IS NOT NULL")
    recoverable = lookup(
        resolved, validated.select(*READING_KEY), READING_KEY, "left_anti"
    )
    return recoverable.select("raw_history_id", *FILE_ROW_KEY, "site_id", *READING_KEY)
