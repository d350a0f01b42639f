"""Detect inverter-level and logger faults that string comparisons cannot reveal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead

from sunsift.functions.channels import per_tracker
from sunsift.functions.sql_text import sql_call, round4, total
from sunsift.functions.text import name_key
from sunsift.operators.joins import lookup
from sunsift.operators.large_groups import exact_medians
from sunsift.operators.names import with_design
from sunsift.operators.ranking import first_per_key
from sunsift.operators.strings import (
    INVERTER_WINDOW,
    deduplicate_inverter_days,
    aggregate_consecutive_days,
)
from sunsift.schemas import CHANNELS, CURRENTS, INVERTER_COLUMNS, READING_KEY, READINGS
from sunsift.workspace import checkpoint

MIN_PEERS = 3
LOW_PERCENT_OF_MEDIAN = 90


def find_outages(validated: DataFrame) -> DataFrame:
    """Find consecutive days with no inverter current, and count those when the site produced."""
    site_day_key = ["site_name", "reading_date"]
    max_current_sql = sql_call("greatest", CURRENTS)
    outage_days = (
        validated.filter(f"{max_current_sql} <= 0").select(*READING_KEY).distinct()
    )
    producing_site_days = (
        validated.filter(f"{max_current_sql} > 0")
        .groupBy(*site_day_key)
        .agg(expr("true AS site_producing"))
    )
    return aggregate_consecutive_days(
        lookup(outage_days, producing_site_days, site_day_key),
        INVERTER_COLUMNS,
        "int(count(site_producing)) AS days_site_producing",
    )


def compute_peer_deviations(
    validated: DataFrame, inverter_aliases: DataFrame, rulebook: DataFrame
) -> DataFrame:
    """Compare each reading's power per installed kW with its site's daily median."""
    site_day_key = ["site_id", "reading_date"]
    is_valid_sql = "idc_{n} IS NOT NULL AND vdc_{n} IS NOT NULL AND dc_load_kw_{n} > 0"
    watts_sql = total(
        per_tracker(f"IF({is_valid_sql}, double(idc_{{n}}) * double(vdc_{{n}}), 0)")
    )
    installed_kw_sql = total(
        per_tracker(f"IF({is_valid_sql}, double(dc_load_kw_{{n}}), 0)")
    )
    load_ratios = checkpoint(
        with_design(validated, inverter_aliases, rulebook, ["dc_load_kw"])
        .filter(" OR ".join(per_tracker(is_valid_sql)))
        .selectExpr(
            "validated_id",
            *site_day_key,
            f"{watts_sql} / 1000 / {installed_kw_sql} AS load_ratio",
        )
    )
    site_medians = (
        exact_medians(load_ratios, site_day_key, "load_ratio", "validated_id")
        .toDF(*site_day_key, "peers", "site_median")
        .filter(f"peers >= {MIN_PEERS} AND site_median > 0")
    )
    return (
        lookup(load_ratios, site_medians, site_day_key, "inner")
        .selectExpr(
            *load_ratios.columns,
            "peers",
            "site_median",
            "100 * load_ratio / site_median AS percent_of_median",
        )
        .selectExpr(
            "*", f"{round4('percent_of_median')} <= {LOW_PERCENT_OF_MEDIAN} AS is_low"
        )
    )


def reporting_gaps(validated: DataFrame) -> DataFrame:
    """Find missing date ranges per device, from its first reading to the table's latest date."""
    device_window = Window.partitionBy("site_id", "hw_id").orderBy("reading_date")
    return (
        validated.filter(
            f"site_id IS NOT NULL AND {sql_call('coalesce', READINGS)} IS NOT NULL"
        )
        .select("site_id", "hw_id", "reading_date")
        .distinct()
        .withColumn("next_date", lead("reading_date").over(device_window))
        .withColumn("horizon", validated.select(F.max("reading_date")).scalar())
        .selectExpr("*", "coalesce(date_sub(next_date, 1), horizon) AS last_missing")
        .filter("last_missing > reading_date")
        .selectExpr(
            "site_id",
            "hw_id",
            "date_add(reading_date, 1) AS first_missing",
            "last_missing",
            "datediff(last_missing, reading_date) AS days",
            "next_date IS NULL AS still_missing",
        )
    )


def stuck_readings(validated: DataFrame, min_days: int = 3) -> DataFrame:
    """Find consecutive days with identical logger values, unless all values are null or zero."""
    if min_days < 2:
        raise ValueError("It takes at least two days to repeat a value.")
    channels_sql = sql_call("struct", CHANNELS)
    unchanged_days = (
        deduplicate_inverter_days(validated, CHANNELS)
        .filter(" OR ".join(f"{name} != 0" for name in CHANNELS))
        .selectExpr(*READING_KEY, f"{channels_sql} AS channels")
        .selectExpr(
            *READING_KEY,
            f"datediff(reading_date, lag(reading_date) OVER ({INVERTER_WINDOW})) = 1"
            f" AND channels = lag(channels) OVER ({INVERTER_WINDOW}) AS repeats_yesterday",
        )
        .filter("repeats_yesterday")
    )
    return (
        aggregate_consecutive_days(unchanged_days, INVERTER_COLUMNS)
        .selectExpr(
            *INVERTER_COLUMNS,
            "date_sub(first_date, 1) AS first_date",
            "last_date",
            "days + 1 AS days",
        )
        .filter(f"days >= {min_days}")
    )


def device_history(validated: DataFrame) -> DataFrame:
    """Build the device assignment history, with date ranges, for each inverter position."""
    position_key = ["site_id", "inverter_key"]
    window_sql = f"OVER (PARTITION BY {', '.join(position_key)} ORDER BY reading_date)"
    keyed_readings = validated.dropna(subset="site_id").withColumn(
        "inverter_key", name_key("inverter_name")
    )
    return (
        first_per_key(
            keyed_readings, [*position_key, "reading_date"], [desc("validated_id")]
        )
        .selectExpr(
            *position_key,
            "reading_date",
            "hw_id",
            f"lag(hw_id) {window_sql} AS before",
            f"lead(reading_date) {window_sql} IS NULL AS is_last",
        )
        .selectExpr(
            "*",
            f"max(IF(hw_id = before, NULL, reading_date)) {window_sql} AS first_date",
        )
        .groupBy(*position_key, "first_date")
        .agg(
            expr("max(reading_date) AS last_date"),
            expr("min(hw_id) AS hw_id"),
            expr("count(*) AS days_reported"),
            expr("min_by(before, reading_date) AS previous_hw_id"),
            expr("any(is_last) AS is_current"),
        )
    )
