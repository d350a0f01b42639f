"""Queries for fault analysis, performance analysis and fitted models."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sunsift.analytics import inspections, inverters, sites, sketches, strings
from sunsift.models.behaviour import cluster_strings, describe_clusters
from sunsift.models.diagnosis import diagnose_faults
from sunsift.models.expected_current import predict_current
from sunsift.models.voltage_bands import compute_voltage_bands
from sunsift.models.weak_forecast import forecast_weak_strings
from sunsift.models.weather import adjust_for_weather
from sunsift.operators.merge import union_all
from sunsift.schemas import (
    HISTORY,
    INSPECTIONS,
    INVERTER_ALIASES,
    ISSUES,
    RULEBOOK,
    SITES,
    STAGING,
    VALIDATED,
)
from sunsift.sources.store import read_tables

log = logging.getLogger(__name__)

_DESIGN_QUERY_TABLES = (VALIDATED, INVERTER_ALIASES, RULEBOOK)


def weak_string_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find episodes in which a string is weak for at least three consecutive days."""
    return strings.find_weak_episodes(*read_tables(spark, folder, VALIDATED))


def worst_strings_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five strings per site by current lost on weak days."""
    return strings.rank_worst_strings(*read_tables(spark, folder, VALIDATED))


def category_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count day-over-day string transitions between anomaly categories."""
    return strings.category_transitions(*read_tables(spark, folder, VALIDATED))


def strings_down_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of strings down per tracker and the capacity lost."""
    return strings.estimate_strings_down(
        *read_tables(spark, folder, *_DESIGN_QUERY_TABLES)
    )


def string_baseline_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings that fall well below their string's recent baseline."""
    return strings.find_baseline_drops(*read_tables(spark, folder, VALIDATED))


def string_degradation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend to each string's deviation to detect gradual soiling or ageing."""
    return strings.fit_degradation_trends(*read_tables(spark, folder, VALIDATED))


def inverter_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which an entire inverter reports no current."""
    return inverters.find_outages(*read_tables(spark, folder, VALIDATED))


def inverter_peer_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each inverter's power per installed kW with its site's daily median."""
    return inverters.compute_peer_deviations(
        *read_tables(spark, folder, *_DESIGN_QUERY_TABLES)
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a device has no validated data."""
    return inverters.reporting_gaps(*read_tables(spark, folder, VALIDATED))


def stuck_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find loggers that report identical values on consecutive days."""
    return inverters.stuck_readings(*read_tables(spark, folder, VALIDATED))


def device_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history of devices installed at each inverter position."""
    return inverters.device_history(*read_tables(spark, folder, VALIDATED))


def manufacturer_anomaly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the weak-string rate by module manufacturer and commissioning year."""
    return sites.roll_up_by_manufacturer(*read_tables(spark, folder, VALIDATED, SITES))


def approx_deviation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of string deviation across the fleet."""
    return sketches.estimate_deviation_quantiles(*read_tables(spark, folder, VALIDATED))


def approx_reporting_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of reporting devices per day, week and month."""
    return sketches.estimate_distinct_devices(
        union_all(read_tables(spark, folder, STAGING, HISTORY))
    )


def approx_frequent_issue_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Find the sites that account for a large share of each issue type."""
    return sketches.find_frequent_issue_sites(*read_tables(spark, folder, ISSUES))


def voltage_band_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each tracker's normal voltage band to suggest values for missing rule limits."""
    return compute_voltage_bands(*read_tables(spark, folder, VALIDATED))


def weather_adjusted_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reading with the value expected for its device and the day's weather."""
    return adjust_for_weather(*read_tables(spark, folder, VALIDATED))


def expected_current_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each inverter's current for the last 14 days."""
    result = predict_current(*read_tables(spark, folder, *_DESIGN_QUERY_TABLES))
    log.info(
        "Held-out median error: %s A; by the device's mean: %s A.",
        result.error,
        result.plain_error,
    )
    return result.predictions


def weak_string_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predict, for each of the last 14 days, the probability a string is weak three days later."""
    result = forecast_weak_strings(*read_tables(spark, folder, VALIDATED))
    log.info(
        "Held-out squared error: %s; assuming no change: %s.",
        result.error,
        result.plain_error,
    )
    return result.predictions


def string_behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group strings into four clusters by the mean and variability of their deviation."""
    clustered = cluster_strings(*read_tables(spark, folder, VALIDATED))
    for cluster in sorted(describe_clusters(clustered).collect()):
        log.info("Cluster %d: %d strings, mean deviation %.2f, spread %.2f.", *cluster)
    return clustered


def fault_cause_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnose the likely cause of each weak-string episode, with supporting evidence."""
    return diagnose_faults(*read_tables(spark, folder, *_DESIGN_QUERY_TABLES))


def diagnosis_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Count each combination of diagnosed cause and field inspection finding."""
    reports, *tables = read_tables(spark, folder, INSPECTIONS, *_DESIGN_QUERY_TABLES)
    return inspections.score_diagnoses(diagnose_faults(*tables), reports)


def weak_threshold_review(spark: SparkSession, folder: str) -> DataFrame:
    """Count detected faults and false positives at alternative weak-string thresholds."""
    return inspections.evaluate_thresholds(
        *read_tables(spark, folder, VALIDATED, INSPECTIONS)
    )
