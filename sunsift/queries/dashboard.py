"""Queries for the dashboard's pages, counters and export, using the most common operator filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunsift.dashboard import pages, screens, trends
from sunsift.functions.channels import CURRENT
from sunsift.operators.checks import ERROR
from sunsift.operators.daily_sheets import clean_daily_sheets
from sunsift.operators.monitoring import (
    build_string_monitoring,
    filter_monitorable_readings,
)
from sunsift.plans.derived_tables import (
    rebuild_monitoring,
    rebuild_site_health,
    update_monitoring,
)
from sunsift.schemas import DAILY_SHEETS, ISSUES, SITES, STAGING, UPLOADS, VALIDATED
from sunsift.sources.issue_export import export_issues, read_issue_export
from sunsift.sources.store import Store, read_tables
from sunsift.workspace import new_scratch_path


def recent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 100 uploads, with counts of how many completed and failed."""
    return pages.get_uploads_page(*read_tables(spark, folder, UPLOADS))


def monitoring_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the anomalous current measurements among the latest 2000 monitoring rows."""
    page = pages.get_staged_monitoring_page(*read_tables(spark, folder, STAGING))
    return pages.filter_monitoring(page, measurement_type=CURRENT, anomalies_only=True)


def stored_monitoring_page(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the pending files and return the stored page's currents with per-site counters."""
    source = Store(spark, folder)
    store = source.working_copy([STAGING])
    rebuild_monitoring(store, keep_superseded=True)
    update_monitoring(store, clean_daily_sheets(source.read(DAILY_SHEETS)))
    return pages.with_site_counters(
        screens.build_monitoring_screen(store, measurement_type=CURRENT).rows
    )


def monitoring_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monitoring counters over all staged strings for each filter combination."""
    return pages.compute_monitoring_counters(
        build_string_monitoring(*read_tables(spark, folder, STAGING))
    )


def monitoring_view_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counters over the monitoring page's 2000 rows for each filter combination."""
    page = pages.get_staged_monitoring_page(*read_tables(spark, folder, STAGING))
    return pages.compute_monitoring_counters(page)


def issues_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the errors among the latest 2000 stored issues."""
    return pages.filter_issues(
        pages.get_issues_page(*read_tables(spark, folder, ISSUES)), severity=ERROR
    )


def issue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored issues, errors, warnings and issue types, per upload and overall."""
    return pages.compute_issue_counters(*read_tables(spark, folder, ISSUES))


def issues_view_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute counters over the issues page's 2000 rows, per upload and overall."""
    return pages.compute_issue_counters(
        pages.get_issues_page(*read_tables(spark, folder, ISSUES))
    )


def export_issues_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all stored errors to CSV and return the rows read back from the export."""
    path = new_scratch_path(spark, "issues")
    export_issues(
        pages.filter_issues(*read_tables(spark, folder, ISSUES), severity=ERROR), path
    )
    return read_issue_export(spark, path)


def filter_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted options for each dashboard filter."""
    staged, issues = read_tables(spark, folder, STAGING, ISSUES)
    return pages.get_filter_options(filter_monitorable_readings(staged), issues)


def validated_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 500 validated rows."""
    return pages.get_validated_page(*read_tables(spark, folder, VALIDATED))


def issue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Count issues per day and type, with a rolling seven-day total and the prior week's total."""
    return trends.issue_trend(*read_tables(spark, folder, ISSUES))


def site_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's delay in days from reading date to first arrival."""
    return trends.compute_delivery_delays(*read_tables(spark, folder, STAGING, UPLOADS))


def site_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Build the site-by-day table of inverters, weak strings, mean deviation and DC power."""
    return rebuild_site_health(Store(spark, folder).working_copy([VALIDATED, SITES]))
