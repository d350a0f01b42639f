"""Operator dashboard screens over the stored tables, with filters, counters and display names."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from sunsift.dashboard import pages
from sunsift.operators.checks import ERROR, WARNING
from sunsift.operators.joins import filter_to_range
from sunsift.plans.uploads import COMPLETED, FAILED
from sunsift.schemas import ISSUES, MONITORING, UPLOADS, VALIDATED
from sunsift.sources.store import Snapshot
from sunsift.workspace import checkpoint

# Display name overrides. All other column names are converted to title case.
_DISPLAY_NAMES = {
    "upload_id": "Upload ID",
    "issue_id": "Issue ID",
    "file_type": "Type",
    "loaded_at": "Uploaded At",
    "site_name": "Site",
    "hw_id": "HW ID",
    "inverter_name": "Inverter",
    "reading_date": "Date",
    "mppt_no": "MPPT",
    "string_number": "String No",
    "measurement_type": "Type",
    "deviation_percent": "Deviation %",
    "is_anomaly": "Anomaly?",
    "current_category": "Category",
    "created_at": "Recorded At",
}


class Screen(NamedTuple):
    """A page's filtered rows, newest first, and a single-row summary of them."""

    rows: DataFrame
    counters: DataFrame


def build_uploads_screen(snapshot: Snapshot) -> Screen:
    page = pages.get_uploads_page(snapshot.read(UPLOADS))
    return _build_screen(
        page.drop("shown_total", "shown_completed", "shown_failed"),
        "count(*) AS total_uploads",
        f"count_if(status = '{COMPLETED}') AS completed",
        f"count_if(status = '{FAILED}') AS failed",
    )


def build_monitoring_screen(
    snapshot: Snapshot,
    site_name: str | None = None,
    measurement_type: str | None = None,
    anomalies_only: bool = False,
) -> Screen:
    """Build the screen from the stored monitoring table, which is retained after staging is purged.

    The page's upload range is found first by reading only ``upload_id``, so that predicate pushdown
    lets the Parquet scan skip older rows.
    """
    monitoring = snapshot.read(MONITORING)
    latest_ids = (
        monitoring.select("upload_id")
        .orderBy(desc("upload_id"))
        .limit(pages.MONITORING_PAGE_SIZE)
    )
    page = pages.get_monitoring_page(
        filter_to_range(monitoring, latest_ids, "upload_id")
    ).drop("raw_site_id")
    return _build_screen(
        pages.filter_monitoring(page, site_name, measurement_type, anomalies_only),
        *(f"round({sql}, 2) AS {name}" for name, sql in pages.STRING_COUNTERS.items()),
        "count(DISTINCT site_name) AS sites_shown",
    )


def list_monitored_sites(snapshot: Snapshot) -> DataFrame:
    """Return the site filter options from the full monitoring table, sorted by name."""
    return snapshot.read(MONITORING).select("site_name").distinct().orderBy("site_name")


def build_issues_screen(
    snapshot: Snapshot,
    upload_id: int | None = None,
    severity: str | None = None,
    issue_type: str | None = None,
) -> Screen:
    page = pages.get_issues_page(snapshot.read(ISSUES))
    return _build_screen(
        pages.filter_issues(page, upload_id, severity, issue_type),
        "count(*) AS total_issues",
        f"count_if(severity = '{ERROR}') AS errors",
        f"count_if(severity = '{WARNING}') AS warnings",
        "count(DISTINCT issue_type) AS issue_types",
    )


def build_validated_screen(snapshot: Snapshot) -> Screen:
    return _build_screen(
        pages.get_validated_page(snapshot.read(VALIDATED)), "count(*) AS rows_shown"
    )


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename columns to their human-readable display names."""
    return df.toDF(
        *(
            _DISPLAY_NAMES.get(name, name.replace("_", " ").title())
            for name in df.columns
        )
    )


def _build_screen(df: DataFrame, *agg_exprs: str) -> Screen:
    df = checkpoint(df)
    return Screen(df.orderBy("position"), df.selectExpr(*agg_exprs))
