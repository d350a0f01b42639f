"""Queries for the operator dashboard pages: latest rows, filters and counters.

Each page is limited to a fixed number of rows before filters are applied. Filters and counters are
separate functions, so they work on either a page or a full table.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr

from sunsift.functions.channels import CURRENT, VOLTAGE
from sunsift.operators.checks import ERROR, WARNING
from sunsift.operators.merge import union_all
from sunsift.operators.monitoring import (
    MONITORING_COLUMNS,
    MONITORING_GROUP,
    MONITORING_KEY,
    compute_channel_means,
    label_strings,
    filter_monitorable_readings,
)
from sunsift.operators.ranking import top_n, with_global_position
from sunsift.plans.uploads import COMPLETED, FAILED
from sunsift.schemas import READING_KEY
from sunsift.sources.issue_export import EXPORT_COLUMNS
from sunsift.sources.literals import create_literal_df

UPLOADS_PAGE_SIZE = 100
MONITORING_PAGE_SIZE = 2000
ISSUES_PAGE_SIZE = 2000
VALIDATED_PAGE_SIZE = 500

ALL_TYPES = "All"

STRING_COUNTERS = {
    "total_strings": "count(*)",
    "anomalies": "count_if(is_anomaly)",
    "avg_deviation": "avg(deviation_percent)",
}


def get_uploads_page(
    uploads: DataFrame, page_size: int = UPLOADS_PAGE_SIZE
) -> DataFrame:
    """Return the latest uploads, each with the page's total, completed and failed counts."""
    return top_n(uploads, [desc("upload_id")], page_size).selectExpr(
        "upload_id",
        "position",
        "file_name",
        "file_type",
        "uploaded_by",
        "loaded_at",
        "status",
        "remarks",
        "count(*) OVER () AS shown_total",
        f"count_if(status = '{COMPLETED}') OVER () AS shown_completed",
        f"count_if(status = '{FAILED}') OVER () AS shown_failed",
    )


def get_monitoring_page(
    monitoring: DataFrame, page_size: int = MONITORING_PAGE_SIZE
) -> DataFrame:
    """Return the latest rows of a monitoring table."""
    sort_order = [desc(name) for name in MONITORING_KEY]
    return top_n(monitoring, sort_order, page_size).selectExpr(
        "position", *MONITORING_COLUMNS
    )


def get_staged_monitoring_page(
    staged: DataFrame, page_size: int = MONITORING_PAGE_SIZE
) -> DataFrame:
    """Compute :func:`get_monitoring_page` directly from staging without aggregating all of it.

    Every monitored upload and group yields at least one row, so only the latest ``page_size``
    uploads and groups are needed.
    """
    readings = filter_monitorable_readings(staged)
    latest_uploads = (
        readings.select("upload_id")
        .distinct()
        .orderBy(desc("upload_id"))
        .limit(page_size)
    )
    means = compute_channel_means(
        readings.join(broadcast(latest_uploads), "upload_id", "left_semi")
    )
    latest_groups = means.orderBy(*(desc(name) for name in MONITORING_GROUP)).limit(
        page_size
    )
    return get_monitoring_page(label_strings(latest_groups), page_size)


def get_issues_page(issues: DataFrame, page_size: int = ISSUES_PAGE_SIZE) -> DataFrame:
    """Return the latest issues."""
    return top_n(issues, [desc("issue_id")], page_size).selectExpr(
        "position", *EXPORT_COLUMNS
    )


def get_validated_page(
    validated: DataFrame, page_size: int = VALIDATED_PAGE_SIZE
) -> DataFrame:
    """Return the validated rows with the latest reading dates."""
    return top_n(
        validated, [desc("reading_date"), desc("validated_id")], page_size
    ).selectExpr(
        "validated_id",
        "position",
        *READING_KEY,
        "idc_total",
        "vdc_avg",
        "source_upload_id",
        "updated_at",
    )


def filter_monitoring(
    monitoring: DataFrame,
    site_name: str | None = None,
    measurement_type: str | None = None,
    anomalies_only: bool = False,
) -> DataFrame:
    """Return the monitoring rows that match the given filters."""
    return _apply_equality_filters(
        monitoring,
        site_name=site_name,
        measurement_type=measurement_type,
        is_anomaly=anomalies_only or None,
    )


def filter_issues(
    issues: DataFrame,
    upload_id: int | None = None,
    severity: str | None = None,
    issue_type: str | None = None,
) -> DataFrame:
    """Return the issues that match the given filters."""
    return _apply_equality_filters(
        issues, upload_id=upload_id, severity=severity, issue_type=issue_type
    )


def with_site_counters(page: DataFrame) -> DataFrame:
    """Add per-site counters to each row of a monitoring page."""
    site_window = Window.partitionBy("site_name")
    return page.withColumns(
        {name: expr(sql).over(site_window) for name, sql in STRING_COUNTERS.items()}
    )


def compute_monitoring_counters(monitoring: DataFrame) -> DataFrame:
    """Compute monitoring counters for all six combinations of the type and anomaly filters."""
    partial_counts = (
        monitoring.groupBy("site_name", "measurement_type", "is_anomaly")
        .agg(expr("count(*) AS strings"), expr("sum(deviation_percent) AS deviations"))
        .selectExpr(
            "*", f"explode(array('{ALL_TYPES}', measurement_type)) AS type_filter"
        )
        .selectExpr("*", "explode(array(false, true)) AS anomalies_only")
        .filter("is_anomaly OR NOT anomalies_only")
    )
    filter_combinations = create_literal_df(
        monitoring.sparkSession,
        list(product((ALL_TYPES, CURRENT, VOLTAGE), (False, True))),
        "type_filter string, anomalies_only boolean",
    )
    return (
        union_all([partial_counts, filter_combinations])
        .groupBy(*filter_combinations.columns)
        .agg(
            expr("coalesce(sum(strings), 0) AS total_strings"),
            expr("sum(IF(is_anomaly, strings, 0)) AS anomalies"),
            expr("count(DISTINCT site_name) AS sites_shown"),
            expr("sum(deviations) / sum(strings) AS avg_deviation"),
        )
    )


def compute_issue_counters(issues: DataFrame) -> DataFrame:
    """Compute issue counters per upload, plus a grand total row flagged with ``is_total``."""
    is_error = f"severity = '{ERROR}'"
    agg_exprs = [
        expr("count(*) AS total_issues"),
        expr(f"count_if({is_error}) AS errors"),
        expr(f"count_if(severity = '{WARNING}') AS warnings"),
        expr("count(DISTINCT issue_type) AS issue_types"),
        expr(
            f"count(DISTINCT upload_id, IF({is_error}, row_no, NULL)) AS rows_with_errors"
        ),
    ]
    by_upload = (
        issues.groupBy("upload_id").agg(*agg_exprs).selectExpr("false AS is_total", "*")
    )
    return by_upload.union(issues.agg(*agg_exprs).selectExpr("true", "NULL", "*"))


def get_filter_options(
    monitored: DataFrame, issues: DataFrame, page_size: int = ISSUES_PAGE_SIZE
) -> DataFrame:
    """Return each filter's ordered options: all monitored sites and the issues page's values."""
    site_names = (
        monitored.selectExpr("'site' AS facet", "site_name AS value")
        .filter("value != ''")
        .distinct()
    )
    site_options = with_global_position(site_names, ["value"]).withColumn(
        "position", col("position").cast("int")
    )
    sort_order = "IF(facet = 'upload_id', value, NULL) DESC, value"
    issue_options = (
        get_issues_page(issues, page_size)
        .selectExpr("string(upload_id) AS upload_id", "severity", "issue_type")
        .unpivot([], None, "facet", "value")
        .dropna()
        .distinct()
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY facet ORDER BY {sort_order}) AS position",
        )
    )
    return site_options.union(issue_options)


def _apply_equality_filters(df: DataFrame, **filters: object) -> DataFrame:
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df
