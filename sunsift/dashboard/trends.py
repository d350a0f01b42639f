"""Data quality trends and delivery delays for the manager dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from sunsift.functions.text import name_key
from sunsift.functions.times import to_utc_date
from sunsift.operators.checks import ERROR, WARNING
from sunsift.operators.joins import lookup

LATE_AFTER_DAYS = 7


def issue_trend(issues: DataFrame) -> DataFrame:
    """Count issues per UTC day and type, with rolling totals for the last and prior seven days."""

    def rolling_sum_sql(start_days_ago: int, end_days_ago: int) -> str:
        window_frame = (
            f"RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING"
        )
        window_spec = "PARTITION BY issue_type ORDER BY unix_date(issue_date)"
        return f"coalesce(sum(issues) OVER ({window_spec} {window_frame}), 0)"

    return (
        issues.filter("created_at IS NOT NULL")
        .groupBy(to_utc_date("created_at").alias("issue_date"), "issue_type")
        .agg(
            expr("count(*) AS issues"),
            expr(f"count_if(severity = '{ERROR}') AS errors"),
            expr(f"count_if(severity = '{WARNING}') AS warnings"),
            count_distinct(name_key("site_name")).alias("sites_affected"),
        )
        .selectExpr(
            "*",
            f"{rolling_sum_sql(6, 0)} AS issues_7d",
            f"{rolling_sum_sql(13, 7)} AS issues_prior_7d",
        )
    )


def compute_delivery_delays(
    staged: DataFrame, uploads: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize each site's delay in days between a reading date and its first upload."""
    arrivals = uploads.filter("loaded_at IS NOT NULL").select(
        "upload_id", to_utc_date("loaded_at").alias("arrival")
    )
    reading_dates = staged.select(
        "upload_id", name_key("site_name").alias("site_key"), "reading_date"
    ).dropna()
    return (
        lookup(reading_dates.distinct(), arrivals, ["upload_id"], "inner")
        .groupBy("site_key", "reading_date")
        .agg(expr("datediff(min(arrival), reading_date) AS delay"))
        .groupBy("site_key")
        .agg(
            expr("count(*) AS days_delivered"),
            expr("median(delay) AS median_delay"),
            expr("max(delay) AS max_delay"),
            expr(f"count_if(delay > {late_after_days}) AS late_days"),
        )
    )
