"""Queries that replay a table through a streaming job and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunsift.operators.checks import ISSUE_COLUMNS
from sunsift.operators.monitoring import MONITORING_COLUMNS
from sunsift.plans.uploads import AUTOMATION
from sunsift.schemas import (
    DAILY_SHEETS,
    ISSUES,
    MASTER_TABLES,
    MONITORING,
    PAYLOAD_TYPES,
    SITES,
    STAGING,
    UPLOADS,
    VALIDATED,
)
from sunsift.sources.store import Store
from sunsift.streaming import aggregates, alerts, drop_folder, validation
from sunsift.streaming.runner import read_table_stream


def stream_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the pending daily files as a stream and return each file's load status."""
    source = Store(spark, folder)
    store = source.working_copy([SITES])
    sheet_stream = read_table_stream(source, DAILY_SHEETS, whole_uploads=True)
    uploads_df = source.read(UPLOADS)
    drop_folder.load_arriving_sheets(
        store, sheet_stream, uploads_df, AUTOMATION
    ).awaitTermination()
    return drop_folder.build_drop_folder_report(store)


def stream_validation_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the staged rows as a stream and return the appended issues."""
    source = Store(spark, folder)
    store = source.working_copy(MASTER_TABLES)
    validation.append_issues(
        store, read_table_stream(source, STAGING)
    ).awaitTermination()
    return store.read(ISSUES, missing_ok=True).selectExpr(*ISSUE_COLUMNS)


def stream_validated_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validated table after upserting staged uploads, which may arrive out of order."""
    source = Store(spark, folder)
    store = source.working_copy([*MASTER_TABLES, VALIDATED])
    upload_stream = read_table_stream(source, STAGING, whole_uploads=True)
    validation.keep_validated_current(store, upload_stream).awaitTermination()
    return store.read(VALIDATED).selectExpr(
        "site_id", *PAYLOAD_TYPES, "source_upload_id"
    )


def stream_string_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return the string monitoring table, updated incrementally from the staging stream."""
    source = Store(spark, folder)
    store = source.working_copy([])
    aggregates.keep_monitoring_current(
        store, read_table_stream(source, STAGING)
    ).awaitTermination()
    return store.read(MONITORING, missing_ok=True).selectExpr(*MONITORING_COLUMNS)


def stream_weak_string_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return open alerts for strings that were weak on their inverter's three most recent days."""
    source = Store(spark, folder)
    store = source.working_copy([])
    alerts.keep_alerts_current(
        store, read_table_stream(source, STAGING)
    ).awaitTermination()
    return store.read(alerts.ALERTS, missing_ok=True)


def stream_inverter_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each inverter last reported and last produced power, and on which device."""
    source = Store(spark, folder)
    store = source.working_copy([])
    aggregates.keep_inverter_status(
        store, read_table_stream(source, STAGING)
    ).awaitTermination()
    return store.read(aggregates.INVERTER_STATUS, missing_ok=True)


def stream_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the issue stream into hourly counts by type and severity."""
    source = Store(spark, folder)
    store = source.working_copy([])
    aggregates.keep_issue_counts(
        store, read_table_stream(source, ISSUES)
    ).awaitTermination()
    return store.read(aggregates.HOURLY_ISSUES, missing_ok=True)
