"""Queries that process staged uploads, end to end or step by step, and maintain the store."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from sunsift.operators.merge import union_all
from sunsift.operators.monitoring import MONITORING_COLUMNS
from sunsift.plans import aliases, processing, removal, replay
from sunsift.plans.derived_tables import rebuild_monitoring
from sunsift.plans.setup import initialize_store
from sunsift.plans.uploads import FAILED
from sunsift.queries._outcomes import with_action
from sunsift.schemas import (
    FILE_ROW_KEY,
    HISTORY,
    ISSUES,
    PAYLOAD_TYPES,
    RULE_CONFIG,
    STAGING,
    UPLOADS,
    VALIDATED,
)
from sunsift.sources.store import Store

log = logging.getLogger(__name__)


def string_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each staged string with the best on its inverter and label anomalies."""
    store = Store(spark, folder).working_copy([STAGING])
    return rebuild_monitoring(store, keep_superseded=True).selectExpr(
        *MONITORING_COLUMNS
    )


def refresh_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the string monitoring table, excluding results superseded by a later upload."""
    return rebuild_monitoring(Store(spark, folder).working_copy([STAGING])).selectExpr(
        *MONITORING_COLUMNS
    )


def process_daily_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Process all staged uploads and return each upload's counts, status and remarks."""
    return processing.process_uploads(Store(spark, folder).working_copy())


def resume_stopped_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Resume interrupted uploads and return the status and row counts of all uploads."""
    store = Store(spark, folder).working_copy()
    resumed = processing.resume_uploads(store)
    count_inputs = {
        "resumed": resumed,
        "history_rows": store.read(HISTORY),
        "issue_rows": store.read(ISSUES),
    }
    counts = (
        union_all(
            df.selectExpr("upload_id", f"1 AS {name}")
            for name, df in count_inputs.items()
        )
        .groupBy("upload_id")
        .agg(*(count(name).alias(name) for name in count_inputs))
    )
    return (
        store.read(UPLOADS)
        .join(counts, "upload_id", "left")
        .fillna(0)
        .selectExpr(
            "upload_id",
            "resumed > 0 AS resumed",
            "status",
            "remarks",
            "history_rows",
            "issue_rows",
        )
    )


def history_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Copy staging to the raw history and return the history; new rows show their staging id."""
    store = Store(spark, folder).working_copy([STAGING, HISTORY])
    existing = store.read(HISTORY).drop("staging_id")
    with store.change() as txn:
        inserted = processing.copy_to_history(txn, txn.read(STAGING))
    log.info("Inserted %d rows into the raw history.", inserted.count)
    history = union_all([existing, inserted.rows.drop("raw_history_id")])
    return history.selectExpr(
        "raw_history_id", "staging_id", *FILE_ROW_KEY, *PAYLOAD_TYPES
    )


def upsert_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the accepted staged rows and return the validated table with each row's action."""
    store = Store(spark, folder).working_copy()
    with store.change() as txn:
        processing.check_and_merge(txn, txn.read(STAGING))
    return with_action(store, VALIDATED).selectExpr(
        "site_id", *PAYLOAD_TYPES, "source_upload_id", "action"
    )


def reprocess_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate staged uploads and return before and after issue counts per upload and type."""
    store = Store(spark, folder).working_copy()
    before = store.read(ISSUES).selectExpr("upload_id", "issue_type", "true AS before")
    reprocessed = processing.revalidate_uploads(store).selectExpr(
        "upload_id", "true AS reprocessed"
    )
    counts = (
        union_all(
            [
                before,
                store.read(ISSUES).selectExpr(
                    "upload_id", "issue_type", "true AS after"
                ),
            ]
        )
        .groupBy("upload_id", "issue_type")
        .agg(
            expr("count(before) AS issues_before"), expr("count(after) AS issues_after")
        )
    )
    return (
        counts.join(reprocessed, "upload_id", "left")
        .fillna(False)
        .select(
            "upload_id", "issue_type", "reprocessed", "issues_before", "issues_after"
        )
    )


def replay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Revalidate uploads that are no longer staged and return each history row's outcome."""
    return replay.replay_uploads(Store(spark, folder).working_copy())


def adopt_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Save all suggested aliases and return the number of rejected staged rows each recovers."""
    return aliases.adopt_suggestions(Store(spark, folder).working_copy())


def set_up_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create missing tables and default rules, and return the resulting rule configuration."""
    store = Store(spark, folder).working_copy()
    is_seeded = col("rule_name").isin(initialize_store(store)).alias("seeded")
    return store.read(RULE_CONFIG).select(
        "rule_name", "severity", "is_active", "description", is_seeded
    )


def purge_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Process staging, purge rows copied to the history and report what is deleted and retained."""
    store = Store(spark, folder).working_copy()
    processing.process_uploads(store)
    return removal.purge_staging(store)


def retract_failed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Retract failed uploads and report the rows deleted and unlinked per table."""
    store = Store(spark, folder).working_copy(
        [UPLOADS, STAGING, ISSUES, HISTORY, VALIDATED]
    )
    return removal.retract_uploads(store, col("status") == FAILED)


def retire_sites(
    spark: SparkSession, folder: str, commissioned_before: date = date(2013, 1, 1)
) -> DataFrame:
    """Retire sites commissioned before a cutoff and report rows deleted and unlinked per table."""
    store = Store(spark, folder).working_copy()
    return removal.retire_sites(store, col("commission_date") < commissioned_before)
