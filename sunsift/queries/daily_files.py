"""Queries that profile and load the pending daily files in ``daily_sheet_rows``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from sunsift.audits.files import profile_coercion_failures, profile_daily_files
from sunsift.operators.daily_sheets import check_daily_headers, clean_daily_sheets
from sunsift.plans.daily_load import (
    load_and_process,
    load_daily,
    stage_with_replacement,
)
from sunsift.plans.uploads import AUTOMATION, DAILY_FILE, register_sheets
from sunsift.queries._outcomes import with_action
from sunsift.schemas import (
    DAILY_SHEETS,
    FILE_ROW_KEY,
    PAYLOAD_TYPES,
    STAGING,
    VALIDATED,
)
from sunsift.sources.store import Store

log = logging.getLogger(__name__)


def daily_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each pending daily file for the required columns and list any that are missing."""
    return check_daily_headers(Store(spark, folder).read(DAILY_SHEETS))


def clean_daily_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the pending daily files into typed rows; unparseable values become null."""
    return clean_daily_sheets(Store(spark, folder).read(DAILY_SHEETS))


def daily_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the rows, dates, sites and duplicate keys of each pending daily file."""
    return profile_daily_files(clean_daily_rows(spark, folder))


def daily_coercion_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count values coerced to null per file and column, and report the most frequent one."""
    return profile_coercion_failures(Store(spark, folder).read(DAILY_SHEETS))


def load_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending daily files and return each file's status and counts."""
    source = Store(spark, folder)
    store = source.working_copy()
    pending = register_sheets(store, source.read(DAILY_SHEETS), DAILY_FILE, AUTOMATION)
    return load_daily(store, pending)


def daily_files_to_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Load and validate the pending daily files and return the upserted validated rows."""
    source = Store(spark, folder)
    store = source.working_copy()
    pending = register_sheets(store, source.read(DAILY_SHEETS), DAILY_FILE, AUTOMATION)
    load_and_process(store, pending)
    merged = with_action(store, VALIDATED).filter("action != 'kept'")
    return merged.selectExpr(
        "site_id", *PAYLOAD_TYPES, "source_upload_id", "warning_count", "action"
    )


def replace_date_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return staging after pending files replace their dates and sites; new rows have null ids."""
    source = Store(spark, folder)
    store = source.working_copy([STAGING])
    replaced_count = stage_with_replacement(
        store, clean_daily_sheets(source.read(DAILY_SHEETS))
    )
    log.info("Re-sent dates and sites replaced %d rows.", replaced_count)
    existing_id = when(
        ~col("loaded_at").eqNullSafe(store.changed_at), col("staging_id")
    )
    return (
        store.read(STAGING)
        .withColumn("staging_id", existing_id)
        .selectExpr("staging_id", *FILE_ROW_KEY, *PAYLOAD_TYPES)
    )
