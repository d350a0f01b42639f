"""Queries that match staged rows to master data and validate them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunsift.functions.channels import unpivot_trackers
from sunsift.operators import checks
from sunsift.operators.names import MasterData, with_master_data
from sunsift.operators.partitioning import rebalance_for_write
from sunsift.operators.site_check import summarize_site_check
from sunsift.plans.processing import check_rows, validate_sites
from sunsift.schemas import FILE_ROW_KEY, ISSUES, READINGS, RULE_CONFIG, SITES, STAGING
from sunsift.sources.store import Store, read_tables
from sunsift.workspace import checkpoint

log = logging.getLogger(__name__)


def resolve_names(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the site and inverter of each staged row and report the match type for both."""
    store = Store(spark, folder)
    return with_master_data(store.read(STAGING), MasterData.of(store)).selectExpr(
        "staging_id",
        "site_id",
        "CASE WHEN site_by_alias THEN 'alias' WHEN site_id IS NOT NULL THEN 'direct'"
        " ELSE 'none' END AS site_match",
        "coalesce(alias_target, inverter_name) AS resolved_inverter_name",
        "CASE WHEN alias_target IS NOT NULL THEN 'alias' WHEN in_rulebook THEN 'direct'"
        " ELSE 'none' END AS inverter_match",
    )


def mppt_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each staged row into six tracker rows with current, voltage and design values."""
    store = Store(spark, folder)
    rule_columns = [
        "metadata_id",
        "strings_per_mppt",
        "dc_load_kw",
        "mppt_v_min",
        "mppt_v_max",
    ]
    value_columns = ["idc", "vdc", *rule_columns]
    return (
        with_master_data(store.read(STAGING), MasterData.of(store), rule_columns)
        .selectExpr(
            "*",
            unpivot_trackers(
                "mppt_no", **{name: f"{name}_{{n}}" for name in value_columns}
            ),
        )
        .selectExpr(
            "staging_id",
            "mppt_no",
            "site_id",
            "coalesce(alias_target, inverter_name) AS inverter_name",
            "reading_date",
            *value_columns,
        )
    )


def check_site_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged rows whose site matches neither the site master nor an active alias."""
    return _get_staged_issues(Store(spark, folder), [checks.SITE_NOT_FOUND]).drop(
        "site_id", "mppt_no"
    )


def check_inverter_not_found(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged rows of a known site whose inverter has neither rules nor an active alias."""
    return _get_staged_issues(Store(spark, folder), [checks.INVERTER_NOT_FOUND]).drop(
        "mppt_no"
    )


def check_vdc_range(spark: SparkSession, folder: str) -> DataFrame:
    """Report tracker voltages outside the range defined in the rulebook."""
    return _get_staged_issues(Store(spark, folder), [checks.VDC_OUT_OF_RANGE])


def check_row_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report staged rows with a missing date, a missing required value or a negative reading."""
    store = Store(spark, folder)
    configured_checks = checks.configure_checks(
        store.read(RULE_CONFIG), checks.ROW_VALUE_CHECKS
    )
    return checks.list_issues(
        checks.run_checks(store.read(STAGING), configured_checks)
    ).drop("site_id", "mppt_no")


def validate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Run all six checks on the staged uploads, then write and return the issues table."""
    store = Store(spark, folder).working_copy()
    with store.change() as txn:
        write_result = txn.overwrite(
            ISSUES, rebalance_for_write(_get_staged_issues(store, checks.CHECKS))
        )
    return write_result.rows.selectExpr(*checks.ISSUE_COLUMNS)


def acceptance_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each staged row qualifies for the validated table, with any rejection reason."""
    store = Store(spark, folder)
    checked_df = checkpoint(
        check_rows(store, store.read(STAGING)).drop(*READINGS, "issues")
    )
    return checks.with_rejection_reason(checked_df).selectExpr(
        "staging_id", *FILE_ROW_KEY, "site_id", "reason IS NULL AS accepted", "reason"
    )


def validate_staging_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Run the quick site check on all staged rows and return each with its site or issue."""
    result = validate_sites(Store(spark, folder).working_copy([STAGING, SITES, ISSUES]))
    log.info(
        "Site check of %d rows: %d passed, %d failed.",
        result.total,
        result.passed,
        result.failed,
    )
    return result.rows


def site_check_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that pass and fail the quick site check for each staged upload."""
    return summarize_site_check(*read_tables(spark, folder, STAGING, SITES))


def _get_staged_issues(
    store: Store, selected_checks: Sequence[checks.Check]
) -> DataFrame:
    configured_checks = checks.configure_checks(
        store.read(RULE_CONFIG), selected_checks
    )
    return checks.list_issues(check_rows(store, store.read(STAGING), configured_checks))
