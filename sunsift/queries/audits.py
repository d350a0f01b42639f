"""Data quality reports for the stored readings and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunsift.audits import integrity, master_data, readings, spellings
from sunsift.operators.names import MasterData
from sunsift.operators.replacement import find_erased_site_days
from sunsift.schemas import (
    HISTORY,
    INVERTER_ALIASES,
    ISSUES,
    RULEBOOK,
    SITE_ALIASES,
    SITES,
    STAGING,
    VALIDATED,
)
from sunsift.sources.store import Store, read_tables


def channel_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged rows whose total current or mean voltage does not match their channels."""
    return readings.find_channel_total_mismatches(*read_tables(spark, folder, STAGING))


def duplicate_reading_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate reading keys in staging and flag those with conflicting values."""
    return readings.duplicate_reading_keys(*read_tables(spark, folder, STAGING))


def null_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count null or blank values per upload and required key column."""
    return readings.count_null_keys(*read_tables(spark, folder, STAGING))


def staging_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the raw history holds a complete, exact copy of each staged upload."""
    return readings.reconcile_history(*read_tables(spark, folder, STAGING, HISTORY))


def replace_collateral_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Find site-days that replacement would delete without inserting newer rows."""
    return find_erased_site_days(*read_tables(spark, folder, STAGING))


def resend_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return old and new values for validated readings that staged re-sends would change."""
    return readings.resend_changes(*read_tables(spark, folder, STAGING, VALIDATED))


def merge_spelling_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find validated inverter-days duplicated by spelling variants, and the row to keep."""
    return readings.find_spelling_duplicates(
        *read_tables(spark, folder, VALIDATED, INVERTER_ALIASES)
    )


def recoverable_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find history rows rejected only for an unknown site that now resolves."""
    return readings.find_recoverable_rows(
        *read_tables(spark, folder, HISTORY, ISSUES, VALIDATED, SITES, SITE_ALIASES)
    )


def ambiguous_master_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find master records whose names differ only in case or surrounding whitespace."""
    return master_data.find_ambiguous_names(MasterData.of(Store(spark, folder)))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each table that reference a missing site or upload."""
    return integrity.count_foreign_key_violations(Store(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each table that violate a not-null or unique constraint."""
    return integrity.count_constraint_violations(Store(spark, folder))


def capacity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each site's declared capacity with its rulebook total."""
    return master_data.reconcile_capacity(*read_tables(spark, folder, SITES, RULEBOOK))


def rulebook_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which inverters have rules but no readings, or readings but no rules."""
    store = Store(spark, folder)
    return master_data.rulebook_coverage(store.read(STAGING), MasterData.of(store))


def site_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest aliases that map unmatched site names to the most similar site."""
    return spellings.suggest_site_aliases(
        *read_tables(spark, folder, STAGING, SITES, SITE_ALIASES)
    )


def inverter_alias_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest aliases for unmatched inverter names at known sites, based on inverter number."""
    store = Store(spark, folder)
    return spellings.suggest_inverter_aliases(store.read(STAGING), MasterData.of(store))


def site_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster site name spellings that are linked by shared portal site ids."""
    return spellings.site_identity_clusters(*read_tables(spark, folder, STAGING))
