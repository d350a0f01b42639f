"""Tests for the store state after batch jobs, including reruns and mid-job failures."""

import pytest
from sunsift.operators.checks import ISSUE_COLUMNS, configure_checks
from sunsift.plans import daily_load, design_load, processing
from sunsift.plans.settings import set_inverter_aliases, set_rule, set_site_aliases
from sunsift.plans.setup import initialize_store
from sunsift.plans.uploads import DAILY_FILE, DESIGN_FILE, register_sheets
from sunsift.schemas import (
    ARCHIVED_SHEETS,
    CORE_TABLES,
    DAILY_SHEETS,
    DESIGN_SHEETS,
    FAILED_SHEETS,
    HISTORY,
    ISSUES,
    MONITORING,
    RULE_CONFIG,
    SITES,
    STAGING,
    UPLOADS,
)
from sunsift.sources.literals import create_literal_df
from tests.support import make_dataframe, make_reading, collect_sorted_rows

LOADED_TABLES = (
    STAGING,
    HISTORY,
    MONITORING,
    ISSUES,
    UPLOADS,
    ARCHIVED_SHEETS,
    FAILED_SHEETS,
)


def snapshot_tables(store, *tables):
    """Return each table's rows without nondeterministic columns (timestamps and reading IDs)."""
    return {
        table.name: collect_sorted_rows(
            store.read(table, missing_ok=True).drop(
                "created_at",
                "updated_at",
                "loaded_at",
                "processed_at",
                "staging_id",
                "source_staging_id",
                *[table.id_column] * bool(table.partitioning),
            )
        )
        for table in tables
    }


def load_daily(store, sheet_rows, job=daily_load.load_daily):
    return job(store, register_sheets(store, sheet_rows, DAILY_FILE, "tester"))


def load_design(store, sheet_rows):
    return design_load.load_design(
        store, register_sheets(store, sheet_rows, DESIGN_FILE, "tester")
    )


def raise_disk_full(*_):
    raise OSError("disk full " * 200)


def test_reinitializing_store_preserves_edited_rules(store):
    set_rule(store, "NEGATIVE_VALUE", "warning")
    assert initialize_store(store) == []
    severities = dict(
        collect_sorted_rows(store.read(RULE_CONFIG), "rule_name", "severity")
    )
    assert len(severities) == 6 and severities["NEGATIVE_VALUE"] == "warning"


def test_validation_applies_aliases_and_rule_settings(spark, store):
    with store.change() as txn:
        txn.append(SITES, make_dataframe(spark, SITES, [{"site_name": "Alder"}]))
        row = make_reading(
            currents=[-1],
            upload_id=1,
            row_no=2,
            site_name="Old Alder",
            inverter_name="Roof",
        )
        txn.append(STAGING, make_dataframe(spark, STAGING, [row]))

    def revalidate_and_collect_issues(**options):
        processing.revalidate_uploads(
            store, checks=configure_checks(store.read(RULE_CONFIG), **options)
        )
        return collect_sorted_rows(store.read(ISSUES), "issue_type", "severity")

    set_site_aliases(
        store,
        create_literal_df(
            spark, [("old alder", 1)], "raw_site_name string, site_id int"
        ),
    )
    assert revalidate_and_collect_issues() == [
        ("INVERTER_NOT_FOUND", "error"),
        ("NEGATIVE_VALUE", "error"),
    ]

    alias_schema = (
        "site_id int, raw_inverter_name string, metadata_inverter_name string"
    )
    set_inverter_aliases(
        store, create_literal_df(spark, [(1, "ROOF", "INV-1")], alias_schema)
    )
    set_rule(store, "NEGATIVE_VALUE", "info", is_active=False)
    assert revalidate_and_collect_issues() == [("NEGATIVE_VALUE", "error")]
    assert revalidate_and_collect_issues(skip_inactive=True) == []
