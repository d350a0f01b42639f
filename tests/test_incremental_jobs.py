"""Test that jobs process data incrementally and maintenance causes no data loss."""

import pytest

from sunsift.plans import derived_tables, processing, removal
from sunsift.schemas import (
    DAILY_SHEETS,
    HISTORY,
    ISSUES,
    MONITORING,
    RULEBOOK,
    SITES,
    STAGING,
    UPLOADS,
    VALIDATED,
)
from tests.support import make_dataframe, make_reading, collect_sorted_rows

DAILY_TABLES = (STAGING, HISTORY, MONITORING, ISSUES, VALIDATED)


def add(store, table, rows):
    with store.change() as txn:
        txn.append(table, make_dataframe(store.spark, table, rows))


def folders(store):
    return {path for table in DAILY_TABLES for path in store.paths(table)}


def get_partition_dates(paths):
    return {path.rpartition("=")[2] for path in paths}


def test_purges_only_processed_uploads_fully_archived_in_history(store):
    rows_by_upload = {
        1: [(2, 10), (2, 10), (3, None), (None, 12)],
        2: [(2, 10), (2, 11), (3, 12)],
        3: [(2, 10)],
    }
    add(store, UPLOADS, [{"status": "completed"}] * 3)
    staged_rows = [
        make_reading(upload_id, [amps], upload_id=upload_id, row_no=row_no)
        for upload_id, upload_rows in rows_by_upload.items()
        for row_no, amps in upload_rows
    ]
    add(store, STAGING, staged_rows)
    add(store, HISTORY, staged_rows[-1:])
    derived_tables.rebuild_monitoring(store)
    monitoring_before = collect_sorted_rows(
        store.read(MONITORING), "upload_id", "avg_value"
    )

    processing.process_uploads(store, [1, 2])
    assert collect_sorted_rows(removal.purge_staging(store)) == [
        (1, 4, 0),
        (2, 0, 3),
        (3, 0, 1),
    ]
    assert collect_sorted_rows(store.read(STAGING), "upload_id") == [
        (2,),
        (2,),
        (2,),
        (3,),
    ]

    derived_tables.rebuild_monitoring(store)
    assert (
        collect_sorted_rows(store.read(MONITORING), "upload_id", "avg_value")
        == monitoring_before
    )
    assert monitoring_before[0] == (1, pytest.approx(32 / 3))


def test_older_staged_upload_does_not_overwrite_purged_correction(store):
    add(store, SITES, [{"site_name": "Alder"}])
    add(store, RULEBOOK, [{"site_id": 1, "inverter_name": "INV-1", "mppt_no": 1}])
    add(store, UPLOADS, [{}, {}])
    upload_currents = [(1, 9), (1, 10), (2, 11)]
    add(
        store,
        STAGING,
        [
            make_reading(1, [amps], upload_id=upload_id, row_no=2)
            for upload_id, amps in upload_currents
        ],
    )
    processing.process_uploads(store)
    assert collect_sorted_rows(removal.purge_staging(store)) == [(1, 0, 2), (2, 1, 0)]
    processing.process_uploads(store)
    assert collect_sorted_rows(store.read(VALIDATED), "idc_1") == [(11,)]


def test_site_validation_clears_only_resolved_site_issues(store):
    rows = [
        make_reading(upload_id=1, row_no=2),
        make_reading(upload_id=None, site_name="Birch"),
    ]
    add(store, STAGING, rows)
    add(store, ISSUES, [{**rows[0], "issue_type": "NEGATIVE_VALUE"}])
    assert processing.validate_sites(store).failed == 2

    add(store, SITES, [{"site_name": "Alder"}])
    assert processing.validate_sites(store).failed == 1
    assert collect_sorted_rows(store.read(ISSUES), "site_name", "issue_type") == [
        ("Alder", "NEGATIVE_VALUE"),
        ("Birch", "SITE_NOT_FOUND"),
    ]
