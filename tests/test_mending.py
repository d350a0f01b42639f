"""Tests for recovering rejected readings by adopting suggested aliases and replaying history."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from sunsift import Store
from sunsift.plans import aliases, replay
from sunsift.schemas import (
    CORE_TABLES,
    FILE_ROW_KEY,
    HISTORY,
    INVERTER_ALIASES,
    ISSUES,
    MASTER_TABLES,
    RULEBOOK,
    SITE_ALIASES,
    SITES,
    STAGING,
    VALIDATED,
)
from sunsift.sources.literals import create_literal_df
from tests.support import (
    day,
    make_reading,
    collect_sorted_rows,
    run_statement,
    write_tables,
)

BASE_TABLES = {
    **dict.fromkeys(CORE_TABLES, []),
    SITES: [{"site_name": "Alder"}],
    RULEBOOK: [
        {"site_id": 1, "inverter_name": f"INV-{n}", "mppt_no": 1} for n in (1, 2)
    ],
}


def make_upload_row(upload_id, row_no, on=1, amps=10, **overrides):
    return make_reading(on, [amps], upload_id=upload_id, row_no=row_no, **overrides)


def paths(store, but=()):
    return [store.paths(table) for table in CORE_TABLES if table not in but]


def break_off(*_):
    raise OSError("disk full")


@pytest.fixture
def past(spark, tmp_path):
    """Return a store with uploads 5 and 6 purged from staging and upload 7 still staged."""
    stale_issue = {
        "issue_type": "SITE_NOT_FOUND",
        "severity": "error",
        "reading_date": day(30),
    }
    tables = {
        STAGING: [make_upload_row(7, 2, on=9)],
        HISTORY: [
            make_upload_row(5, 2, on=1, amps=1),
            make_upload_row(6, 2, on=1, amps=2),
            make_upload_row(6, None, on=1, amps=3),
            make_upload_row(5, 3, on=2, amps=4),
            make_upload_row(5, 4, on=3),
            make_upload_row(5, 5, on=4),
            make_upload_row(5, 6, on=5, amps=-1),
            make_upload_row(5, 6, on=6),
            make_upload_row(7, 2, on=9),
            make_upload_row(None, 2, on=10),
        ],
        VALIDATED: [
            make_reading(day_no, [7], source_upload_id=source_upload_id)
            for day_no, source_upload_id in [(2, 8), (2, 4), (3, 8), (4, None), (5, 5)]
        ],
        ISSUES: [
            {"upload_id": upload_id, "row_no": row_no, **stale_issue}
            for upload_id, row_no in [
                (5, 2),
                (6, None),
                (5, None),
                (5, 99),
                (7, 2),
                (None, 2),
            ]
        ],
    }
    return Store(spark, write_tables(tmp_path / "store", BASE_TABLES | tables))


@pytest.fixture
def misspelt(spark, tmp_path):
    tables = {
        SITE_ALIASES: [{"raw_site_name": " ALDRE", "site_id": 1, "is_active": False}],
        INVERTER_ALIASES: [
            {
                "site_id": 1,
                "raw_inverter_name": "Unit 2",
                "metadata_inverter_name": "INV-2",
            },
            {
                "site_id": 2,
                "raw_inverter_name": "unit 01",
                "metadata_inverter_name": "INV-1",
            },
        ],
        STAGING: [
            make_upload_row(1, 2, site_name="Aldor"),
            make_upload_row(1, 3, site_name="aldor ", inverter_name="Unit 01"),
            make_upload_row(1, 4, site_name="Aldor", amps=-1),
            make_upload_row(1, 5, site_name="Aldre"),
            make_upload_row(1, 6, inverter_name="unit 2"),
            make_upload_row(1, 7, site_name="Nowhere"),
        ],
    }
    return Store(spark, write_tables(tmp_path / "store", BASE_TABLES | tables))


def test_replay_recovers_readings_and_refreshes_issues_idempotently(past, monkeypatch):
    paths_before = paths(past, but=(VALIDATED, ISSUES))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(replay, "_renew_issues", break_off)
        replay.replay_uploads(past)

    for new_key_outcome, existing_key_outcome in [
        ("inserted", "updated"),
        ("kept", "kept"),
    ]:
        outcomes = collect_sorted_rows(
            replay.replay_uploads(past), "raw_history_id", "outcome"
        )
        expected = [
            "superseded",
            new_key_outcome,
            "superseded",
            existing_key_outcome,
            "kept",
            "kept",
            "rejected",
            "rejected",
        ]
        assert outcomes == list(enumerate(expected, 1))

        columns = ("validated_id", "idc_1", "site_id", "source_upload_id", "created_at")
        *existing_rows, (new_id, *values, created_at) = collect_sorted_rows(
            past.read(VALIDATED), *columns
        )
        assert existing_rows == [
            (1, 7, None, 8, None),
            (2, 4, 1, 5, None),
            (3, 7, None, 8, None),
            (4, 7, None, None, None),
            (5, 7, None, 5, None),
        ]
        assert new_id > 5 and values == [2, 1, 6] and created_at
        assert collect_sorted_rows(past.read(ISSUES), *FILE_ROW_KEY, "issue_type") == [
            (None, 2, "SITE_NOT_FOUND"),
            (5, None, "SITE_NOT_FOUND"),
            (5, 6, "NEGATIVE_VALUE"),
            (5, 99, "SITE_NOT_FOUND"),
            (7, 2, "SITE_NOT_FOUND"),
        ]
    assert paths(past, but=(VALIDATED, ISSUES)) == paths_before


def test_replays_requested_uploads_unless_still_staged(past):
    outcomes_df = replay.replay_uploads(past, [6, 7])
    assert collect_sorted_rows(outcomes_df, "raw_history_id", "outcome") == [
        (2, "inserted"),
        (3, "superseded"),
    ]


def test_adopts_site_aliases_first_and_does_not_reactivate_inactive_aliases(misspelt):
    paths_before = paths(misspelt, but=(SITE_ALIASES, INVERTER_ALIASES))
    report_rows = collect_sorted_rows(aliases.adopt_suggestions(misspelt))
    assert report_rows == [
        ("inverter", 1, "unit 01", "INV-1", "added", 1, 1),
        ("inverter", 1, "unit 2", "INV-2", "skipped", 1, 0),
        ("site", 1, "aldor", "Alder", "added", 3, 2),
        ("site", 1, "aldre", "Alder", "skipped", 1, 0),
    ]
    assert collect_sorted_rows(aliases.adopt_suggestions(misspelt)) == report_rows[1::2]

    old_alias, new_alias = collect_sorted_rows(
        misspelt.read(SITE_ALIASES), "alias_id", "raw_site_name", "is_active"
    )
    assert (
        old_alias == (1, " ALDRE", False)
        and new_alias[0] > 1
        and new_alias[1:] == ("aldor", True)
    )
    inverter_aliases = collect_sorted_rows(
        misspelt.read(INVERTER_ALIASES), "site_id", "raw_inverter_name", "is_active"
    )
    assert inverter_aliases == [
        (1, "Unit 2", None),
        (1, "unit 01", True),
        (2, "unit 01", None),
    ]
    assert paths(misspelt, but=(SITE_ALIASES, INVERTER_ALIASES)) == paths_before


def test_adopts_only_suggestions_exactly_matching_reviewed_list(spark, misspelt):
    reviewed_df = create_literal_df(
        spark,
        [("site", "1", "aldor", "Alder")] * 2 + [("inverter", "1", "unit 01", "INV-2")],
        "alias_type string, site_id string, raw_name string, target_name string",
    )
    assert collect_sorted_rows(aliases.adopt_suggestions(misspelt, reviewed_df)) == [
        ("inverter", 1, "unit 01", "INV-2", "not_suggested", 0, 0),
        ("site", 1, "aldor", "Alder", "added", 3, 1),
    ]
    assert misspelt.read(INVERTER_ALIASES).count() == 2


def test_rows_gained_matches_newly_accepted_row_counts(spark, fleet, tmp_path):
    def get_accepted_rows(store_path):
        acceptance_rows = run_statement(store_path, "acceptance_gate").to_pylist()
        return {
            row["staging_id"]: row["site_id"]
            for row in acceptance_rows
            if row["accepted"]
        }

    store = Store(spark, fleet).working_copy()
    report_df = aliases.adopt_suggestions(store)
    for table in (STAGING, *MASTER_TABLES):
        pq.write_table(store.read(table).toArrow(), tmp_path / f"{table.name}.parquet")

    before = get_accepted_rows(fleet)
    after = get_accepted_rows(tmp_path)
    expected_gains = Counter()
    for staging_id, *names in collect_sorted_rows(
        store.read(STAGING), "staging_id", "site_name", "inverter_name"
    ):
        if staging_id in after and staging_id not in before:
            for alias_type, name in zip(("site", "inverter"), names):
                expected_gains[
                    alias_type, after[staging_id], name.strip(" ").lower()
                ] += 1
    report_rows = collect_sorted_rows(
        report_df, "alias_type", "site_id", "raw_name", "rows_gained"
    )
    assert expected_gains and [row[3] for row in report_rows] == [
        expected_gains[row[:3]] for row in report_rows
    ]
