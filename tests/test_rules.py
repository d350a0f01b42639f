"""Test the monitoring, validation and replacement rules, including boundary cases."""

from sunsift.operators.checks import (
    CHECKS,
    with_rejection_reason,
    list_issues,
    run_checks,
)
from sunsift.operators.monitoring import build_string_monitoring
from sunsift.operators.names import MasterData
from sunsift.operators.replacement import (
    find_erased_site_days,
    get_latest_coverage,
    exclude_superseded,
)
from sunsift.schemas import INVERTER_ALIASES, RULEBOOK, SITE_ALIASES, SITES, STAGING
from tests.support import day, make_dataframe, make_reading, collect_sorted_rows


def make_staging_df(spark, *rows):
    """Build a staging DataFrame, defaulting to upload 1 and a unique row number per row."""
    staged_rows = [
        {"upload_id": 1, "row_no": row_no, **row} for row_no, row in enumerate(rows, 2)
    ]
    return make_dataframe(spark, STAGING, staged_rows)


def run_validation_rules(spark, *rows):
    """Validate rows against master data where Alder's INV-1 allows 500-800 V on MPPT 1."""
    limits = {"mppt_no": 1, "mppt_v_min": 500, "mppt_v_max": 800}
    master_data = MasterData(
        make_dataframe(spark, SITES, [{"site_name": "Alder"}, {"site_name": "Birch"}]),
        make_dataframe(
            spark,
            SITE_ALIASES,
            [{"raw_site_name": "BIRCH", "site_id": 1, "is_active": True}],
        ),
        make_dataframe(spark, INVERTER_ALIASES, []),
        make_dataframe(
            spark, RULEBOOK, [{"site_id": 1, "inverter_name": "INV-1", **limits}]
        ),
    )
    return run_checks(make_staging_df(spark, *rows), CHECKS, master_data)


def test_value_at_threshold_gets_more_severe_category(spark):
    row = make_reading(currents=[10, 9.0001, 9, 8, 7], voltages=[600, 570.01, 570])
    monitoring_df = build_string_monitoring(make_staging_df(spark, row))
    assert collect_sorted_rows(
        monitoring_df,
        "avg_value",
        "deviation_percent",
        "is_anomaly",
        "current_category",
    ) == [
        (7, -30, True, "2 Strings Down or No Anomaly"),
        (8, -20, True, "1 String Down and 1 String Producing Less"),
        (9, -10, True, "1 String Down or No Anomaly"),
        (9.0001, -9.999, False, "Producing Less"),
        (10, 0, False, "No Anomaly"),
        (570, -5, True, "out of scope"),
        (570.01, -4.9983, False, "out of scope"),
        (600, 0, False, "out of scope"),
    ]


def test_duplicates_are_averaged_and_nonproducing_inverter_has_zero_deviation(spark):
    staging_df = make_staging_df(
        spark,
        make_reading(1, [10, 4]),
        make_reading(1, [None, 6]),
        make_reading(2, [0, -1]),
    )
    assert collect_sorted_rows(
        build_string_monitoring(staging_df),
        "reading_date",
        "string_number",
        "deviation_percent",
    ) == [
        (day(1), 1, 0),
        (day(1), 2, -50),
        (day(2), 1, 0),
        (day(2), 2, 0),
    ]


def test_boundary_and_zero_voltages_pass_range_check(spark):
    rows = [make_reading(voltages=[volts]) for volts in (0, 500, 800, 800.0001)]
    assert collect_sorted_rows(
        list_issues(run_validation_rules(spark, *rows)), "issue_message"
    ) == [("VDC 800.0001 outside expected range 500.00-800.00 for MPPT 1",)]


def test_alias_takes_precedence_over_site_with_same_name(spark):
    assert collect_sorted_rows(
        run_validation_rules(spark, make_reading(site_name=" birch")), "site_id"
    ) == [(1,)]


def test_errors_reject_all_copies_of_source_row_and_warnings_reject_none(spark):
    checked_df = run_validation_rules(
        spark,
        make_reading(voltages=[900]),
        make_reading(currents=[-1], row_no=7),
        make_reading(currents=[1], row_no=7),
        make_reading(site_name="Gum", row_no=None),
        make_reading(hw_id=None, row_no=None),
    )
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            with_rejection_reason(checked_df), "staging_id", "reason"
        )
    ]
    assert reasons == [None, "error_issue", "error_issue", "no_site", "null_key"]


def test_later_upload_supersedes_cross_product_of_its_sites_and_dates(spark):
    earlier_rows = [make_reading(day_number) for day_number in (1, 2, 90, None)]
    later_rows = [
        make_reading(1, upload_id=2),
        make_reading(90, site_name="Birch", upload_id=2),
    ]
    staging_df = make_staging_df(spark, *earlier_rows, *later_rows)
    remaining_df = exclude_superseded(
        staging_df, get_latest_coverage(staging_df)
    ).filter("upload_id = 1")
    assert collect_sorted_rows(remaining_df, "reading_date") == [(None,), (day(2),)]
    assert collect_sorted_rows(find_erased_site_days(staging_df)) == [
        ("Alder", day(90), 1, 2, 1)
    ]
