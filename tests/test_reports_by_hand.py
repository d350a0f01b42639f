"""Test each report against hand-computed results, covering gaps, ties, nulls and limits."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from sunsift.queries.catalog import QUERIES
from sunsift.schemas import (
    CORE_TABLES,
    DAILY_SHEETS,
    DESIGN_SHEETS,
    HISTORY,
    INVERTER_ALIASES,
    ISSUES,
    RULEBOOK,
    SITE_ALIASES,
    SITES,
    STAGING,
    UPLOADS,
    VALIDATED,
)
from tests.support import day, make_reading, collect_sorted_rows, write_tables

ALDER = [{"site_name": "Alder"}]


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that collects selected columns. Omitted core tables are empty."""

    def run_query(query_name, tables, columns):
        data_dir = write_tables(tmp_path, {**dict.fromkeys(CORE_TABLES, ()), **tables})
        return collect_sorted_rows(
            QUERIES[query_name](spark, data_dir), *columns.split()
        )

    return run_query


def make_validated_reading(*args, **overrides):
    return make_reading(*args, **{"site_id": 1, **overrides})


def make_rule(mppt_no, **overrides):
    return {"site_id": 1, "inverter_name": "INV-1", "mppt_no": mppt_no, **overrides}


def late_utc_timestamp(day_number):
    """Return 23:30 UTC on the given day, which is the next day in the session time zone."""
    return datetime(2024, 1, 1, 23, 30, tzinfo=UTC) + timedelta(days=day_number - 1)


def test_missing_day_ends_weak_string_episode(report):
    amps = {1: 9, 2: 8, 3: 7, 5: 9, 6: 9, 7: 9.0001, 8: 5, 9: 5, 10: 5, 11: None}
    rows = [make_validated_reading(n, [10, value]) for n, value in amps.items()]
    columns = "first_date days mean_deviation worst_deviation ongoing"
    assert report("weak_string_episodes", {VALIDATED: rows}, columns) == [
        (day(1), 3, -20, -30, False),
        (day(8), 3, -50, -50, True),
    ]


def test_worst_five_strings_are_ranked_by_loss_then_name(report):
    rows = [
        make_validated_reading(1, [10, 9, 9, 9, 9, 9.5]),
        make_validated_reading(2, [10, 10, 10, 10, 8]),
        make_validated_reading(1, [10, 9, 4], hw_id="H0"),
        make_validated_reading(1, [10, 0], hw_id="H9", site_id=None),
    ]
    columns = "position hw_id string_number lost_amp_days"
    assert report("worst_strings_per_site", {VALIDATED: rows}, columns) == [
        (1, "H0", 3, 6),
        (2, "H1", 5, 3),
        (3, "H0", 2, 1),
        (4, "H1", 2, 1),
        (5, "H1", 3, 1),
    ]


def test_category_transitions_require_consecutive_days(report):
    rows = [
        make_validated_reading(1, [10, 10]),
        make_validated_reading(2, [10, 7]),
        make_validated_reading(3, [None, 7]),
        make_validated_reading(5, [1, 10]),
    ]
    healthy = "No Anomaly"
    down = "2 Strings Down or No Anomaly"
    columns = "from_category to_category transitions share"
    assert report("category_transitions", {VALIDATED: rows}, columns) == [
        (down, healthy, 1, 1),
        (healthy, down, 1, 0.5),
        (healthy, healthy, 1, 0.5),
    ]


def test_strings_down_estimate_rounds_half_down(report):
    rules = [
        make_rule(n, strings_per_mppt=4, dc_load_kw=20 if n < 4 else None)
        for n in range(1, 6)
    ]
    tables = {
        VALIDATED: [make_validated_reading(1, [40, 35, 34.9, 0, -1, 1])],
        RULEBOOK: rules,
    }
    assert report("strings_down_estimate", tables, "mppt_no strings_down lost_kw") == [
        (3, 1, 5),
        (4, 4, None),
    ]


def test_baseline_drop_requires_seven_baseline_days(report):
    amps = [100, 100, 100, 98, 98, 98, 50, 88, 88.1]
    rows = [
        make_validated_reading(n, [100, value]) for n, value in enumerate(amps, 1)
    ] + [make_validated_reading(18, [100, 0])]
    columns = "reading_date deviation baseline baseline_days"
    assert report("string_baseline_drop", {VALIDATED: rows}, columns) == [
        (day(8), -12, -2, 7)
    ]


def test_degradation_trend_uses_calendar_days_and_skips_zero_output_days(report):
    rows = [
        make_validated_reading(2 * n, [100, 100 - n, 90 if n > 1 else None])
        for n in range(1, 15)
    ]
    tables = {VALIDATED: [*rows, make_validated_reading(40, [0, 0, 0])]}
    columns = "string_number slope_per_day"
    assert report("string_degradation_trend", tables, columns) == [
        (1, 0),
        (2, approx(-0.5)),
    ]


def test_day_without_measurements_ends_outage(report):
    rows = [
        make_validated_reading(1, [0]),
        make_validated_reading(2, [-1, 0]),
        make_validated_reading(3),
        make_validated_reading(4, [0]),
        make_validated_reading(2, [5], hw_id="H2"),
    ]
    columns = "first_date days days_site_producing"
    assert report("inverter_outages", {VALIDATED: rows}, columns) == [
        (day(1), 2, 1),
        (day(4), 1, 0),
    ]


def test_ninety_percent_of_peer_median_is_flagged_low(report):
    rows = [
        make_validated_reading(1, [amps], [1000], hw_id=f"H{amps}")
        for amps in (9, 9.5, 10.5, 20)
    ]
    rows += [
        make_validated_reading(2, [1], [1000]),
        make_validated_reading(2, [9], [1000], hw_id="H2"),
        make_validated_reading(2, [9], hw_id="H3"),
    ]
    tables = {VALIDATED: rows, RULEBOOK: [make_rule(1, dc_load_kw=10)]}
    assert report(
        "inverter_peer_deviation", tables, "percent_of_median peers is_low"
    ) == [(approx(percent), 4, percent == 90) for percent in (90, 95, 105, 200)]


def test_reporting_gaps_extend_to_global_max_date(report):
    rows = [
        make_validated_reading(1, [1]),
        make_validated_reading(2),
        make_validated_reading(4, [0], inverter_name="x"),
        make_validated_reading(7, site_id=None),
    ]
    assert report(
        "reporting_gaps", {VALIDATED: rows}, "first_missing days still_missing"
    ) == [(day(2), 2, False), (day(5), 3, True)]


def test_stuck_readings_require_same_nonzero_value_on_three_consecutive_days(report):
    amps = {1: 5, 2: 5, 3: 5, 5: 5, 6: 5, 7: 0, 8: 0, 9: 0}
    rows = [
        make_validated_reading(n, [value], idc_total=n) for n, value in amps.items()
    ]
    assert report("stuck_readings", {VALIDATED: rows}, "first_date days") == [
        (day(1), 3)
    ]


def test_returning_device_starts_new_history_interval(report):
    devices = [(1, "A"), (4, "A"), (5, "C"), (5, "B"), (6, "A")]
    rows = [
        make_validated_reading(n, hw_id=device, inverter_name=" " * n + "Inv")
        for n, device in devices
    ]
    columns = "first_date hw_id days_reported previous_hw_id is_current"
    assert report("device_history", {VALIDATED: rows}, columns) == [
        (day(1), "A", 2, None, False),
        (day(5), "B", 1, "A", False),
        (day(6), "A", 1, "B", True),
    ]


def test_site_health_metrics_are_null_without_measurements(report):
    rows = [
        make_validated_reading(1, [10, 9], [500]),
        make_validated_reading(1, [4, 4], [250, 250], hw_id="H2"),
        make_validated_reading(1, site_id=2),
    ]
    columns = "site_name inverter_rows strings weak_strings mean_deviation power_kw"
    assert report("site_daily_health", {VALIDATED: rows, SITES: ALDER}, columns) == [
        (None, 1, 0, 0, None, None),
        ("Alder", 2, 4, 1, -2.5, 7),
    ]


def test_rollup_distinguishes_null_manufacturer_from_subtotal(report):
    sites = [{"manufacturer": "M", "commission_date": date(2020, 5, 1)}, {}]
    rows = [
        make_validated_reading(1, [10, 9]),
        make_validated_reading(2, [10, 10], site_id=2),
        make_validated_reading(3, [10, 1], site_id=3),
    ]
    columns = "level manufacturer commission_year site_count weak_share"
    assert report(
        "manufacturer_anomaly_rollup", {VALIDATED: rows, SITES: sites}, columns
    ) == [
        ("all", None, None, 2, 0.25),
        ("manufacturer", None, None, 1, 0),
        ("manufacturer", "M", None, 1, 0.5),
        ("year", None, None, 1, 0),
        ("year", "M", 2020, 1, 0.5),
    ]


def test_upload_counts_cover_only_current_page(report):
    uploads = [{"status": "failed"}] * 2 + [{"status": "completed"}] * 98 + [{}]
    columns = "position upload_id shown_total shown_completed shown_failed"
    page = report("recent_uploads", {UPLOADS: uploads}, columns)
    assert (page[0], page[-1]) == ((1, 101, 100, 98, 1), (100, 2, 100, 98, 1))


def test_page_limit_is_applied_before_filters(report):
    issues = [{"severity": "error"}] * 2 + [{"severity": "info"}] * 1999
    assert report("issues_view", {ISSUES: issues}, "position issue_id") == [(2000, 2)]

    rows = [
        make_reading(1, [10, 5], upload_id=1),
        make_reading(1, [10, 5], upload_id=2),
    ]
    rows += [make_reading(n, [10], upload_id=3) for n in range(1, 2000)]
    assert report("monitoring_view", {STAGING: rows}, "position upload_id") == [
        (2000, 2)
    ]


def test_validated_preview_orders_by_date_then_id(report):
    rows = [
        make_validated_reading(2),
        make_validated_reading(1),
        make_validated_reading(2, hw_id="H2"),
    ]
    assert report("validated_preview", {VALIDATED: rows}, "position validated_id") == [
        (1, 3),
        (2, 1),
        (3, 2),
    ]


def test_monitoring_metrics_include_filters_matching_no_strings(report):
    rows = [make_reading(1, [10, 9], upload_id=1), make_reading(1, [10, 1], [9, 1])]
    columns = (
        "type_filter anomalies_only total_strings anomalies sites_shown avg_deviation"
    )
    assert report("monitoring_metrics", {STAGING: rows}, columns) == [
        ("All", False, 2, 1, 1, -5),
        ("All", True, 1, 1, 1, -10),
        ("Current", False, 2, 1, 1, -5),
        ("Current", True, 1, 1, 1, -10),
        ("Voltage", False, 0, 0, 0, None),
        ("Voltage", True, 0, 0, 0, None),
    ]


def test_issue_metrics_distinguish_grand_total_from_null_upload_id(report):
    cases = [
        (1, 2, "error", "A"),
        (1, 2, "error", "B"),
        (1, 3, "info", "A"),
        (None, 2, "error", "C"),
    ]
    issues = [
        dict(zip(("upload_id", "row_no", "severity", "issue_type"), case))
        for case in cases
    ]
    columns = (
        "is_total upload_id total_issues errors warnings issue_types rows_with_errors"
    )
    assert report("issue_metrics", {ISSUES: issues}, columns) == [
        (False, None, 1, 1, 0, 1, 0),
        (False, 1, 3, 2, 0, 2, 1),
        (True, None, 4, 3, 0, 3, 1),
    ]


def test_upload_facets_sort_in_descending_lexicographic_order(report):
    rows = [
        make_reading(1, [1], upload_id=1, site_name=name) for name in ("b", "C", "")
    ]
    tables = {
        STAGING: [*rows, make_reading(upload_id=1)],
        ISSUES: [{"upload_id": 10}, {"upload_id": 9}],
    }
    assert report("filter_facets", tables, "facet position value") == [
        ("site", 1, "C"),
        ("site", 2, "b"),
        ("upload_id", 1, "9"),
        ("upload_id", 2, "10"),
    ]


def test_issue_trend_uses_utc_calendar_days(report):
    cases = [(1, "A"), (1, " a"), (7, None), (8, "B"), (15, "B")]
    issues = [
        {"created_at": late_utc_timestamp(n), "issue_type": "T", "site_name": site}
        for n, site in cases
    ]
    columns = "issue_date sites_affected issues_7d issues_prior_7d"
    assert report("issue_trend", {ISSUES: issues}, columns) == [
        (day(1), 1, 2, 0),
        (day(7), 0, 3, 0),
        (day(8), 1, 2, 2),
        (day(15), 1, 1, 2),
    ]


def test_delivery_delay_uses_first_upload_per_reading_date(report):
    uploads = [
        {"loaded_at": late_utc_timestamp(9)},
        {"loaded_at": late_utc_timestamp(30)},
        {},
    ]
    rows = [
        make_reading(n, upload_id=upload_id)
        for n, upload_id in ((1, 1), (2, 1), (2, 2), (3, 3))
    ]
    columns = "site_key days_delivered median_delay max_delay late_days"
    assert report(
        "site_delivery_delay", {STAGING: rows, UPLOADS: uploads}, columns
    ) == [("alder", 2, 7.5, 8, 1)]


def test_null_keys_are_not_counted_as_orphans_or_duplicates(report):
    tables = {
        SITES: [*ALDER, *ALDER, {}, {}],
        RULEBOOK: [make_rule(1, site_id=n) for n in (1, 9, 9, None)],
    }
    columns = "table_name row_count null_rows orphan_rows missing_ids"
    assert (RULEBOOK.name, 4, 1, 2, 1) in report("orphan_references", tables, columns)
    violations = report(
        "constraint_violations", tables, "table_name kind violating_rows"
    )
    assert [row for row in violations if row[-1]] == [
        (RULEBOOK.name, "required", 1),
        (RULEBOOK.name, "unique", 1),
        (SITES.name, "required", 2),
        (SITES.name, "unique", 1),
    ]


def test_ambiguous_names_exclude_tab_variants_and_inactive_aliases(report):
    tables = {
        SITES: [{"site_name": name} for name in ("Alder\t", " ALDER", "Alder")],
        SITE_ALIASES: [
            {"raw_site_name": "x", "is_active": True},
            {"raw_site_name": "X"},
        ],
        RULEBOOK: [make_rule(1), make_rule(2), make_rule(2, inverter_name="inv-1")],
    }
    columns = "table_name name_key mppt_no row_count winning_id"
    assert report("ambiguous_master_names", tables, columns) == [
        (RULEBOOK.name, "inv-1", 2, 2, 2),
        (SITES.name, "alder", None, 2, 2),
    ]


def test_capacity_reconciliation_deduplicates_rules(report):
    rules = [
        make_rule(
            1, dc_load_kw=6, strings_per_mppt=2, modules_per_string=3, total_modules=7
        ),
        make_rule(1, dc_load_kw=50, inverter_name="inv-1"),
        make_rule(2, total_modules=7),
    ]
    tables = {SITES: [{"dc_kw": 10}, {"dc_kw": 10}], RULEBOOK: rules}
    assert report(
        "capacity_reconciliation", tables, "rule_count gap_kw inconsistent_rules"
    ) == [(0, None, 0), (2, -4, 1)]


def test_rulebook_coverage_resolves_aliases(report):
    alias = {
        "site_id": 1,
        "raw_inverter_name": "roof",
        "metadata_inverter_name": "INV-1",
    }
    tables = {
        SITES: ALDER,
        RULEBOOK: [make_rule(1), make_rule(2), make_rule(1, inverter_name="INV-2")],
        INVERTER_ALIASES: [{**alias, "is_active": True}],
        STAGING: [
            make_reading(inverter_name=name) for name in ("Roof", "inv-1", "New", None)
        ],
    }
    assert report(
        "rulebook_coverage", tables, "inverter_key trackers staged_rows coverage"
    ) == [
        ("inv-1", 2, 2, "reporting"),
        ("inv-2", 1, 0, "silent"),
        ("new", 0, 1, "unlisted"),
    ]


def test_channel_total_exactly_at_tolerance_is_not_a_mismatch(report):
    rows = [
        make_reading(1, [60, 40], [500, 0, 700], idc_total=101.05, vdc_avg=593.9499),
        make_reading(1, [60, 40], [0], idc_total=101.0501, vdc_avg=5),
    ]
    columns = "staging_id measurement_type reported from_channels channels"
    assert report("channel_total_mismatch", {STAGING: rows}, columns) == [
        (1, "Voltage", Decimal("593.9499"), 600, 2),
        (2, "Current", Decimal("101.0501"), 100, 2),
    ]


def test_duplicate_keys_count_null_upload_id_as_one_upload(report):
    rows = [
        make_reading(1, [1], upload_id=1),
        make_reading(1, [1]),
        make_reading(2),
        make_reading(2, [0]),
    ]
    columns = "reading_date upload_count repeated_in_upload version_count"
    assert report(
        "duplicate_reading_keys", {STAGING: rows + [make_reading(None)] * 2}, columns
    ) == [(day(1), 2, False, 1), (day(2), 1, True, 2)]


def test_tab_is_not_counted_as_blank_key(report):
    rows = [
        make_reading(hw_id=hw_id, row_no=n)
        for n, hw_id in ((2, "\t"), (None, None), (4, " "), (5, ""))
    ]
    columns = "column_name row_count null_rows blank_rows first_row_no"
    assert report("null_key_report", {STAGING: rows}, columns)[:2] == [
        ("hw_id", 4, 1, 2, 4),
        ("inverter_name", 4, 0, 0, None),
    ]


def test_each_source_row_is_reconciled_once(report):
    def make_rows(*cases):
        return [make_reading(1, [amps], upload_id=1, row_no=n) for n, amps in cases]

    tables = {
        STAGING: make_rows((2, None), (2, 5), (3, 1), (4, 1), (None, 1)),
        HISTORY: make_rows((2, None), (3, None), (5, 1)),
    }
    columns = "only_staging only_history equal_rows different_rows fully_copied"
    assert report("staging_history_reconciliation", tables, columns) == [
        (1, 1, 1, 1, False)
    ]


def test_resend_diff_uses_last_row_of_latest_upload(report):
    staged_rows = [
        make_reading(1, [1, None, 3], upload_id=2, row_no=2),
        make_reading(1, [7], upload_id=2),
    ]
    tables = {
        VALIDATED: [make_validated_reading(1, [1, 2])],
        STAGING: [*staged_rows, make_reading(1, [8], upload_id=1, row_no=9)],
    }
    assert report(
        "resend_changes", tables, "column_name staging_id old_value new_value"
    ) == [("idc_2", 1, 2, None), ("idc_3", 1, None, 3)]


def test_spelling_deduplication_keeps_latest_upload(report):
    rows = [
        make_validated_reading(1, [1], source_upload_id=5),
        make_validated_reading(1, [1], hw_id="h1 ", source_upload_id=4),
        make_validated_reading(1, [None], inverter_name="inv-1"),
        make_validated_reading(1, [1], site_name="Other", site_id=2),
    ]
    columns = "validated_id kept_validated_id readings_differ"
    assert report("merge_spelling_duplicates", {VALIDATED: rows}, columns) == [
        (2, 1, False),
        (3, 1, True),
    ]


def test_rejected_row_is_recoverable_only_if_unknown_site_was_sole_error(report):
    errors = [
        (1, "SITE_NOT_FOUND"),
        (2, "SITE_NOT_FOUND"),
        (2, "MISSING_DATE"),
        (3, "SITE_NOT_FOUND"),
    ]
    tables = {
        SITES: ALDER,
        HISTORY: [make_reading(n, upload_id=1, row_no=n) for n in (1, 2, 3, 4)],
        ISSUES: [
            {"upload_id": 1, "row_no": n, "issue_type": t, "severity": "error"}
            for n, t in errors
        ],
        VALIDATED: [make_validated_reading(3)],
    }
    assert report("recoverable_rejected_rows", tables, "row_no site_id") == [(1, 1)]


def test_site_alias_suggestions_break_distance_ties_by_lowest_id(report):
    tables = {
        SITES: [{"site_name": "Elder"}, *ALDER],
        STAGING: [
            make_reading(site_name=name)
            for name in ("Older", "older ", "Aldre", "Al", "ALDER", "")
        ],
    }
    columns = "site_key staged_rows suggested_site_name distance"
    assert report("site_alias_suggestions", tables, columns) == [
        ("al", 1, None, None),
        ("aldre", 1, "Alder", 2),
        ("older", 2, "Elder", 1),
    ]


def test_inverter_alias_suggestion_requires_unique_inverter_number(report):
    tables = {
        SITES: ALDER,
        RULEBOOK: [
            make_rule(1, inverter_name=name) for name in ("INV-1", "inv-1", "A2", "B2")
        ],
        STAGING: [
            make_reading(inverter_name=name)
            for name in ("7 no. 01", "C2", "Roof", "a2")
        ],
    }
    columns = "inverter_key candidates suggested_inverter_name"
    assert report("inverter_alias_suggestions", tables, columns) == [
        ("7 no. 01", 1, "INV-1"),
        ("c2", 2, None),
        ("roof", 0, None),
    ]


def test_site_spellings_cluster_transitively_by_nonempty_raw_id(report):
    name_id_pairs = [
        ("C", "1"),
        ("B", " 1"),
        ("b", "2"),
        ("A", "2"),
        ("D", ""),
        ("A", ""),
    ]
    rows = [
        make_reading(site_name=name, raw_site_id=raw_id)
        for name, raw_id in name_id_pairs
    ]
    columns = "site_key cluster_key cluster_names cluster_raw_ids"
    assert report("site_identity_clusters", {STAGING: rows}, columns) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 0),
    ]


def test_collateral_loss_uses_cross_product_of_upload_sites_and_dates(report):
    upload_site_days = [
        (1, "A", 1),
        (1, "A", 1),
        (2, "A", 2),
        (3, "A", 3),
        (3, "B", 1),
        (4, "A", 4),
        (4, "B", 1),
    ]
    rows = [
        make_reading(n, upload_id=upload_id, site_name=site)
        for upload_id, site, n in upload_site_days
    ]
    columns = "site_name reading_date last_upload_id erased_by_upload_id lost_rows"
    assert report("replace_collateral_loss", {STAGING: rows}, columns) == [
        ("A", day(1), 1, 3, 2)
    ]
