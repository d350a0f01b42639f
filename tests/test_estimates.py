"""Test sketch error bounds and compare models with brute-force results or naive baselines."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import date_add, expr, lit

from sunsift.analytics.sketches import (
    find_frequent_issue_sites,
    estimate_distinct_devices,
)
from sunsift.models.behaviour import cluster_strings, describe_clusters
from sunsift.models.day_effects import solve_equations
from sunsift.models.diagnosis import diagnose_faults
from sunsift.models.expected_current import predict_current
from sunsift.models.voltage_bands import compute_voltage_bands
from sunsift.models.weather import adjust_for_weather
from sunsift.schemas import INVERTER_ALIASES, RULEBOOK, VALIDATED
from sunsift.sources.store import read_tables
from tests.support import (
    day,
    make_dataframe,
    make_reading,
    collect_sorted_rows,
    run_sql,
)


def read_validated_rows(store_path, condition="true"):
    return run_sql(
        store_path, f"FROM daily_validated_data WHERE {condition}"
    ).to_pylist()


def get_holdout_start_date(store_path):
    return min(
        sorted({row["reading_date"] for row in read_validated_rows(store_path)})[-14:],
        default=None,
    )


def test_device_sketches_stay_accurate_for_a_large_fleet(spark):
    readings_df = spark.range(280_000).select(
        expr("string(id DIV 2) AS hw_id"),
        date_add(lit(day(1)), expr("int(id % 7)")).alias("reading_date"),
    )
    for grain, _, _, device_count in collect_sorted_rows(
        estimate_distinct_devices(readings_df)
    ):
        assert device_count == pytest.approx(
            40_000 if grain == "day" else 140_000, rel=0.05
        )


def assert_frequent_sites(result_df, exact_counts):
    totals = Counter(issue_type for issue_type, _ in exact_counts.elements())
    estimates = {
        (issue_type, site): rest
        for issue_type, site, *rest in collect_sorted_rows(result_df)
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[0]]
        assert exact_counts[key] >= 0.005 * total >= abs(estimate - exact_counts[key])


def test_finds_frequent_sites_when_cardinality_exceeds_sketch_capacity(spark):
    site_expr = (
        "CASE WHEN id % 100 = 0 THEN 'edge' WHEN id % 3 = 0 THEN 'hot'"
        " WHEN id % 150 = 1 THEN 'rare' ELSE string(id) END"
    )
    issues_df = spark.range(150_000).selectExpr(
        "'T' AS issue_type", f"{site_expr} AS site_name"
    )
    assert_frequent_sites(
        find_frequent_issue_sites(issues_df), Counter(collect_sorted_rows(issues_df))
    )


def compute_sigma_clipped_band(values):
    """Apply three-sigma clipping in exact arithmetic; return the inlier count, mean and bounds."""
    mean = sum(values) / len(values)
    variance = sum((value - mean) ** 2 for value in values) / len(values)
    inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
    if len(inliers) < len(values):
        return compute_sigma_clipped_band(inliers)
    return (
        len(inliers),
        float(mean),
        mean - 3 * math.sqrt(variance),
        mean + 3 * math.sqrt(variance),
    )


@pytest.mark.parametrize("max_values_in_task", [100_000, 1])
def test_voltage_at_exactly_three_sigma_is_not_clipped(spark, max_values_in_task):
    rows = [
        make_reading(
            day_no, voltages=[600.1 + (day_no == 1) * site_id * 0.0137], site_id=site_id
        )
        for site_id in range(1, 60)
        for day_no in range(1, 11)
    ]
    assert (
        collect_sorted_rows(
            compute_voltage_bands(
                make_dataframe(spark, VALIDATED, rows), max_values_in_task
            ),
            "kept_count",
        )
        == [(10,)] * 59
    )


def compute_expected_least_squares(rows):
    rows_by_site, expected = defaultdict(list), {}
    for row in rows:
        rows_by_site[row["site_id"]].append(row)
    for site_rows in rows_by_site.values():
        levels = [
            (column, value)
            for column in ("hw_id", "reading_date")
            for value in {row[column] for row in site_rows}
        ]
        design_matrix = np.array(
            [[row[column] == value for column, value in levels] for row in site_rows],
            dtype=float,
        )
        effects = np.linalg.lstsq(
            design_matrix,
            np.log([float(row["idc_total"]) for row in site_rows]),
            rcond=1e-10,
        )[0]
        expected.update(
            zip(
                (row["validated_id"] for row in site_rows),
                np.exp(design_matrix @ effects),
            )
        )
    return expected


@pytest.mark.parametrize("max_rows_in_task", [500_000, 20])
def test_weather_adjustment_matches_least_squares_with_sparse_overlap(
    spark, max_rows_in_task
):
    rng = random.Random(0)
    device_days = [
        (device, day_no)
        for device in [*range(80), 200, 201]
        for day_no in (device + 1, device + 2, device + 3, device + 3)
    ]
    rows = [
        make_reading(
            day_no,
            validated_id=n,
            site_id=1,
            hw_id=f"H{device}",
            idc_total=rng.randint(1, 90),
        )
        for n, (device, day_no) in enumerate(device_days)
    ]
    fitted_df = adjust_for_weather(
        make_dataframe(spark, VALIDATED, rows), max_rows_in_task
    )
    assert dict(
        collect_sorted_rows(fitted_df, "validated_id", "expected_idc")
    ) == pytest.approx(compute_expected_least_squares(rows), rel=1e-9)


def test_predict_current_at_least_halves_device_mean_baseline_error(spark, fleet):
    result = predict_current(
        *read_tables(spark, fleet, VALIDATED, INVERTER_ALIASES, RULEBOOK)
    )
    cutoff = get_holdout_start_date(fleet)
    train_currents = defaultdict(list)
    for row in read_validated_rows(
        fleet, f"site_id IS NOT NULL AND idc_total > 0 AND reading_date < '{cutoff}'"
    ):
        for key in ((row["site_id"], row["hw_id"]), "all"):
            train_currents[key].append(float(row["idc_total"]))
    cases = collect_sorted_rows(
        result.predictions, "site_id", "hw_id", "idc_total", "expected_idc"
    )
    model_error = np.median(
        [abs(float(actual) - predicted) for *_, actual, predicted in cases]
    )
    baseline_error = np.median(
        [
            abs(
                float(case[2])
                - np.mean(train_currents.get(case[:2], train_currents["all"]))
            )
            for case in cases
        ]
    )
    assert model_error <= baseline_error / 2
    assert (result.error, result.plain_error) == pytest.approx(
        (model_error, baseline_error), rel=0.01
    )


def test_prediction_uses_string_count_for_unseen_devices_and_requires_training_data(
    spark,
):
    rules = [
        {"site_id": 1, "inverter_name": f"INV-{n}", "mppt_no": 1, "strings_per_mppt": n}
        for n in (1, 3)
    ]
    design_dfs = make_dataframe(spark, INVERTER_ALIASES, []), make_dataframe(
        spark, RULEBOOK, rules
    )
    rows = [make_reading(day_no, site_id=1, idc_total=10) for day_no in (1, 2)]
    rows += [
        make_reading(2, site_id=1, hw_id="new", inverter_name="INV-3", idc_total=1)
    ]
    validated_df = make_dataframe(spark, VALIDATED, rows)
    predictions_df = predict_current(
        validated_df, *design_dfs, held_out_dates=1
    ).predictions
    assert dict(
        collect_sorted_rows(predictions_df, "hw_id", "expected_idc")
    ) == pytest.approx({"H1": 10, "new": 30})
    assert predict_current(validated_df, *design_dfs).predictions.isEmpty()


def test_healthy_intermittent_undersized_and_dead_strings_cluster_separately(spark):
    rows = [
        make_reading(day_no, [10, 10, 10 - 5 * (day_no % 2), 5, 0])
        for day_no in range(1, 15)
    ]
    clustered_df = cluster_strings(make_dataframe(spark, VALIDATED, rows))
    assert collect_sorted_rows(describe_clusters(clustered_df)) == [
        pytest.approx(row)
        for row in [(0, 2, 0, 0), (1, 1, -25, 25), (2, 1, -50, 0), (3, 1, -100, 0)]
    ]


def test_diagnoses_injected_faults(spark):
    # Synthetic faults on tracker 2, starting on day 6: (daily currents as % of tracker 1, voltage).
    faults = {
        "open_string": ([67, 66, 67, 68, 66, 67], 600),
        "tracker_offline": ([0] * 6, 0),
        "shading": ([88, 80, 86, 78, 87, 81], 590),
        "soiling": ([96, 93, 91, 89, 88, 87, 86], 600),
        "sensor_fault": ([67, 66, 67, 68, 66, 67], 600),
        "fewer_strings_by_design": ([67, 66, 67, 68, 66, 67], 600),
        "sensor_fault, in the total too": ([84, 85, 84, 85], 600),
        "sensor_fault, around the limit": ([88, 91, 89, 88, 89], 600),
        "open_string, one after another": ([67, 33, 33, 20], 600),
        "shading, in steady sun": ([94, 87, 86, 87], 600),
    }
    rules, rows = [], []
    for cause, (current_pcts, voltage) in faults.items():
        inverter_key = {"site_id": 1, "inverter_name": cause}
        string_counts = (3, 2 if cause == "fewer_strings_by_design" else 3)
        rules += [
            {**inverter_key, "mppt_no": n, "strings_per_mppt": count}
            for n, count in enumerate(string_counts, 1)
        ]
        for day_no, pct in enumerate([99] * 5 + current_pcts, 1):
            healthy_current = 20 + day_no % 4
            total = healthy_current * (2 if cause == "sensor_fault" else 1 + pct / 100)
            rows.append(
                make_reading(
                    day_no,
                    [healthy_current, healthy_current * pct / 100],
                    [600, voltage],
                    idc_total=total,
                    **inverter_key,
                )
            )
    diagnoses_df = diagnose_faults(
        make_dataframe(spark, VALIDATED, rows),
        make_dataframe(spark, INVERTER_ALIASES, []),
        make_dataframe(spark, RULEBOOK, rules),
    )
    expected = [(name, name.partition(",")[0]) for name in sorted(faults)]
    assert collect_sorted_rows(diagnoses_df, "inverter_name", "cause") == expected


def test_every_string_is_assigned_to_nearest_centroid(spark):
    rng = random.Random(0)
    rows = [
        make_reading(1, [100, rng.uniform(40, 60)], hw_id=f"H{n}") for n in range(1500)
    ]
    clustered_df = cluster_strings(
        make_dataframe(spark, VALIDATED, rows), min_readings=1
    )
    centroids = np.array(
        collect_sorted_rows(
            describe_clusters(clustered_df), "cluster", "mean_deviation"
        )
    )[:, 1]
    for deviation, cluster in collect_sorted_rows(
        clustered_df, "mean_deviation", "cluster"
    ):
        assert np.abs(centroids - deviation).argmin() == cluster


def test_inconsistent_day_effect_equations_raise():
    inconsistent_equations = {
        "site_id": [1] * 4,
        "reading_date": [day(1), day(1), day(2), day(2)],
        "other_date": [day(1), day(2)] * 2,
        "coefficient": [1.0, -1.0, -1.0, 1.0],
        "right_side": [1.0, 0.0, 0.0, 1.0],
        "weight": [1.0, 0.0, 0.0, 1.0],
    }
    with pytest.raises(ArithmeticError, match="don't converge"):
        solve_equations(pa.table(inconsistent_equations))
