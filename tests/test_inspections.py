"""Tests for evaluating alarms and diagnoses against field inspection reports."""

from sunsift.analytics.inspections import (
    parse_crew_findings,
    evaluate_thresholds,
    score_diagnoses,
)
from sunsift.queries.analytics import diagnosis_scorecard
from sunsift.schemas import INSPECTIONS, VALIDATED
from tests.support import day, make_dataframe, make_reading, collect_sorted_rows

EPISODE_SCHEMA = (
    "hw_id string, string_number int, first_date date, days int, cause string"
)


def make_inspections_df(spark, *visits):
    columns = ("hw_id", "string_number", "inspected_on", "finding")
    return make_dataframe(
        spark, INSPECTIONS, (dict(zip(columns, visit)) for visit in visits)
    )


def test_keeps_latest_valid_report_per_visit(spark):
    # Synthetic reports, most of them deliberately invalid.
    inspections_df = make_inspections_df(
        spark,
        ("H1", 1, day(1), "soiling"),
        ("H1", 1, day(1), " SHADING\xa0"),
        ("H1", 1, day(1), "gate locked"),
        ("H1", 2, day(1), None),
        ("H1", 7, day(1), "shading"),
        ("H1", None, day(1), "shading"),
        ("H1", 1, None, "shading"),
        (None, 1, day(1), "shading"),
    )
    assert collect_sorted_rows(parse_crew_findings(inspections_df)) == [
        ("H1", day(1), 1, "shading")
    ]


def test_scores_visit_against_longest_overlapping_episode(spark):
    episodes = [
        ("H1", 1, day(2), 4, "tracker_offline"),
        ("H1", 1, day(3), 3, "shading"),
    ]
    visits = [("H1", 1, day(day_no), "open_string") for day_no in (1, 2, 5, 6)]
    inspections_df = make_inspections_df(spark, *visits, ("H1", 2, day(3), "no_fault"))
    assert collect_sorted_rows(
        score_diagnoses(spark.createDataFrame(episodes, EPISODE_SCHEMA), inspections_df)
    ) == [
        ("no_episode", "no_fault", 1, True),
        ("no_episode", "open_string", 2, False),
        ("tracker_offline", "open_string", 2, True),
    ]


def test_deviation_equal_to_threshold_triggers_alarm(spark):
    outdated = make_reading(1, [10, 1, 1, 1, 1])
    latest = make_reading(1, [10, 9, 9.5, 5, None])
    findings = ["no_fault", "soiling", "shading", "by_design", "open_string"]
    inspections_df = make_inspections_df(
        spark, *(("H1", n, day(1), finding) for n, finding in enumerate(findings, 1))
    )
    metrics_df = evaluate_thresholds(
        make_dataframe(spark, VALIDATED, [outdated, latest]),
        inspections_df,
        [-5, -10, -60],
    )
    assert collect_sorted_rows(metrics_df) == [
        (-60, 4, 0, 2, 0, None, 0),
        (-10, 4, 1, 1, 1, 0.5, 0.5),
        (-5, 4, 2, 0, 1, 2 / 3, 1),
    ]


def test_most_sample_fleet_diagnoses_match_crew_findings(spark, fleet):
    scorecard_rows = (
        diagnosis_scorecard(spark, fleet).filter("cause != 'no_episode'").collect()
    )

    def compute_agreement_rate(rows):
        return sum(row.visits * row.agree for row in rows) / sum(
            row.visits for row in rows
        )

    assert compute_agreement_rate(scorecard_rows) > 0.7
    assert (
        compute_agreement_rate(
            [row for row in scorecard_rows if row.finding == "sensor_fault"]
        )
        > 0.5
    )
