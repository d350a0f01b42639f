"""Evaluate monitoring alarms and diagnoses against field inspections of PV strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    max_by,
    struct,
)

from sunsift.functions.sql_text import round4
from sunsift.functions.text import loose_name_key
from sunsift.operators.joins import lookup
from sunsift.operators.strings import to_string_readings
from sunsift.schemas import CURRENTS, TRACKERS

FAULT_TYPES = ("open_string", "sensor_fault", "shading", "soiling")
FINDINGS = (*FAULT_TYPES, "by_design", "no_fault")
NO_EPISODE = "no_episode"
THRESHOLDS = (-2, -4, -6, -8, -10, -12, -15, -20, -30)

# Expected crew finding for each diagnosed cause that has no finding of the same name.
_CAUSE_TO_FINDING = {
    "tracker_offline": "open_string",
    "fewer_strings_by_design": "by_design",
    "unused_input": "by_design",
    NO_EPISODE: "no_fault",
}
_DEVICE_DAY_KEY = ["hw_id", "reading_date"]
_VISIT_KEY = [*_DEVICE_DAY_KEY, "string_number"]


def parse_crew_findings(inspections: DataFrame) -> DataFrame:
    """Return one ``finding`` per string visit, with the inspection date as ``reading_date``.

    Matching ignores case and surrounding whitespace. Free-text reports and reports without a
    device, date or valid channel are dropped. The latest remaining report per visit is kept.
    """
    return (
        inspections.withColumn("finding", loose_name_key("finding"))
        .withColumnRenamed("inspected_on", "reading_date")
        .dropna(subset=_DEVICE_DAY_KEY)
        .filter(col("finding").isin(*FINDINGS) & col("string_number").isin(*TRACKERS))
        .groupBy(*_VISIT_KEY)
        .agg(max_by("finding", "inspection_id").alias("finding"))
    )


def score_diagnoses(episodes: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count ``visits`` by diagnosed ``cause`` and crew ``finding``, and flag if they ``agree``.

    Each visit is matched to the episode of its string that covers the visit date. If episodes
    overlap because a device has two names, the longer one is used. Unmatched visits get the
    cause ``no_episode``.
    """
    daily_causes = (
        episodes.selectExpr("*", "explode(sequence(0, days - 1)) AS day_no")
        .withColumn("reading_date", date_add("first_date", "day_no"))
        .groupBy(*_VISIT_KEY)
        .agg(F.max(struct("days", "cause"))["cause"].alias("cause"))
    )
    return (
        lookup(parse_crew_findings(inspections), daily_causes, _VISIT_KEY)
        .fillna(NO_EPISODE, "cause")
        .groupBy("cause", "finding")
        .agg(count("*").alias("visits"))
        .withColumn("expected", col("cause"))
        .replace(_CAUSE_TO_FINDING, subset="expected")
        .selectExpr("cause", "finding", "visits", "finding = expected AS agree")
    )


def evaluate_thresholds(
    validated: DataFrame,
    inspections: DataFrame,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Compute alarm precision and recall against crew findings for each deviation threshold.

    Each visit uses its device's latest reading for that day and is excluded if the string's
    current is null. Crews target underperforming strings, so these metrics have selection bias
    and do not represent the fleet.
    """
    findings = parse_crew_findings(inspections)
    inspected_readings = (
        lookup(
            validated, findings.select(*_DEVICE_DAY_KEY), _DEVICE_DAY_KEY, "left_semi"
        )
        .groupBy(*_DEVICE_DAY_KEY)
        .agg(*(max_by(name, "validated_id").alias(name) for name in CURRENTS))
    )
    threshold_array = lit(sorted(set(map(float, thresholds)))).cast("array<double>")
    return (
        to_string_readings(inspected_readings)
        .join(findings, _VISIT_KEY)
        .withColumn("faulty", col("finding").isin(*FAULT_TYPES))
        .withColumn("threshold", explode(threshold_array))
        .selectExpr(
            "threshold", "faulty", f"{round4('deviation')} <= threshold AS alarm"
        )
        .groupBy("threshold")
        .agg(
            expr("count(*) AS visits"),
            expr("count_if(alarm AND faulty) AS faults_caught"),
            expr("count_if(faulty AND NOT alarm) AS faults_missed"),
            expr("count_if(alarm AND NOT faulty) AS false_alarms"),
        )
        .selectExpr(
            "*",
            "try_divide(faults_caught, faults_caught + false_alarms) AS precision",
            "try_divide(faults_caught, faults_caught + faults_missed) AS recall",
        )
    )
