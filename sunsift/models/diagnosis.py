"""Classify the likely cause of each weak-string episode from its current and voltage pattern.

Causes are distinguished by their effect on a tracker, and each episode includes the evidence for a
technician to review. :mod:`sunsift.analytics.inspections` scores them against crew reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunsift.analytics.strings import MIN_EPISODE_DAYS, STRING_KEY
from sunsift.functions.channels import WEAK_CURRENT_THRESHOLD, per_tracker, ticks
from sunsift.functions.sql_text import sql_call, total
from sunsift.operators.names import with_design
from sunsift.operators.partitioning import stage_break
from sunsift.operators.strings import (
    INVERTER_WINDOW,
    expand_strings,
    deduplicate_inverter_days,
    aggregate_consecutive_days,
    with_deviations,
)
from sunsift.schemas import CHANNELS, VOLTAGES

# The minimum percentage-point change between consecutive readings that counts as a jump, and how
# far to look back for one.
JUMP_THRESHOLD_POINTS = 8
LOOKBACK_DAYS = 30

_LOST_STRINGS_SQL = "(-design_deviation / 100 * strings_per_mppt)"

# (cause, SQL condition) pairs in priority order; the first match applies.
CAUSE_RULES = (
    # The inverter total includes the channel's missing current, or the reading is implausible.
    (
        "sensor_fault",
        "share_in_total BETWEEN 0.7 AND 1.3 OR deviation < -100 OR is_frozen",
    ),
    # The channel has no strings by design and has never carried current.
    ("unused_input", "NOT ever_produced AND coalesce(strings_per_mppt, 0) = 0"),
    # No current or voltage, which points to a fuse, a switch or the tracker itself.
    ("tracker_offline", "deviation <= -97 AND voltage_ratio < 0.2"),
    ("open_string", "deviation <= -97"),
    # Per-string current matches the other trackers; this one just has fewer strings.
    ("fewer_strings_by_design", f"design_deviation > {WEAK_CURRENT_THRESHOLD}"),
    # A steady loss equal to a whole number of parallel strings.
    (
        "open_string",
        f"jitter < 2.5 AND rint({_LOST_STRINGS_SQL}) >= 1"
        f" AND abs({_LOST_STRINGS_SQL} - rint({_LOST_STRINGS_SQL})) <= 0.04 * strings_per_mppt",
    ),
    # On a previously healthy tracker, this loss is too large for shading, soiling or sensor error.
    (
        "open_string",
        "design_deviation <= -40 AND (strings_per_mppt > 0 OR onset_step <= -10)",
    ),
    # Shading varies with the weather, and bypass diodes pull the voltage down.
    ("shading", "(jitter >= 2.5 AND design_deviation > -25) OR voltage_ratio < 0.9"),
    # The loss is steady but not a whole string, and is either sudden or too large for soiling. The
    # sensor reads low, which an inverter total that only sums the channels cannot reveal.
    (
        "sensor_fault",
        "last_jump <= -10 OR (design_deviation <= -17 AND strings_per_mppt > 0)",
    ),
    # Soiling builds up gradually, so the episode starts without a step change.
    ("soiling", "abs(onset_step) < 5 AND last_jump IS NULL AND design_deviation > -25"),
    # A small step down or a recent intermittent loss suggests shading as the sky clears.
    ("shading", "onset_step <= -5 OR last_jump IS NOT NULL OR jitter >= 2.5"),
)
UNKNOWN_CAUSE = "unclear"


def diagnose_faults(
    validated: DataFrame,
    inverter_aliases: DataFrame,
    rulebook: DataFrame,
    min_days: int = MIN_EPISODE_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return one row per weak-string episode, with its ``cause`` and the supporting evidence.

    Medians over the episode: ``deviation`` from the best string; ``design_deviation``, the same per
    installed string; ``voltage_ratio`` to the best tracker; ``jitter``, the day-to-day change; and
    ``share_in_total``, the fraction of the missing current that the inverter total includes.
    ``onset_step`` is the change at the start of the episode. ``last_jump`` is the latest jump in
    the ``lookback_days`` up to that start, since a missing day splits a fault into episodes.
    """
    columns = ["site_id", "idc_total", *CHANNELS]
    inverter_days = with_design(
        deduplicate_inverter_days(validated, columns),
        inverter_aliases,
        rulebook,
        ["strings_per_mppt"],
    )
    median_columns = (
        "deviation",
        "design_deviation",
        "voltage_ratio",
        "share_in_total",
    )
    episodes = aggregate_consecutive_days(
        _compute_weak_reading_evidence(inverter_days, lookback_days),
        STRING_KEY,
        "max_by(site_id, reading_date) AS site_id",
        "max_by(strings, reading_date) AS strings_per_mppt",
        *(f"median({name}) AS {name}" for name in median_columns),
        "median(abs(step)) AS jitter",
        "min_by(step, reading_date) AS onset_step",
        "min_by(jump, reading_date) AS last_jump",
        "min(current) = max(current) AND min(current) > 0"
        " AND min(best_current) < max(best_current) AS is_frozen",
        "any(ever_produced) AS ever_produced",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'" for cause, condition in CAUSE_RULES
    )
    return episodes.filter(f"days >= {min_days}").selectExpr(
        "*", f"CASE {when_clauses} ELSE '{UNKNOWN_CAUSE}' END AS cause"
    )


def _compute_weak_reading_evidence(
    inverter_days: DataFrame, lookback_days: int
) -> DataFrame:
    per_string = (
        "IF(strings_per_mppt_{n} > 0, current_{n} / strings_per_mppt_{n}, NULL)"
    )
    # Fall back to the raw deviation without a design rule. An inverter with no output gives no
    # evidence.
    by_design = f"coalesce(100 * try_divide({per_string}, best_per_string) - 100, deviation_{{n}})"
    previous_deviation = f"lag(by_design_{{n}}) IGNORE NULLS OVER ({INVERTER_WINDOW})"
    last_jump = (
        f"last(IF(abs(step_{{n}}) >= {JUMP_THRESHOLD_POINTS}, step_{{n}}, NULL)) IGNORE NULLS"
        f" OVER ({INVERTER_WINDOW} RANGE {lookback_days} PRECEDING)"
    )
    series = (
        stage_break(with_deviations(inverter_days))
        .selectExpr(
            "*", f"{sql_call('greatest', per_tracker(per_string))} AS best_per_string"
        )
        .selectExpr(
            "*",
            f"double({sql_call('greatest', VOLTAGES)}) AS best_voltage",
            f"{ticks('idc_total')} - {total(per_tracker('current_{n}'))} AS unexplained",
            *per_tracker(f"IF(best_current > 0, {by_design}, NULL) AS by_design_{{n}}"),
        )
        .selectExpr(
            "*",
            *per_tracker(f"by_design_{{n}} - {previous_deviation} AS step_{{n}}"),
            *per_tracker(f"max(current_{{n}}) OVER ({INVERTER_WINDOW}) AS peak_{{n}}"),
        )
        .selectExpr("*", *per_tracker(f"{last_jump} AS jump_{{n}}"))
    )
    readings = expand_strings(
        series,
        strings="strings_per_mppt_{n}",
        design_deviation="by_design_{n}",
        step="step_{n}",
        jump="jump_{n}",
        ever_produced="peak_{n} > 0",
        voltage="vdc_{n}",
    )
    return readings.filter("weak").selectExpr(
        "*",
        "try_divide(voltage, best_voltage) AS voltage_ratio",
        "try_divide(unexplained, best_current - current) AS share_in_total",
    )
