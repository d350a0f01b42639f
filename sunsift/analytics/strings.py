"""Time-series analyses of individual PV strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, greatest

from sunsift.functions.channels import (
    WEAK_CURRENT_THRESHOLD,
    current_category,
    per_tracker,
    ticks,
    unpivot_trackers,
)
from sunsift.functions.sql_text import sql_call, sorted_array_median, round4
from sunsift.operators.names import with_design
from sunsift.operators.partitioning import stage_break
from sunsift.operators.ranking import top_n_per_key
from sunsift.operators.strings import (
    INVERTER_WINDOW,
    deduplicate_inverter_days,
    aggregate_consecutive_days,
    to_string_readings,
    with_deviations,
)
from sunsift.schemas import CURRENTS, INVERTER_COLUMNS

STRING_KEY = (*INVERTER_COLUMNS, "string_number")

MIN_EPISODE_DAYS = 3
MIN_READINGS = 14


def find_weak_episodes(
    validated: DataFrame, min_days: int = MIN_EPISODE_DAYS
) -> DataFrame:
    """Find episodes of consecutive days on which a string is weak, and flag ongoing ones."""
    window_sql = f"OVER ({INVERTER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    last_read_sql = f"max(IF(idc_{{n}} IS NULL, NULL, reading_date)) {window_sql} AS last_read_{{n}}"
    daily_readings = deduplicate_inverter_days(validated, CURRENTS).selectExpr(
        "*", *per_tracker(last_read_sql)
    )
    episodes = aggregate_consecutive_days(
        to_string_readings(daily_readings, last_read="last_read_{n}").filter("weak"),
        STRING_KEY,
        "avg(deviation) AS mean_deviation",
        "min(deviation) AS worst_deviation",
        "any(reading_date = last_read) AS ongoing",
    )
    return episodes.filter(f"days >= {min_days}")


def rank_worst_strings(validated: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each site's ``top_n`` strings, ranked by total current lost on weak days."""
    string_columns = ["hw_id", "inverter_name", "string_number"]
    readings = validated.filter("site_id IS NOT NULL").withColumn(
        "best", greatest(*CURRENTS)
    )
    losses = (
        to_string_readings(readings, amps="idc_{n}")
        .groupBy("site_id", *string_columns)
        .agg(
            expr("count(*) AS readings"),
            expr("count_if(weak) AS weak_readings"),
            expr("sum(IF(weak, best - amps, NULL)) AS lost_amp_days"),
        )
        .filter("weak_readings > 0")
    )
    return top_n_per_key(
        losses, ["site_id"], [desc("lost_amp_days"), *string_columns], top_n
    ).select(
        "site_id",
        "position",
        *string_columns,
        "readings",
        "weak_readings",
        "lost_amp_days",
    )


def category_transitions(validated: DataFrame) -> DataFrame:
    """Count string transitions between anomaly categories on consecutive days."""
    daily_deviations = with_deviations(
        deduplicate_inverter_days(validated, CURRENTS)
    ).selectExpr(
        f"datediff(reading_date, lag(reading_date) OVER ({INVERTER_WINDOW})) AS days_since",
        *per_tracker("deviation_{n}"),
        *per_tracker(
            f"lag(deviation_{{n}}) OVER ({INVERTER_WINDOW}) AS previous_{{n}}"
        ),
    )
    unpivot_sql = unpivot_trackers(
        "string_number", before=round4("previous_{n}"), after=round4("deviation_{n}")
    )
    return (
        daily_deviations.filter("days_since = 1")
        .selectExpr(unpivot_sql)
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .groupBy(
            expr(f"{current_category('before')} AS from_category"),
            expr(f"{current_category('after')} AS to_category"),
        )
        .agg(expr("count(*) AS transitions"))
        .selectExpr(
            "*",
            "transitions / sum(transitions) OVER (PARTITION BY from_category) AS share",
        )
    )


def estimate_strings_down(
    validated: DataFrame, inverter_aliases: DataFrame, rulebook: DataFrame
) -> DataFrame:
    """Estimate the number of offline strings and the lost kW for each underperforming tracker.

    The tracker with the highest current per string is the reference. A floating-point prefilter
    selects the few candidates, whose working strings are then counted with integer arithmetic.
    """
    design_columns = ["strings_per_mppt", "dc_load_kw"]
    is_valid_sql = "idc_{n} >= 0 AND strings_per_mppt_{n} > 0"
    valid_current_sql = f"IF({is_valid_sql}, {ticks('idc_{n}')}, NULL) AS current_{{n}}"
    current_per_string_sql = (
        "struct(try_divide(current_{n}, strings_per_mppt_{n}) AS unit,"
        " bigint(current_{n}) AS current, strings_per_mppt_{n} AS strings)"
    )
    unpivot_sql = unpivot_trackers(
        "mppt_no", **{name: f"{name}_{{n}}" for name in ("current", *design_columns)}
    )
    # Tracker current divided by the reference current per string, rounded half up.
    working_strings_sql = "(CAST(current * 2 AS decimal(15)) * best.strings + best.current) DIV (best.current * 2)"
    return (
        with_design(validated, inverter_aliases, rulebook, design_columns)
        .selectExpr("*", *per_tracker(valid_current_sql))
        .transform(stage_break)
        .selectExpr(
            "*", f"{sql_call('greatest', per_tracker(current_per_string_sql))} AS best"
        )
        .selectExpr("*", unpivot_sql)
        .filter("current < coalesce(best.unit, 0) * (strings_per_mppt - 0.4D)")
        .selectExpr(
            "*",
            f"IF(best.unit > 0, int(strings_per_mppt - {working_strings_sql}), 0) AS strings_down",
        )
        .filter("strings_down >= 1")
        .selectExpr(
            "validated_id",
            "mppt_no",
            "site_id",
            "reading_date",
            "strings_per_mppt",
            "strings_down",
            "double(dc_load_kw) * strings_down / strings_per_mppt AS lost_kw",
        )
    )


def find_baseline_drops(
    validated: DataFrame, window_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Find readings whose deviation is well below the string's rolling median of prior days."""
    window_sql = f"OVER ({INVERTER_WINDOW} RANGE BETWEEN {window_days} PRECEDING AND 1 PRECEDING)"
    daily_deviations = with_deviations(
        deduplicate_inverter_days(validated, CURRENTS)
    ).selectExpr(
        "*", *per_tracker(f"collect_list(deviation_{{n}}) {window_sql} AS recent_{{n}}")
    )
    unpivot_sql = unpivot_trackers(
        "string_number", deviation="deviation_{n}", recent="sort_array(recent_{n})"
    )
    return (
        daily_deviations.selectExpr(*INVERTER_COLUMNS, "reading_date", unpivot_sql)
        .selectExpr(
            *STRING_KEY,
            "reading_date",
            "deviation",
            f"{sorted_array_median('recent')} AS baseline",
            "size(recent) AS baseline_days",
        )
        .filter(col("baseline_days") >= min_days)
        .filter(f"{round4('deviation - baseline')} <= {WEAK_CURRENT_THRESHOLD}")
    )


def fit_degradation_trends(
    validated: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Fit a least-squares slope to each string's deviation over the days its inverter produced."""
    return (
        to_string_readings(validated)
        .filter("best_current > 0")
        .groupBy(*STRING_KEY)
        .agg(
            expr("count(*) AS readings"),
            expr("max(reading_date) AS last_date"),
            expr("avg(deviation) AS mean_deviation"),
            expr(
                "coalesce(regr_slope(deviation, unix_date(reading_date)), 0) AS slope_per_day"
            ),
        )
        .filter(f"readings >= {min_readings}")
    )
