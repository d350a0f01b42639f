"""Time series building blocks: PV string deviations, daily series and runs of consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from sunsift.functions.channels import (
    percent_deviation,
    is_weak,
    per_tracker,
    ticks,
    unpivot_trackers,
)
from sunsift.functions.sql_text import sql_call
from sunsift.schemas import INVERTER_COLUMNS, READING_KEY

# Per-inverter window. After deduplicate_inverter_days, the number of days bounds its size.
INVERTER_WINDOW = (
    f"PARTITION BY {', '.join(INVERTER_COLUMNS)} ORDER BY unix_date(reading_date)"
)


def deduplicate_inverter_days(
    validated: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest row (by ``validated_id``) of each inverter-day."""
    latest_values = (
        expr(f"max_by({name}, validated_id) AS {name}") for name in columns
    )
    return validated.groupBy(*READING_KEY).agg(*latest_values)


def with_deviations(readings: DataFrame) -> DataFrame:
    """Add ``current_<n>`` and ``best_current`` in ticks, and the unrounded ``deviation_<n>``."""
    return (
        readings.selectExpr("*", *per_tracker(f"{ticks('idc_{n}')} AS current_{{n}}"))
        .selectExpr(
            "*", f"{sql_call('greatest', per_tracker('current_{n}'))} AS best_current"
        )
        .selectExpr(
            "*",
            *per_tracker(
                f"{percent_deviation('current_{n}', 'best_current')} AS deviation_{{n}}"
            ),
        )
    )


def expand_strings(deviations: DataFrame, **extra_templates: str) -> DataFrame:
    """Unpivot the output of :func:`with_deviations` to one row per string with a non-null current.

    Adds ``string_number``, ``current``, ``deviation`` and ``weak``, and a column for each
    per-tracker template in ``extra_templates``.
    """
    templates = {
        "current": "current_{n}",
        "deviation": "deviation_{n}",
        **extra_templates,
    }
    return (
        deviations.selectExpr("*", unpivot_trackers("string_number", **templates))
        .filter("current IS NOT NULL")
        .selectExpr("*", f"{is_weak('deviation')} AS weak")
    )


def to_string_readings(readings: DataFrame, **extra_templates: str) -> DataFrame:
    """Compute deviations for ``readings`` and unpivot them with :func:`expand_strings`."""
    return expand_strings(with_deviations(readings), **extra_templates)


def aggregate_consecutive_days(
    daily_rows: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate each key's maximal runs of consecutive dates. Expects one row per key and date.

    Returns ``first_date``, ``last_date``, ``days`` and the SQL ``agg_exprs`` for each run. Uses the
    gaps-and-islands technique: within a run, the date minus the row number is constant.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("reading_date"))
    date_range_exprs = (
        "min(reading_date) AS first_date",
        "max(reading_date) AS last_date",
        "int(count(*)) AS days",
    )
    return (
        daily_rows.withColumn("run", unix_date("reading_date") - row_number)
        .groupBy(*keys, "run")
        .agg(*map(expr, (*date_range_exprs, *agg_exprs)))
        .drop("run")
    )
