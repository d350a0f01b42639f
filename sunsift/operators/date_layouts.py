"""Parse non-ISO date strings using one format per file, inferred from the file's values.

Trying several formats for each value would parse 3/4/2024 and 13/4/2024 in the same file as dates
in different months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from sunsift.functions.cells import date_format_to_regex, parse_date_with_format
from sunsift.functions.sql_text import sql_call
from sunsift.operators.joins import lookup
from sunsift.workspace import materialize

COMMON_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy")


@dataclass(frozen=True)
class DateRules:
    """Date parsing configuration for a load.

    Each file is parsed with one format from ``layouts``, or ``yyyy-MM-dd`` if none are given.
    Values that fail to parse are retried with ``fallbacks``, which may be any Spark date patterns.
    """

    layouts: Sequence[str] = ()
    fallbacks: Sequence[str] = ()

    def __post_init__(self) -> None:
        for fmt in self.layouts:
            date_format_to_regex(fmt)


ISO_DATES = DateRules()


def detect_date_formats(
    df: DataFrame, date_col: str, formats: Sequence[str]
) -> DataFrame:
    """Detect each upload's ``date_layout``: the first format matching its first parseable value.

    ``dates_doubtful`` is true if another format parses at least as many values, meaning day and
    month may be swapped. Uploads with no parseable values have no format and are not flagged.
    """
    formats = list(dict.fromkeys(formats))
    parsed_row_numbers = (
        when(
            parse_date_with_format(col(date_col), fmt).isNotNull(), col("row_no")
        ).alias(f"read_{i}")
        for i, fmt in enumerate(formats)
    )
    format_stats = (
        f"struct(min(read_{i}) AS first_row, {i} AS place, count(read_{i}) AS cells)"
        for i in range(len(formats))
    )
    return (
        df.select("upload_id", *parsed_row_numbers)
        .groupBy("upload_id")
        .agg(expr(f"{sql_call('array', format_stats)} AS tallies"))
        .selectExpr(
            "*", "array_min(filter(tallies, tally -> tally.cells > 0)) AS chosen"
        )
        .select(
            "upload_id",
            get(lit(formats), col("chosen.place")).alias("date_layout"),
            expr(
                "size(filter(tallies, tally -> tally.cells >= chosen.cells)) > 1 AS dates_doubtful"
            ),
        )
    )


def parse_dates(
    df: DataFrame, date_col: str, formats: Sequence[str] = COMMON_DATE_FORMATS
) -> DataFrame:
    """Add the :func:`detect_date_formats` columns and ``reading_date``, parsed in that format."""
    detected = materialize(detect_date_formats(df, date_col, formats))
    parsed_dates = (
        when(col("date_layout") == fmt, parse_date_with_format(col(date_col), fmt))
        for fmt in formats
    )
    return lookup(df, detected, ["upload_id"]).withColumn(
        "reading_date", coalesce(*parsed_dates)
    )
