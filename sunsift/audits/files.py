"""Profile pending daily files before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sunsift.functions.sql_text import any_null, sql_call
from sunsift.functions.text import strip
from sunsift.operators.daily_sheets import daily_cells
from sunsift.operators.sheets import with_parsed_values
from sunsift.schemas import PAYLOAD_TYPES, READING_KEY


def profile_daily_files(cleaned: DataFrame) -> DataFrame:
    """Return each upload's date range and its row, site, date and duplicate counts."""
    return (
        cleaned.groupBy("upload_id", *READING_KEY)
        .count()
        .groupBy("upload_id")
        .agg(
            expr("sum(count) AS row_count"),
            expr("min(reading_date) AS first_date"),
            expr("max(reading_date) AS last_date"),
            expr("count(DISTINCT site_name) AS site_count"),
            expr("count(DISTINCT reading_date) AS date_count"),
            expr(f"sum(IF({any_null(READING_KEY)}, 0, count - 1)) AS repeated_rows"),
        )
    )


def profile_coercion_failures(sheet_rows: DataFrame) -> DataFrame:
    """Count empty, parsed and unparseable cells per upload and non-string column.

    The result also includes the most frequent unparseable value.
    """
    typed_columns = {
        name: sql_type
        for name, sql_type in PAYLOAD_TYPES.items()
        if sql_type != "string"
    }
    unparsed_sql = sql_call(
        "array",
        (
            f"IF({name} IS NULL, coalesce({name}_cell, ''), NULL)"
            for name in typed_columns
        ),
    )
    # `text` is null for a parsed cell and an empty string for an empty cell.
    text_counts = (
        with_parsed_values(daily_cells(sheet_rows), typed_columns)
        .selectExpr("upload_id", f"posexplode({unparsed_sql}) AS (column_no, text)")
        .groupBy("upload_id", "column_no", strip("text").alias("text"))
        .count()
    )
    return text_counts.groupBy(
        "upload_id", lit(list(typed_columns))[col("column_no")].alias("column_name")
    ).agg(
        expr("sum(IF(text = '', count, 0)) AS empty_cells"),
        expr("sum(IF(text IS NULL, count, 0)) AS parsed_cells"),
        expr("sum(IF(text != '', count, 0)) AS lost_cells"),
        expr(
            "min_by(text, IF(text != '', struct(-count, text), NULL)) AS top_lost_text"
        ),
    )
