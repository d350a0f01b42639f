"""Replace readings that are superseded by later uploads.

An upload covers the Cartesian product of its site names and dates, and replaces older rows for
those site-days. To avoid materializing that product, its dates are packed into one bitmask per
32-day block, so coverage takes one row per upload, site and block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from sunsift.functions.sql_text import sql_call
from sunsift.operators.joins import lookup
from sunsift.workspace import materialize

_BLOCK_DAYS = 32
_BLOCK = f"floor(unix_date(reading_date) / {_BLOCK_DAYS}) AS block"
_DAY_IN_BLOCK = f"pmod(unix_date(reading_date), {_BLOCK_DAYS})"


def get_latest_coverage(uploaded: DataFrame) -> DataFrame:
    """Return the highest upload ID in ``uploaded`` covering each day, per site and block."""
    latest_upload_exprs = (
        f"max(IF(getbit(days, {day}) = 1, upload_id, NULL))"
        for day in range(_BLOCK_DAYS)
    )
    return materialize(
        _get_upload_coverage(uploaded)
        .groupBy("site_name", "block")
        .agg(expr(f"{sql_call('array', latest_upload_exprs)} AS claimants"))
    )


def filter_replaced(stored: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return previously stored rows that are replaced by an upload in ``coverage``."""
    return (
        _with_covering_upload(stored, coverage)
        .filter("claimed_by IS NOT NULL")
        .drop("claimed_by")
    )


def exclude_replaced(stored: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return previously stored rows that are not replaced by any upload in ``coverage``."""
    return (
        _with_covering_upload(stored, coverage)
        .filter("claimed_by IS NULL")
        .drop("claimed_by")
    )


def mark_superseded(uploaded: DataFrame, coverage: DataFrame) -> DataFrame:
    """Flag uploaded rows as ``superseded`` when a later upload covers the same site-day."""
    superseded = expr("coalesce(claimed_by > upload_id, false)")
    return (
        _with_covering_upload(uploaded, coverage)
        .withColumn("superseded", superseded)
        .drop("claimed_by")
    )


def exclude_superseded(uploaded: DataFrame, coverage: DataFrame) -> DataFrame:
    return (
        mark_superseded(uploaded, coverage).filter("NOT superseded").drop("superseded")
    )


def find_erased_site_days(staged: DataFrame) -> DataFrame:
    """Find site-days that a later upload covers without providing replacement rows.

    Returns the last upload containing each site-day, its row count for that site-day, and the first
    upload that erases those rows. Join fan-out is bounded by the 32 days per site and block.
    """
    last_uploads = (
        staged.dropna(subset=["upload_id", "site_name", "reading_date"])
        .groupBy("site_name", "reading_date", "upload_id")
        .count()
        .groupBy("site_name", "reading_date")
        .agg(
            F.max("upload_id").alias("last_upload_id"),
            max_by("count", "upload_id").alias("lost_rows"),
        )
    )
    return (
        lookup(
            _get_upload_coverage(staged),
            last_uploads.selectExpr("*", _BLOCK),
            ["site_name", "block"],
            "inner",
        )
        .filter(f"upload_id > last_upload_id AND getbit(days, {_DAY_IN_BLOCK}) = 1")
        .groupBy("site_name", "reading_date", "last_upload_id")
        .agg(
            F.min("upload_id").alias("erased_by_upload_id"),
            F.min("lost_rows").alias("lost_rows"),
        )
    )


def _with_covering_upload(df: DataFrame, coverage: DataFrame) -> DataFrame:
    joined = lookup(df.selectExpr("*", _BLOCK), coverage, ["site_name", "block"])
    return joined.selectExpr(*df.columns, f"claimants[{_DAY_IN_BLOCK}] AS claimed_by")


def _get_upload_coverage(uploaded: DataFrame) -> DataFrame:
    sites = uploaded.select("upload_id", "site_name").dropna().distinct()
    day_masks = (
        uploaded.filter("reading_date IS NOT NULL")
        .groupBy("upload_id", expr(_BLOCK))
        .agg(expr(f"bit_or(shiftleft(1L, {_DAY_IN_BLOCK})) AS days"))
    )
    return lookup(sites, day_masks, ["upload_id"], "inner")
