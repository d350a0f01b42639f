"""Quick load-time check that each site exists in the site master. Aliases are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from sunsift.functions.text import loose_name_key
from sunsift.operators.checks import ERROR, SITE_NOT_FOUND
from sunsift.operators.joins import lookup


def check_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``passed`` and ``site_id``, plus the issue type, severity and message for failed rows."""
    site_lookup = sites.groupBy(loose_name_key("site_name").alias("site_key")).agg(
        F.min("site_id").alias("site_id")
    )
    joined = lookup(
        df.withColumn("site_key", loose_name_key("site_name")),
        site_lookup,
        ["site_key"],
    )
    is_unmatched = col("site_id").isNull()
    message = concat(
        lit("Site '"),
        coalesce("site_name", lit("None")),
        lit("' not found in sites table."),
    )
    return joined.select(
        *df.columns,
        (~is_unmatched).alias("passed"),
        "site_id",
        when(is_unmatched, SITE_NOT_FOUND.issue_type).alias("issue_type"),
        when(is_unmatched, ERROR).alias("severity"),
        when(is_unmatched, message).alias("issue_message"),
    )


def summarize_site_check(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Count passed and failed rows per upload. Each site name is looked up once per upload."""
    return (
        check_sites(df.groupBy("upload_id", "site_name").count(), sites)
        .groupBy("upload_id")
        .agg(
            expr("sum(count) AS total"),
            expr("sum(IF(passed, count, 0)) AS passed"),
            expr("sum(IF(passed, 0, count)) AS failed"),
        )
    )
