"""PV string health metrics aggregated by site and by module manufacturer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sunsift.functions.channels import is_weak, per_tracker
from sunsift.functions.sql_text import sql_call, count_true, total
from sunsift.operators.joins import lookup
from sunsift.operators.strings import with_deviations

_STRING_COUNT_SQL = count_true(per_tracker("idc_{n} IS NOT NULL"))
_WEAK_STRING_COUNT_SQL = count_true(per_tracker(is_weak("deviation_{n}")))


def site_daily_health(validated: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate reporting inverters, weak strings, mean deviation and DC power by site and day."""
    power_exprs = per_tracker("double(idc_{n}) * double(vdc_{n})")
    deviation_sum_sql = total(per_tracker("deviation_{n}"))
    metrics = {
        "inverter_rows": "count(*)",
        "strings": f"sum({_STRING_COUNT_SQL})",
        "weak_strings": f"sum({_WEAK_STRING_COUNT_SQL})",
        "mean_deviation": f"try_divide(sum({deviation_sum_sql}), sum({_STRING_COUNT_SQL}))",
        "power_kw": f"sum(IF({sql_call('coalesce', power_exprs)} IS NULL, NULL, {total(power_exprs)})) / 1000",
    }
    daily_metrics = (
        with_deviations(validated.filter("site_id IS NOT NULL"))
        .groupBy("site_id", "reading_date")
        .agg(*(expr(f"{metric_sql} AS {name}") for name, metric_sql in metrics.items()))
    )
    with_site_names = lookup(
        daily_metrics, sites.select("site_id", "site_name"), ["site_id"]
    )
    return with_site_names.select("site_id", "reading_date", "site_name", *metrics)


def roll_up_by_manufacturer(validated: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the weak reading share by manufacturer and commissioning year, with subtotals."""
    site_counts = (
        with_deviations(validated)
        .groupBy("site_id")
        .agg(
            expr(f"sum({_STRING_COUNT_SQL}) AS readings"),
            expr(f"sum({_WEAK_STRING_COUNT_SQL}) AS weak_readings"),
        )
        .filter("readings > 0")
    )
    site_attributes = sites.selectExpr(
        "site_id", "manufacturer", "year(commission_date) AS commission_year"
    )
    return (
        site_counts.join(site_attributes, "site_id")
        .rollup("manufacturer", "commission_year")
        .agg(
            expr("decode(grouping_id(), 0, 'year', 1, 'manufacturer', 'all') AS level"),
            expr("count(*) AS site_count"),
            expr("sum(readings) AS readings"),
            expr("sum(weak_readings) AS weak_readings"),
        )
        .selectExpr(
            "level",
            "manufacturer",
            "commission_year",
            "site_count",
            "readings",
            "weak_readings",
            "weak_readings / readings AS weak_share",
        )
    )
