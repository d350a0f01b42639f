"""Match the site and inverter names in readings to master data.

Names are joined on :func:`~sunsift.functions.text.name_key`. Only active aliases are used, and they
take precedence over direct matches. Each master table is deduplicated to its oldest record per key
before joining, so matching never duplicates readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from sunsift.functions.text import name_key
from sunsift.operators.joins import apply_lookups, lookup
from sunsift.operators.merge import union_all
from sunsift.schemas import INVERTER_ALIASES, RULEBOOK, SITE_ALIASES, SITES, TRACKERS
from sunsift.sources.store import Snapshot


class MasterData(NamedTuple):
    """Reference tables used to resolve site and inverter names."""

    sites: DataFrame
    site_aliases: DataFrame
    inverter_aliases: DataFrame
    rulebook: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> MasterData:
        return cls(
            *map(snapshot.read, (SITES, SITE_ALIASES, INVERTER_ALIASES, RULEBOOK))
        )


def build_site_lookup(sites: DataFrame, site_aliases: DataFrame) -> DataFrame:
    """Map each known ``site_key`` to its ``site_id`` and a ``site_by_alias`` flag."""
    names = sites.select(name_key("site_name").alias("site_key"), "site_id")
    aliases = site_aliases.filter("is_active").select(
        name_key("raw_site_name").alias("site_key"), "site_id", "alias_id"
    )
    return (
        union_all([names, aliases])
        .groupBy("site_key")
        .agg(
            expr("coalesce(min_by(site_id, alias_id), min(site_id)) AS site_id"),
            expr("count(alias_id) > 0 AS site_by_alias"),
        )
    )


def with_site(df: DataFrame, sites: DataFrame, site_aliases: DataFrame) -> DataFrame:
    """Add the columns from :func:`build_site_lookup`; ``site_id`` is null for unknown sites."""
    keyed = df.withColumn("site_key", name_key("site_name"))
    return lookup(keyed, build_site_lookup(sites, site_aliases), ["site_key"])


def with_inverter_key(df: DataFrame, inverter_aliases: DataFrame) -> DataFrame:
    """Resolve inverter aliases within each row's ``site_id``.

    Adds ``alias_target``, the resolved name (null if no alias matches), and ``inverter_key``, the
    join key for the rulebook.
    """
    alias_targets = (
        inverter_aliases.filter("is_active")
        .groupBy("site_id", name_key("raw_inverter_name").alias("inverter_key"))
        .agg(expr("min_by(metadata_inverter_name, alias_id) AS alias_target"))
    )
    keyed = df.withColumn("inverter_key", name_key("inverter_name"))
    return lookup(keyed, alias_targets, ["site_id", "inverter_key"]).withColumn(
        "inverter_key", coalesce(name_key("alias_target"), "inverter_key")
    )


def with_design(
    df: DataFrame,
    inverter_aliases: DataFrame,
    rulebook: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """Add rulebook values to rows that already have a ``site_id``.

    Adds the columns from :func:`with_inverter_key`, ``in_rulebook`` (true or null), and a
    ``<field>_<n>`` column for each of the rulebook's ``fields`` and each tracker n.
    """
    return apply_lookups(
        df,
        ["site_id", "inverter_name"],
        lambda input_df: _with_rules(
            with_inverter_key(input_df, inverter_aliases), rulebook, fields
        ),
        [inverter_aliases, rulebook],
    )


def with_master_data(
    df: DataFrame, master: MasterData, fields: Sequence[str] = ()
) -> DataFrame:
    """Enrich raw readings with the columns from :func:`with_site` and :func:`with_design`."""

    def enrich(input_df: DataFrame) -> DataFrame:
        with_site_id = with_site(input_df, master.sites, master.site_aliases)
        keyed = with_inverter_key(with_site_id, master.inverter_aliases)
        return _with_rules(keyed, master.rulebook, fields)

    return apply_lookups(df, ["site_name", "inverter_name"], enrich, master)


def _with_rules(df: DataFrame, rulebook: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot the rulebook to one row per inverter and join it, to avoid exploding the readings."""
    pivot_exprs = (
        expr(f"min_by({field}, IF(mppt_no = {n}, metadata_id, NULL)) AS {field}_{n}")
        for field in fields
        for n in TRACKERS
    )
    inverter_rules = rulebook.groupBy(
        "site_id", name_key("inverter_name").alias("inverter_key")
    ).agg(expr("true AS in_rulebook"), *pivot_exprs)
    return lookup(df, inverter_rules, ["site_id", "inverter_key"])
