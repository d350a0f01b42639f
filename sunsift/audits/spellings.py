"""Audits that find names missing from master data and suggest likely matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from sunsift.functions.text import name_key, name_number
from sunsift.operators.checks import INVERTER_NOT_FOUND
from sunsift.operators.components import find_component_roots
from sunsift.operators.joins import lookup
from sunsift.operators.names import MasterData, build_site_lookup, with_master_data
from sunsift.operators.near_names import fuzzy_match_names
from sunsift.workspace import checkpoint


def suggest_site_aliases(
    staged: DataFrame, sites: DataFrame, site_aliases: DataFrame
) -> DataFrame:
    """Count rows per unmatched site name and suggest the closest site within edit distance 2."""
    unmatched = checkpoint(
        staged.groupBy(name_key("site_name").alias("site_key"))
        .agg(expr("count(*) AS staged_rows"))
        .filter("site_key != ''")
        .join(build_site_lookup(sites, site_aliases), "site_key", "left_anti")
    )
    known_sites = sites.groupBy(name_key("site_name").alias("known")).agg(
        expr("min(site_id) AS suggested_site_id"),
        expr("min_by(site_name, site_id) AS suggested_site_name"),
    )
    best_matches = (
        lookup(
            fuzzy_match_names(
                unmatched.select("site_key"), known_sites.select("known")
            ),
            known_sites,
            ["known"],
        )
        .groupBy(col("name").alias("site_key"))
        .agg(
            expr(
                "min(struct(distance, suggested_site_id, suggested_site_name)) AS nearest"
            )
        )
    )
    return unmatched.join(best_matches, "site_key", "left").select(
        *unmatched.columns,
        "nearest.suggested_site_id",
        "nearest.suggested_site_name",
        "nearest.distance",
    )


def suggest_inverter_aliases(staged: DataFrame, master: MasterData) -> DataFrame:
    """Suggest an alias for each unmatched inverter at a known site.

    A name is suggested only if exactly one of the site's inverters has the same number.
    """
    name_counts = staged.groupBy("site_name", "inverter_name").count()
    unmatched = (
        with_master_data(name_counts, master)
        .filter(f"{INVERTER_NOT_FOUND.fails} AND inverter_key != ''")
        .groupBy("site_id", "inverter_key")
        .agg(expr("sum(count) AS staged_rows"))
        .withColumn("number", name_number("inverter_key"))
    )
    candidates = master.rulebook.groupBy(
        "site_id", name_number("inverter_name").alias("number")
    ).agg(
        count_distinct(name_key("inverter_name")).alias("candidates"),
        expr("min_by(inverter_name, metadata_id) AS listed_name"),
    )
    return lookup(unmatched, candidates, ["site_id", "number"]).selectExpr(
        "site_id",
        "inverter_key",
        "staged_rows",
        "coalesce(candidates, 0) AS candidates",
        "IF(candidates = 1, listed_name, NULL) AS suggested_inverter_name",
    )


def site_identity_clusters(staged: DataFrame) -> DataFrame:
    """Cluster site spellings that share a portal site ID, directly or transitively.

    Each spelling is linked to the minimum site key for its ID, which yields the same connected
    components as linking all pairs.
    """
    key_id_pairs = checkpoint(
        staged.select(
            name_key("site_name").alias("site_key"),
            expr("nullif(trim(raw_site_id), '') AS raw_id"),
        )
        .filter("site_key != ''")
        .distinct()
    )
    min_keys = key_id_pairs.groupBy("raw_id").agg(F.min("site_key").alias("least_key"))
    roots = find_component_roots(
        lookup(key_id_pairs, min_keys, ["raw_id"], "inner").select(
            "site_key", "least_key"
        )
    )
    clustered = lookup(
        key_id_pairs, roots.withColumnRenamed("node", "site_key"), ["site_key"]
    ).selectExpr("site_key", "raw_id", "coalesce(root, site_key) AS cluster_key")
    cluster_sizes = clustered.groupBy("cluster_key").agg(
        expr("count(DISTINCT site_key) AS cluster_names"),
        expr("count(DISTINCT raw_id) AS cluster_raw_ids"),
    )
    members = clustered.select("site_key", "cluster_key").distinct()
    return lookup(members, cluster_sizes, ["cluster_key"]).select(
        "site_key", *cluster_sizes.columns
    )
