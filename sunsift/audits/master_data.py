"""Consistency checks within the master data and between master data and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from sunsift.functions.text import name_key
from sunsift.operators.checks import configure_checks, run_checks, expand_checks
from sunsift.operators.design_sheets import designed_sites
from sunsift.operators.joins import lookup
from sunsift.operators.merge import union_all, upsert
from sunsift.operators.names import MasterData, with_inverter_key, with_site
from sunsift.operators.ranking import first_per_key
from sunsift.plans.design_load import merge_rules, merge_sites
from sunsift.schemas import (
    INVERTER_ALIASES,
    RULE_CONFIG,
    RULEBOOK,
    SITE_ALIASES,
    SITES,
    STAGING,
    Table,
)
from sunsift.sources.store import Store
from sunsift.workspace import checkpoint

MAX_SITE_CODE_LENGTH = 50


def find_ambiguous_names(master: MasterData) -> DataFrame:
    """Find name keys shared by multiple master records, and the ID that takes precedence."""

    def select_name_keys(
        table: Table, df: DataFrame, name_column: str, *scope_columns: str
    ) -> DataFrame:
        return df.select(
            lit(table.name).alias("table_name"),
            name_key(name_column).alias("name_key"),
            col(table.id_column).alias("id"),
            *scope_columns,
        )

    site_aliases, inverter_aliases = (
        aliases.filter("is_active")
        for aliases in (master.site_aliases, master.inverter_aliases)
    )
    name_key_dfs = [
        select_name_keys(SITES, master.sites, "site_name"),
        select_name_keys(SITE_ALIASES, site_aliases, "raw_site_name"),
        select_name_keys(
            INVERTER_ALIASES, inverter_aliases, "raw_inverter_name", "site_id"
        ),
        select_name_keys(
            RULEBOOK, master.rulebook, "inverter_name", "site_id", "mppt_no"
        ),
    ]
    return (
        union_all(name_key_dfs)
        .groupBy("table_name", "site_id", "name_key", "mppt_no")
        .agg(expr("count(*) AS row_count"), expr("min(id) AS winning_id"))
        .filter("row_count > 1")
    )


def find_site_code_conflicts(sites: DataFrame, design_rows: DataFrame) -> DataFrame:
    """Find sites whose code would be duplicated or too long after loading the design rows."""
    site_codes = upsert(
        sites.select("site_name", "site_code"),
        designed_sites(design_rows),
        ["site_name"],
    )
    site_codes = checkpoint(site_codes.filter("site_code IS NOT NULL"))
    code_counts = site_codes.groupBy("site_code").agg(
        expr("count(*) AS sites_with_code")
    )
    problems_sql = f"""array(
        IF(sites_with_code > 1, 'duplicate', NULL),
        IF(length(site_code) > {MAX_SITE_CODE_LENGTH}, 'too_long', NULL)
    )"""
    return (
        lookup(site_codes, code_counts, ["site_code"])
        .selectExpr(
            "site_name",
            f"explode({problems_sql}) AS problem",
            "site_code",
            "sites_with_code",
        )
        .filter("problem IS NOT NULL")
    )


def reconcile_capacity(sites: DataFrame, rulebook: DataFrame) -> DataFrame:
    """Compare each site's declared capacity with its rulebook total.

    The result also counts the rules whose module totals are inconsistent.
    """
    keyed_rules = rulebook.withColumn("inverter_key", name_key("inverter_name"))
    site_totals = (
        first_per_key(
            keyed_rules, ["site_id", "inverter_key", "mppt_no"], ["metadata_id"]
        )
        .groupBy("site_id")
        .agg(
            expr("count(*) AS rules"),
            expr("sum(dc_load_kw) AS rulebook_kw"),
            expr(
                "count_if(bigint(strings_per_mppt) * modules_per_string != total_modules) AS wrong"
            ),
        )
    )
    return sites.join(site_totals, "site_id", "left").selectExpr(
        "site_id",
        "dc_kw",
        "coalesce(rules, 0) AS rule_count",
        "rulebook_kw",
        "rulebook_kw - dc_kw AS gap_kw",
        "coalesce(wrong, 0) AS inconsistent_rules",
    )


def rulebook_coverage(staged: DataFrame, master: MasterData) -> DataFrame:
    """Classify each inverter by whether it has rulebook entries, staged rows or both."""
    staged_inverters = (
        staged.dropna(subset=["site_name", "inverter_name"])
        .groupBy("site_name", "inverter_name")
        .agg(expr("count(*) AS staged_rows"), expr("max(reading_date) AS last_date"))
    )
    with_site_ids = with_site(
        staged_inverters, master.sites, master.site_aliases
    ).filter("site_id IS NOT NULL")
    rulebook_trackers = master.rulebook.select(
        "site_id", name_key("inverter_name").alias("inverter_key"), "mppt_no"
    )
    return (
        union_all(
            [
                with_inverter_key(with_site_ids, master.inverter_aliases),
                rulebook_trackers.distinct(),
            ]
        )
        .groupBy("site_id", "inverter_key")
        .agg(
            expr("count(mppt_no) AS trackers"),
            expr("coalesce(sum(staged_rows), 0) AS staged_rows"),
            expr("max(last_date) AS last_date"),
        )
        .selectExpr(
            "*",
            "CASE WHEN staged_rows = 0 THEN 'silent' WHEN trackers = 0 THEN 'unlisted'"
            " ELSE 'reporting' END AS coverage",
        )
    )


def preview_design_change_impact(store: Store, design_rows: DataFrame) -> DataFrame:
    """Count the issues that loading the design rows would clear or raise, by upload and type.

    The load is a dry run on a working copy. Each staged row is checked against the old and new
    master data in a single pass, so the two sets of issues are compared within the same row.
    """
    design_rows = checkpoint(design_rows)
    dry_run_store = store.working_copy()
    with dry_run_store.change() as change:
        merge_sites(change, design_rows)
        merge_rules(change, design_rows)

    checks = configure_checks(store.read(RULE_CONFIG))
    staged = store.read(STAGING)
    for label, snapshot in (("before", store), ("after", dry_run_store)):
        checked = run_checks(staged, checks, MasterData.of(snapshot))
        staged = checked.selectExpr(*staged.columns, f"failed_tests AS {label}")
    issue_types = lit([check.issue_type for check, _ in expand_checks(checks)])
    return (
        staged.groupBy("upload_id", "before", "after")
        .count()
        .select("*", posexplode(issue_types).alias("test", "issue_type"))
        .filter("getbit(before | after, test) = 1")
        .groupBy("upload_id", "issue_type")
        .agg(
            expr("sum(count * getbit(before, test)) AS issues_before"),
            expr("sum(count * getbit(after, test)) AS issues_after"),
            expr("sum(count * getbit(before & ~after, test)) AS cleared"),
            expr("sum(count * getbit(after & ~before, test)) AS raised"),
        )
    )
