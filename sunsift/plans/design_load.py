"""Load plant design files into the site master and the rulebook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from sunsift.operators.design_sheets import (
    SKIP_REASON,
    designed_rules,
    designed_sites,
    read_design_sheets,
    resolve_design_headers,
)
from sunsift.operators.joins import lookup
from sunsift.operators.merge import union_all, upsert
from sunsift.plans.uploads import (
    COMPLETED,
    FAILED,
    Delivery,
    archive_files,
    finalize_uploads,
    loading,
)
from sunsift.schemas import RULEBOOK, SITES, Table
from sunsift.sources.store import Transaction, Store
from sunsift.workspace import checkpoint, materialize, run_concurrently

_REMARKS_TEMPLATE = (
    "Sites: %d loaded/updated. Rulebook rows: %d loaded/updated. Skipped: %d."
)


def load_design(store: Store, delivery: Delivery) -> DataFrame:
    """Upsert the sites and rules of a delivery, as if its files were loaded sequentially.

    A file missing a field fails without changing any data. Returns each upload's status and counts.
    """
    with loading(store, delivery) as txn:
        design_rows = checkpoint(read_design_sheets(delivery.sheet_rows))
        existing_sites = txn.read(SITES)

        def merge_sites_and_rules() -> None:
            merge_sites(txn, design_rows)
            merge_rules(txn, design_rows)

        def summarize_and_finalize() -> DataFrame:
            summary = materialize(
                _summarize(_find_failed_files(delivery), design_rows, existing_sites)
            )
            outcomes = summary.withColumn("remarks", coalesce("remarks", "failure"))
            run_concurrently(
                store.spark,
                lambda: finalize_uploads(txn, outcomes),
                lambda: archive_files(txn, delivery, summary),
            )
            return summary.withColumnRenamed("failure", "failure_reason")

        return run_concurrently(
            store.spark, summarize_and_finalize, merge_sites_and_rules
        )[0]


def merge_sites(txn: Transaction, design_rows: DataFrame) -> None:
    """Upsert sites by exact name. New sites are assigned IDs in order of first appearance."""
    _upsert_in_order(txn, SITES, designed_sites(design_rows), ["site_name"])


def merge_rules(txn: Transaction, design_rows: DataFrame) -> None:
    """Upsert rules by site, exact inverter name and tracker. Must run after :func:`merge_sites`."""
    site_ids = (
        txn.read(SITES).groupBy("site_name").agg(F.min("site_id").alias("site_id"))
    )
    rules = lookup(designed_rules(design_rows), site_ids, ["site_name"], "inner").drop(
        "site_name"
    )
    _upsert_in_order(txn, RULEBOOK, rules, ["site_id", "inverter_name", "mppt_no"])


def _upsert_in_order(
    txn: Transaction, table: Table, incoming: DataFrame, keys: list[str]
) -> None:
    """Upsert with new IDs in ``first_seen`` order, as case-insensitive lookups pick the lowest."""
    existing = txn.read(table).selectExpr("*", "NULL AS first_seen")
    merged = upsert(existing, incoming.withColumn("updated_at", txn.changed_at), keys)
    txn.overwrite(table, merged.orderBy("first_seen", table.id_column))


def _find_failed_files(delivery: Delivery) -> DataFrame:
    missing_fields = (
        "array_join(sort_array(collect_list(IF(position IS NULL, field, NULL))), ', ')"
    )
    headers = resolve_design_headers(delivery.sheet_rows).groupBy("upload_id")
    header_results = headers.agg(
        expr(f"'No column found for: ' || nullif({missing_fields}, '') AS failure")
    )
    return union_all([header_results, delivery.unreadable])


def _summarize(
    files: DataFrame, design_rows: DataFrame, existing_sites: DataFrame
) -> DataFrame:
    counts_by_raw_name = design_rows.groupBy(
        "upload_id", "site_name_cell", "site_name"
    ).agg(
        expr(f"count_if({SKIP_REASON} IS NULL) AS rulebook_count"),
        expr(f"count({SKIP_REASON}) AS skipped"),
    )
    new_sites = (
        design_rows.filter("site_name IS NOT NULL")
        .groupBy("site_name")
        .agg(F.min("upload_id").alias("upload_id"))
        .join(existing_sites, "site_name", "left_anti")
        .selectExpr("upload_id", "1 AS new_sites")
    )
    counts = (
        union_all([counts_by_raw_name, new_sites])
        .groupBy("upload_id")
        .agg(
            expr("count(site_name) AS sites_count"),
            *(
                F.sum(name).alias(name)
                for name in ("new_sites", "rulebook_count", "skipped")
            ),
        )
    )
    remarks_expr = (
        f"format_string('{_REMARKS_TEMPLATE}', sites_count, rulebook_count, skipped)"
    )
    return (
        files.join(counts, "upload_id", "left")
        .fillna(0)
        .selectExpr(
            "upload_id",
            f"IF(failure IS NULL, '{COMPLETED}', '{FAILED}') AS status",
            "sites_count",
            "new_sites",
            "rulebook_count",
            "skipped",
            f"IF(failure IS NULL, {remarks_expr}, NULL) AS remarks",
            "failure",
        )
    )
