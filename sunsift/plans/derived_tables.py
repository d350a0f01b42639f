"""Rebuild the derived tables that dashboards read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunsift.analytics.sites import site_daily_health
from sunsift.operators.monitoring import build_monitoring_by_day
from sunsift.operators.replacement import (
    filter_replaced,
    get_latest_coverage,
    exclude_superseded,
    exclude_replaced,
)
from sunsift.plans.uploads import get_upload_scope
from sunsift.schemas import MONITORING, SITES, STAGING, VALIDATED, Table
from sunsift.sources.store import Store, get_partitions
from sunsift.workspace import materialize, run_concurrently

SITE_HEALTH = Table(
    "site_daily_health",
    {
        "site_id": "bigint",
        "reading_date": "date",
        "site_name": "string",
        "inverter_rows": "bigint",
        "strings": "bigint",
        "weak_strings": "bigint",
        "mean_deviation": "double",
        "power_kw": "double",
    },
)


def rebuild_monitoring(store: Store, keep_superseded: bool = False) -> DataFrame:
    """Rebuild and return the string monitoring rows for the staged uploads.

    Monitoring rows of uploads no longer in staging are preserved. Rows superseded by a later upload
    are excluded unless ``keep_superseded`` is set.
    """
    with store.change() as txn:
        staged = txn.read(STAGING)
        if txn.has(MONITORING):
            upload_ids = materialize(staged.select("upload_id").dropna().distinct())
            upload_scope = get_upload_scope(txn, upload_ids)
            txn.prune(
                MONITORING,
                upload_scope.excluded_from,
                upload_scope.rows(txn, MONITORING),
            )
        if not keep_superseded:
            staged = exclude_superseded(staged, get_latest_coverage(staged))
        return txn.append(MONITORING, build_monitoring_by_day(staged)).rows


def update_monitoring(store: Store, cleaned: DataFrame) -> None:
    """Update monitoring from cleaned rows, replacing re-sent dates and sites as a load does."""
    cleaned = materialize(cleaned)
    coverage, partitions = run_concurrently(
        store.spark,
        lambda: get_latest_coverage(cleaned),
        lambda: get_partitions(MONITORING, cleaned),
    )
    with store.change() as txn:
        stale = filter_replaced(
            txn.read(MONITORING, missing_ok=True, partitions=partitions), coverage
        )
        txn.prune(
            MONITORING, lambda existing: exclude_replaced(existing, coverage), stale
        )
        txn.append(
            MONITORING, build_monitoring_by_day(exclude_superseded(cleaned, coverage))
        )


def rebuild_site_health(store: Store) -> DataFrame:
    """Rebuild the daily site health table from the validated readings, and return it."""
    with store.change() as txn:
        health = site_daily_health(txn.read(VALIDATED), txn.read(SITES))
        return txn.overwrite(SITE_HEALTH, health).rows
