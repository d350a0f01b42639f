"""Revalidate past uploads from the raw history after master data has been corrected."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, struct

from sunsift.operators.checks import Check, with_rejection_reason, list_issues
from sunsift.operators.joins import lookup
from sunsift.operators.merge import upsert
from sunsift.operators.ranking import first_per_key
from sunsift.operators.strings import deduplicate_inverter_days
from sunsift.plans.processing import ISSUE_ORDER, check_rows, read_upload_rows
from sunsift.schemas import (
    FILE_ROW_KEY,
    HISTORY,
    ISSUES,
    PAYLOAD_TYPES,
    READING_KEY,
    INGESTION_ORDER,
    STAGING,
    VALIDATED,
)
from sunsift.sources.store import Transaction, Store, get_partitions
from sunsift.workspace import materialize, run_concurrently


def replay_uploads(
    store: Store,
    upload_ids: Sequence[int] | None = None,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Refresh issues for the given uploads (default: all) and recover readings that now pass.

    Uploads still in staging are left to regular processing. Returns each replayed history row with
    its ``outcome``: 'rejected', 'superseded' by a later row with the same reading key, 'inserted'
    into or 'updated' in the validated table, or 'kept' if the existing row is not known to come
    from an older upload. Validated rows are never deleted, and a rerun inserts and updates nothing.
    """
    with store.change() as txn:
        staged_ids = (
            read_upload_rows(txn, STAGING, upload_ids).select("upload_id").distinct()
        )
        history = read_upload_rows(txn, HISTORY, upload_ids).drop("loaded_at")
        to_replay = lookup(history, materialize(staged_ids), ["upload_id"], "left_anti")
        checked = materialize(check_rows(txn, to_replay, checks))
        outcomes, _ = run_concurrently(
            store.spark,
            lambda: _recover_readings(txn, checked),
            lambda: _renew_issues(
                txn, checked, read_upload_rows(txn, ISSUES, upload_ids)
            ),
        )
    return outcomes


def _recover_readings(txn: Transaction, checked: DataFrame) -> DataFrame:
    """Upsert recovered readings into the validated table and return each row's outcome.

    Outcomes are computed from the keys alone, so only affected date partitions are rewritten.
    """
    classified = with_rejection_reason(checked)
    valid = classified.filter("reason IS NULL").select(
        "raw_history_id", *FILE_ROW_KEY, *READING_KEY
    )
    newest_first = [desc(name) for name in (*FILE_ROW_KEY, "raw_history_id")]
    validated = txn.read(VALIDATED, partitions=get_partitions(VALIDATED, checked))
    existing = deduplicate_inverter_days(
        validated, ["validated_id", "source_upload_id"]
    )
    outcome_expr = """CASE WHEN validated_id IS NULL THEN 'inserted'
        WHEN source_upload_id < upload_id THEN 'updated' ELSE 'kept' END AS outcome"""
    latest = materialize(
        first_per_key(valid, READING_KEY, newest_first)
        .join(existing, list(READING_KEY), "left")
        .selectExpr("raw_history_id", "validated_id", "reading_date", outcome_expr)
    )

    to_upsert = materialize(latest.filter("outcome != 'kept'"))
    lineage_exprs = (f"{name} AS source_{name}" for name in INGESTION_ORDER)
    incoming = (
        checked.join(
            to_upsert.select("raw_history_id", "validated_id"), "raw_history_id"
        )
        .selectExpr(
            "validated_id", "site_id", *PAYLOAD_TYPES, "warning_count", *lineage_exprs
        )
        .withColumn("updated_at", txn.changed_at)
    )
    # New rows have no id yet, so include the reading key in the join key to avoid skew.
    join_keys = (*READING_KEY, "validated_id")
    txn.rewrite(
        VALIDATED, partial(upsert, incoming=incoming, keys=join_keys), to_upsert
    )

    return classified.join(
        latest.drop("reading_date"), "raw_history_id", "left"
    ).selectExpr(
        "raw_history_id",
        *FILE_ROW_KEY,
        "site_id",
        *READING_KEY,
        "bigint(error_count) AS error_count",
        "bigint(warning_count) AS warning_count",
        "coalesce(outcome, IF(reason IS NULL, 'superseded', 'rejected')) AS outcome",
    )


def _renew_issues(
    txn: Transaction, checked: DataFrame, existing_issues: DataFrame
) -> None:
    # Struct fields compare null-safely, so rows with a null row number also match.
    row_key = struct(*FILE_ROW_KEY).alias("line")
    replayed_keys = materialize(checked.select(row_key).distinct())

    def join_on_row_key(issues: DataFrame, how: str) -> DataFrame:
        return lookup(issues.select("*", row_key), replayed_keys, ["line"], how)

    stale = join_on_row_key(existing_issues, "left_semi")
    new_issues = list_issues(checked.filter("failed_tests != 0"))
    txn.exchange(
        ISSUES,
        partial(join_on_row_key, how="left_anti"),
        stale,
        new_issues,
        ISSUE_ORDER,
    )
