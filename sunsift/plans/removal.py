"""Delete uploads or sites while preserving referential integrity, and purge staging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from sunsift.operators.joins import lookup, filter_to_range
from sunsift.operators.merge import union_all
from sunsift.schemas import (
    FILE_ROW_KEY,
    HISTORY,
    FOREIGN_KEYS,
    MONITORING,
    PAYLOAD_TYPES,
    SITES,
    STAGING,
    UPLOADS,
    ForeignKey,
    Table,
)
from sunsift.sources.literals import create_literal_df
from sunsift.sources.store import Transaction, Store, get_partitions
from sunsift.workspace import materialize, run_concurrently

_REPORT_SCHEMA = (
    "table_name string, rows_before bigint, rows_deleted bigint, rows_unlinked bigint,"
    " rows_after bigint"
)


def retract_uploads(store: Store, condition: Column | str) -> DataFrame:
    """Delete the uploads matching ``condition``, cascading to staging, issues and monitoring.

    Their history and validated rows are kept with a null foreign key. Returns row counts per table.
    """
    monitoring_fk = ForeignKey(MONITORING, "upload_id", UPLOADS, cascades=True)
    return _delete_with_dependents(
        store, UPLOADS, condition, [*FOREIGN_KEYS, monitoring_fk]
    )


def retire_sites(store: Store, condition: Column | str) -> DataFrame:
    """Delete the sites matching ``condition``, cascading to their rules and aliases.

    Their readings and issues are kept with a null foreign key. Returns row counts per table.
    """
    return _delete_with_dependents(store, SITES, condition, FOREIGN_KEYS)


def purge_staging(store: Store, max_upload_id: int | None = None) -> DataFrame:
    """Delete processed uploads from staging once they are fully copied to the raw history.

    Each row needs a null-safe match in history on upload, row number and all values; rows without
    a row number must match one-to-one. An upload is purged entirely or not at all, since
    reprocessing a partial upload would drop the issues of its other rows. Returns the purged and
    remaining row counts for each staged upload.
    """
    with store.change() as txn:
        staged = txn.read(STAGING)
        history = txn.read(HISTORY, partitions=get_partitions(STAGING, staged))
        is_purgeable = expr("processed_at IS NOT NULL AND all_held")
        if max_upload_id is not None:
            is_purgeable &= col("upload_id") <= max_upload_id
        report = materialize(
            _reconcile_with_history(
                staged, filter_to_range(history, staged, "upload_id")
            )
            .join(txn.read(UPLOADS), "upload_id", "left")
            .withColumn(
                "rows_purged", when(is_purgeable, col("staged_rows")).otherwise(0)
            )
            .selectExpr(
                "upload_id", "rows_purged", "staged_rows - rows_purged AS rows_left"
            )
        )
        purged_ids = report.filter("rows_purged > 0").select("upload_id")
        txn.prune(
            STAGING,
            lambda existing: lookup(existing, purged_ids, ["upload_id"], "left_anti"),
            touching=lookup(staged, purged_ids, ["upload_id"], "left_semi"),
        )
    return report


def _reconcile_with_history(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Return each upload's ``staged_rows`` count and whether all are in history (``all_held``).

    Uses only aggregations, shuffling a SHA-256 digest instead of each row's values. Strings are
    hex-encoded before hashing so that they can't be confused with the separator or a null.
    """
    encoded_values = (
        f"coalesce({'hex' if sql_type == 'string' else 'string'}({name}), 'null')"
        for name, sql_type in PAYLOAD_TYPES.items()
    )
    select_exprs = [
        *FILE_ROW_KEY,
        f"unhex(sha2(concat_ws(',', {', '.join(encoded_values)}), 256)) AS digest",
    ]
    tagged_dfs = [
        staged.selectExpr(*select_exprs, "1 AS staged"),
        history.selectExpr(*select_exprs, "1 AS held"),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*FILE_ROW_KEY, "digest")
        .agg(expr("count(staged) AS staged"), expr("count(held) AS held"))
        .filter("staged > 0")
        .groupBy("upload_id")
        .agg(
            expr("sum(staged) AS staged_rows"),
            expr("every(held >= IF(row_no IS NULL, staged, 1)) AS all_held"),
        )
    )


def _delete_with_dependents(
    store: Store,
    parent: Table,
    condition: Column | str,
    foreign_keys: Sequence[ForeignKey],
) -> DataFrame:
    with store.change() as txn:
        ids = materialize(txn.read(parent).filter(condition).select(parent.id_column))
        affected_fks = [ForeignKey(parent, parent.id_column, parent, cascades=True)]
        affected_fks += [
            fk for fk in foreign_keys if fk.parent is parent and txn.has(fk.child)
        ]
        tasks = (partial(_apply_on_delete, txn, fk, ids) for fk in affected_fks)
        report_rows = run_concurrently(store.spark, *tasks)
    return create_literal_df(store.spark, report_rows, _REPORT_SCHEMA)


def _apply_on_delete(
    change: Transaction, link: ForeignKey, ids: DataFrame
) -> tuple[str, int, int, int, int]:
    """Apply ON DELETE CASCADE or SET NULL to the child table's rows that reference ``ids``."""
    deleted_ids = ids.toDF(link.column).withColumn("removed", lit(True))

    def flag_affected(df: DataFrame) -> DataFrame:
        return lookup(df, deleted_ids, [link.column])

    def delete_or_set_null(existing: DataFrame) -> DataFrame:
        if link.cascades:
            return flag_affected(existing).filter("removed IS NULL")
        return flag_affected(existing).withColumn(
            link.column, expr(f"IF(removed, NULL, {link.column})")
        )

    flagged = flag_affected(change.read(link.child))
    ((rows_before, rows_affected),) = flagged.selectExpr(
        "count(*)", "count(removed)"
    ).collect()
    if rows_affected:
        change.prune(link.child, delete_or_set_null, touching=flagged.filter("removed"))
    rows_deleted, rows_unlinked = (
        (rows_affected, 0) if link.cascades else (0, rows_affected)
    )
    return (
        link.child.name,
        rows_before,
        rows_deleted,
        rows_unlinked,
        change.read(link.child).count(),
    )
