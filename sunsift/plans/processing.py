"""Process staged uploads: copy them to history, check them, and upsert the rows that pass."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from sunsift.operators.checks import (
    SITE_NOT_FOUND,
    Check,
    filter_accepted_rows,
    configure_checks,
    list_issues,
    run_checks,
)
from sunsift.operators.joins import fits_broadcast, lookup, filter_to_range
from sunsift.operators.merge import union_all, upsert
from sunsift.operators.names import MasterData
from sunsift.operators.partitioning import rebalance_for_write, repartition_if_small
from sunsift.operators.ranking import first_per_key
from sunsift.operators.sieve import (
    build_bloom_filter,
    build_duplicate_bloom_filter,
    split_by_bloom_filter,
)
from sunsift.operators.site_check import check_sites
from sunsift.plans.uploads import (
    COMPLETED,
    COMPLETED_WITH_ERRORS,
    DAILY_FILE,
    LOADING,
    UploadScope,
    finalize_uploads,
    get_upload_scope,
)
from sunsift.schemas import (
    FILE_ROW_KEY,
    HISTORY,
    ISSUES,
    PAYLOAD_TYPES,
    READING_KEY,
    RULE_CONFIG,
    INGESTION_ORDER,
    SITES,
    STAGING,
    UPLOADS,
    VALIDATED,
    Table,
)
from sunsift.sources.literals import create_literal_df
from sunsift.sources.store import Transaction, Store, Snapshot, WriteResult
from sunsift.workspace import materialize, run_concurrently

_REMARKS_TEMPLATE = (
    "Processed rows=%d, inserted/updated validated=%d, errors=%d, warnings=%d"
)
ISSUE_ORDER = (*FILE_ROW_KEY, *READING_KEY)


class SiteCheckResult(NamedTuple):
    """Per-row results of the quick site check, with total, passed and failed counts."""

    rows: DataFrame
    total: int
    passed: int
    failed: int


def process_uploads(
    store: Store,
    upload_ids: Sequence[int] | None = None,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Process the given uploads, or all staged uploads, and return a summary row for each.

    ``checks`` defaults to the six checks at the severities configured in the store. Unless listed
    in ``upload_ids``, an upload cannot overwrite the rows of a newer one that has been purged.
    """
    with store.change() as txn:
        checked = check_rows(txn, read_upload_rows(txn, STAGING, upload_ids), checks)
        return process_checked(txn, checked, in_upload_order=upload_ids is not None)


def resume_uploads(store: Store) -> DataFrame:
    """Process only the staged daily uploads left in 'loading' status by an interrupted run."""
    is_unfinished = (col("file_type") == DAILY_FILE) & (col("status") == LOADING)
    with store.change() as txn:
        upload_scope = get_upload_scope(txn, txn.read(UPLOADS).filter(is_unfinished))
        return process_checked(txn, check_rows(txn, upload_scope.rows(txn, STAGING)))


def revalidate_uploads(
    store: Store,
    upload_ids: Sequence[int] | None = None,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Rerun the checks on staged uploads and replace their stored issues. Returns the upload IDs."""
    with store.change() as txn:
        staged = read_upload_rows(txn, STAGING, upload_ids)
        uploads = materialize(staged.select("upload_id").distinct())
        issues = materialize(list_issues(check_rows(txn, staged, checks)))
        replace_issues(txn, get_upload_scope(txn, uploads), issues)
    return uploads


def validate_sites(store: Store, df: DataFrame | None = None) -> SiteCheckResult:
    """Run the quick site check on ``df``, or on all of staging, and store its issues.

    Existing site issues for the checked rows are replaced, so a rerun creates no duplicates and
    clears the issues of any site added since the last run.
    """
    with store.change() as txn:
        df = txn.read(STAGING) if df is None else df
        key_cols = [
            name
            for name in ("staging_id", *FILE_ROW_KEY, *READING_KEY)
            if name in df.columns
        ]
        checked = materialize(check_sites(df.select(*key_cols), txn.read(SITES)))
        # A struct join key is null-safe, so rows with null key columns match too.
        join_key = struct(*FILE_ROW_KEY, *READING_KEY).alias("line")
        existing_issues = txn.read(ISSUES, missing_ok=True).filter(
            col("issue_type") == SITE_NOT_FOUND.issue_type
        )
        rechecked = lookup(
            existing_issues.select("*", join_key),
            checked.select(join_key),
            ["line"],
            "left_semi",
        )
        stale_issues = materialize(rechecked.select("issue_id", "reading_date"))
        exclude_stale_issues = partial(
            lookup, table=stale_issues, on=["issue_id"], how="left_anti"
        )
        txn.exchange(
            ISSUES,
            exclude_stale_issues,
            stale_issues,
            checked.filter("NOT passed"),
            ISSUE_ORDER,
        )
    ((total, passed),) = checked.selectExpr("count(*)", "count_if(passed)").collect()
    return SiteCheckResult(checked, total, passed, total - passed)


def check_rows(
    tables: Snapshot, staged: DataFrame, checks: Sequence[Check] | None = None
) -> DataFrame:
    """Run the checks on staged rows using the store's master data and rule configuration."""
    if checks is None:
        checks = configure_checks(tables.read(RULE_CONFIG))
    return run_checks(
        repartition_if_small(staged, INGESTION_ORDER), checks, MasterData.of(tables)
    )


def process_checked(
    txn: Transaction, checked: DataFrame, in_upload_order: bool = True
) -> DataFrame:
    """Write the history, issues, validated rows and status of complete, checked uploads.

    The checked rows are materialized as Parquet, so each later pass reads only the columns it needs.
    """
    checked = materialize(checked)

    def write_history_and_issues() -> tuple[DataFrame, DataFrame]:
        counts = materialize(
            checked.groupBy("upload_id").agg(
                expr("count(*) AS staging_rows"),
                expr("sum(error_count) AS error_count"),
                expr("sum(warning_count) AS warning_count"),
            )
        )
        upload_scope = get_upload_scope(txn, counts)
        issues = list_issues(checked.filter("failed_tests != 0"))
        history_result, _ = run_concurrently(
            txn.spark,
            lambda: copy_to_history(txn, checked, upload_scope.around(txn, HISTORY)),
            lambda: replace_issues(txn, upload_scope, issues),
        )
        return counts, history_result.rows.selectExpr(
            "upload_id", "1L AS raw_history_rows"
        )

    def write_validated() -> DataFrame:
        accepted = filter_accepted_rows(checked)
        merge_validated(txn, accepted, in_upload_order)
        accepted_keys = accepted.select("upload_id", *READING_KEY).distinct()
        return accepted_keys.selectExpr("upload_id", "1L AS validated_rows")

    load_counts, validated_counts = run_concurrently(
        txn.spark, write_history_and_issues, write_validated
    )
    metric_cols = (
        "staging_rows",
        "raw_history_rows",
        "error_count",
        "warning_count",
        "validated_rows",
    )
    summary = materialize(
        union_all([*load_counts, validated_counts])
        .groupBy("upload_id")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
        .selectExpr(
            "*",
            f"IF(error_count > 0, '{COMPLETED_WITH_ERRORS}', '{COMPLETED}') AS status",
            f"format_string('{_REMARKS_TEMPLATE}', staging_rows, validated_rows, error_count, warning_count)"
            " AS remarks",
        )
    )
    finalize_uploads(txn, summary, processed=True)
    return summary


def copy_to_history(
    txn: Transaction, staged: DataFrame, history: DataFrame | None = None
) -> WriteResult:
    """Deduplicate staged rows and append those not in the history table (or ``history``, if given).

    Rows without a row number can't be matched and are always copied. The few rows that are already
    in history or duplicated in staging are found from their keys alone. If there are too many to
    broadcast, a Bloom filter keeps the other rows out of the join.
    """
    staged = staged.filter("upload_id IS NOT NULL").selectExpr(
        "staging_id", *FILE_ROW_KEY, *PAYLOAD_TYPES
    )
    if history is None:
        history = filter_to_range(txn.read(HISTORY), staged, "upload_id")
    duplicate_keys = materialize(
        union_all([staged, history.select(*FILE_ROW_KEY)])
        .filter("row_no IS NOT NULL")
        .groupBy(*FILE_ROW_KEY)
        .agg(
            expr("count(*) AS copies"),
            expr("count(staging_id) AS staged_copies"),
            expr("min(staging_id) AS first_copy"),
        )
        .filter("copies > 1 AND staged_copies > 0")
    )
    is_new = "copies IS NULL OR (copies = staged_copies AND staging_id = first_copy)"
    unique_dfs = []
    if not fits_broadcast(duplicate_keys):
        *unique_dfs, staged = split_by_bloom_filter(
            staged, FILE_ROW_KEY, build_bloom_filter(duplicate_keys, FILE_ROW_KEY)
        )
    new_rows = lookup(staged, duplicate_keys, FILE_ROW_KEY).filter(is_new)
    return txn.append(HISTORY, rebalance_for_write(union_all([new_rows, *unique_dfs])))


def replace_issues(
    txn: Transaction, upload_scope: UploadScope, issues: DataFrame
) -> None:
    """Replace all stored issues in ``upload_scope`` with ``issues``, assigning IDs in file order."""
    stale_issues = upload_scope.rows(txn, ISSUES)
    txn.exchange(ISSUES, upload_scope.excluded_from, stale_issues, issues, ISSUE_ORDER)


def check_and_merge(
    txn: Transaction, staged: DataFrame, in_upload_order: bool = True
) -> WriteResult:
    """Apply :func:`merge_validated` to the rows that pass the checks, without storing any issues."""
    checked = materialize(check_rows(txn, staged).drop("issues"))
    return merge_validated(txn, filter_accepted_rows(checked), in_upload_order)


def merge_validated(
    txn: Transaction, accepted: DataFrame, in_upload_order: bool = True
) -> WriteResult:
    """Upsert the latest accepted row for each reading key into the validated table.

    Unless ``in_upload_order`` is set, a row never overwrites a newer one from an earlier merge.
    For large tables, only rows with potentially duplicate keys are ranked and joined.
    """

    def to_validated_schema(df: DataFrame) -> DataFrame:
        lineage_exprs = (f"{name} AS source_{name}" for name in INGESTION_ORDER)
        projected = df.selectExpr(
            "site_id", *PAYLOAD_TYPES, "warning_count", *lineage_exprs
        )
        return projected.withColumn("updated_at", txn.changed_at)

    def ingestion_order_sql(alias: str) -> str:
        return (
            f"struct({', '.join(f'{alias}.source_{name}' for name in INGESTION_ORDER)})"
        )

    is_newer = f"old.source_staging_id IS NULL OR {ingestion_order_sql('new')} >= {ingestion_order_sql('old')}"
    update_condition = "true" if in_upload_order else is_newer

    def upsert_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        latest = first_per_key(
            incoming, READING_KEY, [desc(name) for name in INGESTION_ORDER]
        )
        return upsert(
            existing, to_validated_schema(latest), READING_KEY, update_condition
        )

    def merge_accepted(existing: DataFrame) -> DataFrame:
        if fits_broadcast(existing):
            return upsert_latest(existing, accepted)
        bloom_filter = materialize(
            build_duplicate_bloom_filter(union_all([existing, accepted]), READING_KEY)
        )
        unchanged, existing_candidates = split_by_bloom_filter(
            existing, READING_KEY, bloom_filter
        )
        inserts, incoming_candidates = split_by_bloom_filter(
            accepted, READING_KEY, bloom_filter
        )
        return union_all(
            [
                upsert_latest(existing_candidates, incoming_candidates),
                unchanged,
                to_validated_schema(inserts),
            ]
        )

    return txn.rewrite(VALIDATED, merge_accepted, accepted)


def read_upload_rows(
    tables: Snapshot, table: Table, upload_ids: Sequence[int] | None
) -> DataFrame:
    """Read a daily table's rows for ``upload_ids`` with partition pruning, or all uploads if None."""
    if upload_ids is None:
        return tables.read(table).filter("upload_id IS NOT NULL")
    ids = sorted(set(upload_ids))
    upload_scope = get_upload_scope(
        tables, create_literal_df(tables.spark, list(zip(ids)), "upload_id bigint")
    )
    return tables.read(table, partitions=upload_scope.days).filter(
        col("upload_id").isin(ids)
    )
