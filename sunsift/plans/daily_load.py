"""Load any number of daily files in one job, with the same result as loading them sequentially."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunsift.operators.daily_sheets import clean_daily_sheets, header_failures
from sunsift.operators.date_layouts import ISO_DATES, DateRules
from sunsift.operators.merge import union_all
from sunsift.operators.monitoring import build_monitoring_by_day, count_strings
from sunsift.operators.partitioning import rebalance_for_write
from sunsift.operators.replacement import (
    filter_replaced,
    get_latest_coverage,
    mark_superseded,
    exclude_superseded,
    exclude_replaced,
)
from sunsift.operators.site_check import check_sites
from sunsift.plans.processing import check_rows, process_checked, replace_issues
from sunsift.plans.uploads import (
    COMPLETED,
    FAILED,
    Delivery,
    UploadScope,
    archive_files,
    finalize_uploads,
    loading,
    get_upload_scope,
)
from sunsift.schemas import (
    DATE_DETECTION_TYPES,
    FILE_ROW_KEY,
    HISTORY,
    MONITORING,
    SITES,
    STAGING,
    Table,
)
from sunsift.sources.store import Transaction, Store, get_partitions
from sunsift.workspace import materialize, run_concurrently

_COUNT_EXPRS = {
    "rows_loaded": "count(passed)",
    "monitoring_rows": "sum(strings)",
    "site_issues": "count_if(NOT passed)",
    "rows_kept": "count_if(NOT superseded)",
}
_REMARKS_TEMPLATE = (
    "%d rows loaded, %d string monitoring rows built, %d rows of unknown sites."
)
# Wrap the date in a struct so that collect_set keeps nulls.
_READING_DATES_EXPR = "collect_set(struct(reading_date)).reading_date AS reading_dates"


def load_daily(
    store: Store, delivery: Delivery, dates: DateRules = ISO_DATES
) -> DataFrame:
    """Load a delivery into staging, history and monitoring, and check its sites.

    Re-sent dates and sites replace the existing rows; only date partitions with deleted rows are
    rewritten. A file missing a required column fails without changing any data. ``dates`` may allow
    other date formats; the upload table then records each file's format and whether it is ambiguous.
    Returns each upload's status and counts.
    """
    with loading(store, delivery) as txn:
        return apply_daily_load(txn, delivery, dates)


def load_and_process(
    store: Store, delivery: Delivery, dates: DateRules = ISO_DATES
) -> DataFrame:
    """Process a delivery end to end: stage it, copy it to history, check it and merge valid rows.

    Nothing is replaced by date and site, so a rejected re-send never removes a valid reading.
    Returns the processing summary of each non-empty upload.
    """
    with loading(store, delivery) as txn:
        files, upload_scope, cleaned = _read_files(txn, delivery, dates)

        def replace_staged_rows() -> DataFrame:
            txn.prune(
                STAGING, upload_scope.excluded_from, upload_scope.rows(txn, STAGING)
            )
            return txn.append(STAGING, cleaned, FILE_ROW_KEY).rows

        dates_by_upload = cleaned.groupBy("upload_id").agg(F.expr(_READING_DATES_EXPR))
        files_with_dates = files.join(dates_by_upload, "upload_id", "left")
        staged, *_ = run_concurrently(
            store.spark,
            replace_staged_rows,
            lambda: finalize_uploads(
                txn, _with_outcome(files_with_dates, "'No data rows.'")
            ),
            lambda: archive_files(txn, delivery, files),
        )
        return process_checked(txn, check_rows(txn, staged))


def stage_with_replacement(store: Store, cleaned: DataFrame) -> int:
    """Write cleaned rows to staging only, replacing re-sent dates and sites.

    Returns the number of rows removed, counting both existing rows and superseded input rows.
    """
    cleaned = materialize(cleaned)
    coverage = get_latest_coverage(cleaned)
    with store.change() as txn:
        stale = filter_replaced(
            txn.read(STAGING, partitions=get_partitions(STAGING, cleaned)), coverage
        )
        total_count = union_all([stale, cleaned]).count()
        txn.prune(STAGING, lambda existing: exclude_replaced(existing, coverage), stale)
        return (
            total_count
            - txn.append(
                STAGING, exclude_superseded(cleaned, coverage), FILE_ROW_KEY
            ).count
        )


def apply_daily_load(
    txn: Transaction, delivery: Delivery, dates: DateRules = ISO_DATES
) -> DataFrame:
    """Run the steps of :func:`load_daily` in a transaction that the caller commits."""
    files, upload_scope, cleaned = _read_files(txn, delivery, dates)
    coverage, partitions = run_concurrently(
        txn.spark,
        lambda: get_latest_coverage(cleaned),
        lambda: get_partitions(STAGING, cleaned),
    )
    sites = txn.read(SITES, missing_ok=True)
    checked = materialize(check_sites(mark_superseded(cleaned, coverage), sites))
    latest = checked.filter("NOT superseded")

    def find_stale_rows(table: Table) -> DataFrame:
        replaced = filter_replaced(
            txn.read(table, missing_ok=True, partitions=partitions), coverage
        )
        return union_all([replaced, upload_scope.rows(txn, table)])

    def exclude_stale_rows(existing: DataFrame) -> DataFrame:
        return upload_scope.excluded_from(exclude_replaced(existing, coverage))

    def replace_stale_rows(table: Table, incoming: DataFrame) -> None:
        txn.prune(table, exclude_stale_rows, find_stale_rows(table))
        txn.append(table, incoming)

    def summarize_and_finalize() -> DataFrame:
        counts = materialize(
            files.join(_count_by_upload(checked), "upload_id", "left").fillna(0)
        )
        remarks_expr = f"format_string('{_REMARKS_TEMPLATE}', rows_loaded, monitoring_rows, site_issues)"
        outcomes = _with_outcome(counts, remarks_expr)
        finalize_uploads(txn, outcomes)
        return outcomes.select("upload_id", "status", *_COUNT_EXPRS)

    summary, *_ = run_concurrently(
        txn.spark,
        summarize_and_finalize,
        lambda: txn.exchange(
            STAGING, exclude_stale_rows, find_stale_rows(STAGING), latest, FILE_ROW_KEY
        ),
        lambda: replace_stale_rows(HISTORY, rebalance_for_write(latest)),
        lambda: replace_stale_rows(MONITORING, build_monitoring_by_day(latest)),
        lambda: replace_issues(txn, upload_scope, checked.filter("NOT passed")),
        lambda: archive_files(txn, delivery, files),
    )
    return summary


def _read_files(
    txn: Transaction, delivery: Delivery, dates: DateRules
) -> tuple[DataFrame, UploadScope, DataFrame]:
    """Return all uploads with any ``failure``, the valid uploads' scope, and their cleaned rows."""

    def validate_files() -> tuple[DataFrame, UploadScope]:
        files = materialize(
            union_all([header_failures(delivery.sheet_rows), delivery.unreadable])
        )
        return files, get_upload_scope(txn, files.filter("failure IS NULL"))

    cleaned = clean_daily_sheets(delivery.sheet_rows, dates)
    (files, upload_scope), materialized = run_concurrently(
        txn.spark, validate_files, lambda: materialize(cleaned)
    )
    if dates.layouts:
        detected_formats = materialized.select(
            "upload_id", *DATE_DETECTION_TYPES
        ).distinct()
        files = materialize(files.join(detected_formats, "upload_id", "left"))
    return files, upload_scope, materialized.drop(*DATE_DETECTION_TYPES)


def _count_by_upload(checked: DataFrame) -> DataFrame:
    string_counts = count_strings(checked).select(
        "upload_id", "reading_date", "strings"
    )
    count_cols = (F.expr(expr).alias(name) for name, expr in _COUNT_EXPRS.items())
    return (
        union_all([checked, string_counts])
        .groupBy("upload_id")
        .agg(*count_cols, F.expr(_READING_DATES_EXPR))
    )


def _with_outcome(files: DataFrame, remarks_expr: str) -> DataFrame:
    return files.selectExpr(
        "*",
        f"IF(failure IS NULL, '{COMPLETED}', '{FAILED}') AS status",
        f"coalesce(failure, {remarks_expr}) AS remarks",
    )
