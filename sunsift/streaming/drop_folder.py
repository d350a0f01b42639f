"""Ingest each incoming daily file exactly once, even across restarts."""

from __future__ import annotations

from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from sunsift.operators.date_layouts import ISO_DATES, DateRules
from sunsift.operators.joins import lookup
from sunsift.operators.merge import union_all
from sunsift.plans.daily_load import apply_daily_load
from sunsift.plans.uploads import (
    ORDER_BY_ARRIVAL,
    COMPLETED,
    COMPLETED_WITH_ERRORS,
    DAILY_FILE,
    FAILED,
    Delivery,
    register_files,
    register_sheets,
)
from sunsift.schemas import FILE_IDENTITY_TYPES, STAGING, UPLOADS, Table
from sunsift.sources.listing import file_name_of, list_files, literal_pattern
from sunsift.sources.store import Transaction, Store, Snapshot
from sunsift.sources.workbooks import is_workbook_name, read_workbooks
from sunsift.streaming.runner import start_stream, get_trigger_options
from sunsift.workspace import materialize, new_scratch_path, temporary_scratch

FILES_PER_LOAD = 2000

_OUTCOME_TYPES = {
    "upload_id": "bigint",
    "file_name": "string",
    "outcome": "string",
    "rows_loaded": "bigint",
}
DROP_LOG = Table("drop_folder_log", {**_OUTCOME_TYPES, **FILE_IDENTITY_TYPES})


class _Arrivals(NamedTuple):
    picked: Delivery
    ignored: DataFrame


def watch_drop_folder(
    store: Store,
    folder: str,
    uploaded_by: str,
    every: str | None = None,
    dates: DateRules = ISO_DATES,
) -> StreamingQuery:
    """Run :func:`load_new_files` once, or at the interval ``every`` (e.g. '5 minutes').

    The stream only acts as a timer. Spark's file source processes each path once, so it would miss
    a file that is re-uploaded under the same name.
    """
    return (
        store.spark.readStream.format("rate-micro-batch")
        .load(rowsPerBatch=1)
        .writeStream.option(
            "checkpointLocation", new_scratch_path(store.spark, "clock")
        )
        .trigger(**get_trigger_options(every))
        .foreachBatch(lambda *_: load_new_files(store, folder, uploaded_by, dates))
        .start()
    )


def load_new_files(
    store: Store,
    folder: str,
    uploaded_by: str,
    dates: DateRules = ISO_DATES,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Load the unprocessed workbooks in ``folder``, oldest first, in bounded batches.

    Files are identified by path, modification time and size, and must appear atomically. Lock files
    and other non-workbook files are logged as ignored. The log is committed together with the data,
    so a restart neither skips nor reloads a file.
    """
    store.refresh()
    completed_uploads = store.read(UPLOADS).filter(
        col("status").isin(COMPLETED, COMPLETED_WITH_ERRORS)
    )
    processed_files = union_all(
        [store.read(DROP_LOG, missing_ok=True), completed_uploads]
    ).select(*FILE_IDENTITY_TYPES)
    files = list_files(store.spark, folder).withColumn(
        "file_name", file_name_of("storage_path")
    )
    is_workbook = is_workbook_name(col("file_name"))
    new_files = files.join(
        processed_files, list(FILE_IDENTITY_TYPES), "left_anti"
    ).orderBy(*ORDER_BY_ARRIVAL)
    for file_batch in batched(
        new_files.select("storage_path", is_workbook).collect(), files_per_load
    ):
        workbook_patterns = [
            literal_pattern(path) for path, should_load in file_batch if should_load
        ]
        ignored_paths = [path for path, should_load in file_batch if not should_load]
        with temporary_scratch(store.spark):
            file_rows = read_workbooks(store.spark, *workbook_patterns)
            pending_uploads = register_files(
                store, file_rows, DAILY_FILE, uploaded_by, ORDER_BY_ARRIVAL
            )
            ignored_files = files.filter(col("storage_path").isin(ignored_paths))
            with store.change() as txn:
                _load(txn, _Arrivals(pending_uploads, ignored_files), dates)


def load_arriving_sheets(
    store: Store,
    sheet_rows: DataFrame,
    file_names: DataFrame,
    uploaded_by: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load daily files from a stream of sheet rows. Each file must arrive in one micro-batch.

    ``file_names`` maps each ``upload_id`` to its ``file_name``. Files with a missing or
    non-workbook name are ignored.
    """

    def register_batch(batch_df: DataFrame) -> _Arrivals:
        names_df = file_names.select("upload_id", "file_name")
        files = materialize(
            batch_df.select("upload_id").distinct().join(names_df, "upload_id", "left")
        )
        is_workbook = coalesce(is_workbook_name(col("file_name")), lit(False))
        workbook_files = files.filter(is_workbook)
        workbook_rows = lookup(batch_df, workbook_files, ["upload_id"], "left_semi")
        pending_uploads = register_sheets(
            store, workbook_rows, DAILY_FILE, uploaded_by, workbook_files
        )
        return _Arrivals(pending_uploads, files.filter(~is_workbook))

    return start_stream(
        store, "arriving_sheets", sheet_rows, _load, register_batch, every
    )


def build_drop_folder_report(snapshot: Snapshot) -> DataFrame:
    """Return each received file with its load outcome and the number of its rows still staged."""
    staged_counts = snapshot.read(STAGING, missing_ok=True).groupBy("upload_id").count()
    return (
        snapshot.read(DROP_LOG, missing_ok=True)
        .join(staged_counts, "upload_id", "left")
        .selectExpr(
            *_OUTCOME_TYPES,
            "IF(outcome = 'archived', coalesce(count, 0), 0) AS rows_kept",
        )
    )


def _load(
    change: Transaction, arrivals: _Arrivals, dates: DateRules = ISO_DATES
) -> None:
    file_metadata = change.read(UPLOADS).select(
        "upload_id", "file_name", *FILE_IDENTITY_TYPES
    )
    load_results = apply_daily_load(change, arrivals.picked, dates).join(
        file_metadata, "upload_id"
    )
    log_entries = [
        load_results.selectExpr(
            "*", f"IF(status = '{FAILED}', 'failed', 'archived') AS outcome"
        ),
        arrivals.ignored.selectExpr("*", "'ignored' AS outcome", "0L AS rows_loaded"),
    ]
    change.append(DROP_LOG, union_all(log_entries))
