"""Upload lifecycle: register as 'loading', finalize with a status, and archive."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, expr, lit, when

from sunsift.operators.joins import lookup
from sunsift.operators.merge import union_all
from sunsift.schemas import (
    ARCHIVED_SHEETS,
    DATE_DETECTION_TYPES,
    FAILED_SHEETS,
    FILE_IDENTITY_TYPES,
    UPLOADS,
    Table,
)
from sunsift.sources.listing import file_name_of
from sunsift.sources.store import (
    Transaction,
    ConcurrentChangeError,
    Store,
    Snapshot,
    partition_name,
)
from sunsift.workspace import materialize, collect_aggregates

log = logging.getLogger(__name__)

DAILY_FILE = "daily_raw"
DESIGN_FILE = "metadata"

# The ``uploaded_by`` value for automatically ingested files.
AUTOMATION = "automation"

LOADING = "loading"
COMPLETED = "completed"
COMPLETED_WITH_ERRORS = "completed_with_errors"
FAILED = "failed"

MAX_REMARKS_LENGTH = 1000

ORDER_BY_PATH = ("storage_path",)
ORDER_BY_ARRIVAL = ("file_modified_at", "storage_path")


class Delivery(NamedTuple):
    """Registered uploads that have not been loaded yet.

    ``sheet_rows`` holds the rows of the readable files. ``unreadable`` holds the ``upload_id`` and
    ``failure`` of each unreadable file.
    """

    sheet_rows: DataFrame
    unreadable: DataFrame

    @property
    def upload_ids(self) -> DataFrame:
        return union_all(df.select("upload_id") for df in self).distinct()


class UploadScope(NamedTuple):
    """The id and partition filters that select the rows of a set of uploads.

    ``days`` holds their date partitions, or None if partitions cannot be pruned. ``ids`` is None
    if the upload ids are contiguous, as is typical within a batch.
    """

    in_range: Column
    ids: DataFrame | None
    days: set[str] | None

    def around(self, snapshot: Snapshot, table: Table) -> DataFrame:
        """Read a table pruned by date partition and id range; may include other uploads' rows."""
        return snapshot.read(table, missing_ok=True, partitions=self.days).filter(
            self.in_range
        )

    def rows(self, snapshot: Snapshot, table: Table) -> DataFrame:
        pruned = self.around(snapshot, table)
        return (
            pruned
            if self.ids is None
            else lookup(pruned, self.ids, ["upload_id"], "left_semi")
        )

    def excluded_from(self, df: DataFrame) -> DataFrame:
        if self.ids is None:
            return df.filter(~self.in_range.eqNullSafe(True))
        return lookup(df, self.ids, ["upload_id"], "left_anti")


def get_upload_scope(snapshot: Snapshot, uploads: DataFrame) -> UploadScope:
    """Look up the id range and date partitions of ``uploads``, which must have unique ids."""
    ids = uploads.select("upload_id")
    dates = (
        ids.join(snapshot.read(UPLOADS, missing_ok=True), "upload_id", "left")
        .selectExpr("*", "posexplode_outer(reading_dates) AS (place, day)")
        .selectExpr("reading_dates IS NULL AS is_unknown", "place", "day")
    )
    min_id, max_id, count, has_unknown_dates, days = collect_aggregates(
        union_all([ids, dates]),
        *(agg_func("upload_id") for agg_func in (F.min, F.max, F.count)),
        F.max("is_unknown"),
        collect_set(when(col("place").isNotNull(), partition_name("day"))),
    )
    has_gaps = count > 0 and count <= max_id - min_id
    in_range = col("upload_id").between(lit(min_id), lit(max_id))
    return UploadScope(
        in_range, ids if has_gaps else None, None if has_unknown_dates else set(days)
    )


def register_files(
    store: Store,
    file_rows: DataFrame,
    file_type: str,
    uploaded_by: str,
    order_by: Sequence[str] = ORDER_BY_PATH,
) -> Delivery:
    """Register the files returned by the workbook or CSV reader as uploads.

    Files that sort later by ``order_by`` are treated as newer. Files from an interrupted or failed
    run keep their ids. Files that are already loaded are excluded from the result.
    """
    file_rows = materialize(file_rows)
    files = file_rows.groupBy(*FILE_IDENTITY_TYPES).agg(
        F.min("failure").alias("failure")
    )
    files = files.withColumn("file_type", lit(file_type))
    file_key = [*FILE_IDENTITY_TYPES, "file_type"]
    with store.change() as txn:
        new_files = files.join(txn.read(UPLOADS), file_key, "left_anti")
        metadata = {"file_name": file_name_of("storage_path"), "reading_dates": array()}
        txn.append(
            UPLOADS,
            _mark_loading(new_files, uploaded_by).withColumns(metadata),
            order_by,
        )

    unfinished = store.read(UPLOADS).filter(col("status").isin(LOADING, FAILED))
    pending = materialize(
        files.join(unfinished.select(*file_key, "upload_id"), file_key)
    )
    readable = pending.filter("failure IS NULL").select(
        *FILE_IDENTITY_TYPES, "upload_id"
    )
    return Delivery(
        lookup(file_rows, readable, FILE_IDENTITY_TYPES, "inner").select(
            *ARCHIVED_SHEETS.types
        ),
        pending.filter("failure IS NOT NULL").select("upload_id", "failure"),
    )


def register_sheets(
    store: Store,
    sheet_rows: DataFrame,
    file_type: str,
    uploaded_by: str,
    files: DataFrame | None = None,
) -> Delivery:
    """Register uploads from sheet rows that have an ``upload_id``, skipping existing ids.

    ``files`` optionally maps each ``upload_id`` to a ``file_name``; by default, the name is
    derived from the id.
    """
    if files is None:
        upload_ids = sheet_rows.select("upload_id").distinct()
        files = upload_ids.withColumn("file_name", expr("'upload ' || upload_id"))
    with store.change() as txn:
        new_files = files.join(
            txn.read(UPLOADS, missing_ok=True), "upload_id", "left_anti"
        )
        if not (txn.has(UPLOADS) and new_files.isEmpty()):
            metadata = {
                "file_type": lit(file_type),
                "loaded_at": txn.changed_at,
                "reading_dates": when(col("upload_id") > txn.last_id(UPLOADS), array()),
            }
            txn.append(
                UPLOADS, _mark_loading(new_files, uploaded_by).withColumns(metadata)
            )
    return Delivery(
        sheet_rows, sheet_rows.selectExpr("upload_id", "'' AS failure").limit(0)
    )


def finalize_uploads(
    txn: Transaction, outcomes: DataFrame, processed: bool = False
) -> None:
    """Update ``status`` and ``remarks`` for each ``upload_id`` in ``outcomes``.

    If ``outcomes`` has a ``reading_dates`` column, its dates are merged with the existing ones.
    Any date format detection columns are also recorded.
    """
    detection_cols = [name for name in DATE_DETECTION_TYPES if name in outcomes.columns]
    dates_expr = "reading_dates" if "reading_dates" in outcomes.columns else "NULL"
    incoming = outcomes.selectExpr(
        "upload_id",
        "status AS new_status",
        "remarks AS new_remarks",
        f"coalesce({dates_expr}, array()) AS new_dates",
        *(f"{name} AS new_{name}" for name in detection_cols),
    )
    updates = {
        "status": col("new_status"),
        "remarks": expr(f"left(new_remarks, {MAX_REMARKS_LENGTH})"),
        "reading_dates": expr("sort_array(array_union(reading_dates, new_dates))"),
        "processed_at": when(lit(processed), txn.changed_at),
        **{name: col(f"new_{name}") for name in detection_cols},
    }
    has_update = col("new_status").isNotNull()
    merged = {
        name: when(has_update, new).otherwise(col(name))
        for name, new in updates.items()
    }
    uploads = txn.read(UPLOADS).join(incoming, "upload_id", "left")
    txn.overwrite(UPLOADS, uploads.withColumns(merged))


@contextmanager
def loading(store: Store, delivery: Delivery) -> Iterator[Transaction]:
    """Open a transaction to load pending uploads, marking them as failed on error.

    A ``ConcurrentChangeError`` propagates without changing their status.
    """
    try:
        with store.change() as txn:
            yield txn
    except ConcurrentChangeError:
        raise
    except Exception as error:
        try:
            _mark_failed(store, delivery, str(error) or type(error).__name__)
        except Exception:
            log.exception(
                "The failure could not be recorded; the uploads remain '%s'.", LOADING
            )
        raise


def archive_files(txn: Transaction, delivery: Delivery, files: DataFrame) -> None:
    """Archive each file's sheet rows, skipping uploads already in the target table.

    Uploads with a ``failure`` in ``files`` are quarantined in ``FAILED_SHEETS``.
    The original files are not moved; ``storage_path`` in the upload table points to them.
    """
    has_failed = col("failure").isNotNull()
    for table, condition in {
        ARCHIVED_SHEETS: ~has_failed,
        FAILED_SHEETS: has_failed,
    }.items():
        ids = files.filter(condition).select("upload_id")
        min_id, max_id = collect_aggregates(ids, F.min("upload_id"), F.max("upload_id"))
        if txn.has(table):
            if min_id is None:
                continue
            archived = txn.read(table).filter(col("upload_id").between(min_id, max_id))
            ids = ids.join(
                archived.select("upload_id").distinct(), "upload_id", "left_anti"
            )
        txn.append(table, lookup(delivery.sheet_rows, ids, ["upload_id"], "left_semi"))


def _mark_loading(files: DataFrame, uploaded_by: str) -> DataFrame:
    return files.withColumns({"uploaded_by": lit(uploaded_by), "status": lit(LOADING)})


def _mark_failed(store: Store, delivery: Delivery, reason: str) -> None:
    with store.change() as txn:
        in_progress = txn.read(UPLOADS).filter(col("status") == LOADING)
        failed = delivery.upload_ids.join(in_progress, "upload_id", "left_semi")
        finalize_uploads(
            txn, failed.withColumns({"status": lit(FAILED), "remarks": lit(reason)})
        )
