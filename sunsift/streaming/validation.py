"""Validate incoming staged rows against the current master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunsift.operators.checks import list_issues
from sunsift.operators.partitioning import rebalance_for_write
from sunsift.plans.processing import check_and_merge, check_rows
from sunsift.schemas import ISSUES
from sunsift.sources.store import Transaction, Store
from sunsift.streaming.runner import start_stream


def append_issues(
    store: Store, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the validation issues of each incoming row to the issues table."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(ISSUES, rebalance_for_write(list_issues(check_rows(txn, batch_df))))

    return start_stream(store, "validation_issues", staged, append_batch, every=every)


def keep_validated_current(
    store: Store, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert accepted rows. Uploads may arrive in any order, but each must be in a single file.

    Validated rows record their source, so a late-arriving older upload cannot overwrite them.
    """

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        check_and_merge(txn, batch_df, in_upload_order=False)

    return start_stream(store, "validated_upsert", staged, upsert_batch, every=every)
