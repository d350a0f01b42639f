"""Derive row-level changes from a store's latest transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sunsift.schemas import Table
from sunsift.sources.store import Store


def with_action(store: Store, table: Table) -> DataFrame:
    """Read a table with each row's ``action`` in the last transaction: inserted, updated or kept."""
    action = (
        when(col("created_at") == store.changed_at, "inserted")
        .when(col("updated_at") == store.changed_at, "updated")
        .otherwise("kept")
    )
    return store.read(table).withColumn("action", action)
