"""Tables maintained incrementally from streaming aggregations.

Rows are partially aggregated before the shuffle, and each batch rewrites only the partitions of
the groups it changed. There is no watermark, because corrections can arrive months late.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from sunsift.functions.text import name_key
from sunsift.functions.times import truncate_to_utc_hour
from sunsift.operators.joins import lookup
from sunsift.operators.merge import replace_groups, union_all
from sunsift.operators.monitoring import (
    MONITORING_GROUP,
    compute_channel_sums,
    label_strings_by_day,
    compute_means_from_sums,
)
from sunsift.operators.partitioning import rebalance_for_write
from sunsift.schemas import (
    BY_DAY,
    CHANNELS,
    MONITORING,
    READING_TYPE,
    Table,
    hash_partitioning,
)
from sunsift.sources.store import Transaction, Store, get_partitions
from sunsift.streaming.runner import start_stream
from sunsift.workspace import materialize, run_concurrently

# Append-only table of each batch's partial sums and counts per group.
CHANNEL_SUMS = Table(
    "string_channel_sums",
    {
        **{name: MONITORING.types[name] for name in MONITORING_GROUP},
        **{f"{name}_sum": "double" for name in CHANNELS},
        **{f"{name}_count": "bigint" for name in CHANNELS},
    },
    partitioning=BY_DAY,
)
INVERTER_STATUS = Table(
    "inverter_status",
    {
        "site_key": "string",
        "inverter_key": "string",
        "rows_seen": "bigint",
        "last_date": "date",
        "hw_id": "string",
        "idc_total": READING_TYPE,
        "last_producing_date": "date",
    },
    partitioning=hash_partitioning(["site_key", "inverter_key"]),
)
HOURLY_ISSUES = Table(
    "hourly_issue_counts",
    {
        "hour_start": "timestamp",
        "issue_type": "string",
        "severity": "string",
        "issues": "bigint",
        "first_issue_id": "bigint",
        "last_issue_id": "bigint",
    },
)


def keep_monitoring_current(
    store: Store, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the string monitoring table. A late row updates all strings in its group.

    The query is stateless: each batch reads the stored sums for the days it covers.
    """

    def write_batch(txn: Transaction, batch_sums: DataFrame) -> None:
        day_partitions = get_partitions(CHANNEL_SUMS, batch_sums)
        group_keys = batch_sums.select(*MONITORING_GROUP)

        def read_affected_groups(table: Table) -> DataFrame:
            stored_df = txn.read(table, missing_ok=True, partitions=day_partitions)
            return lookup(stored_df, group_keys, MONITORING_GROUP, "left_semi")

        previous_sums = (
            [materialize(read_affected_groups(CHANNEL_SUMS))]
            if txn.has(CHANNEL_SUMS)
            else []
        )
        means = compute_means_from_sums(union_all([batch_sums, *previous_sums]))
        txn.prune(
            MONITORING,
            lambda stored_df: lookup(
                stored_df, group_keys, MONITORING_GROUP, "left_anti"
            ),
            touching=read_affected_groups(MONITORING),
        )
        run_concurrently(
            store.spark,
            lambda: txn.append(MONITORING, label_strings_by_day(means)),
            lambda: txn.append(CHANNEL_SUMS, rebalance_for_write(batch_sums)),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return materialize(compute_channel_sums(batch_df), store.spark)

    return start_stream(
        store, "channel_sums", staged, write_batch, aggregate_batch, every
    )


def keep_inverter_status(
    store: Store, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each inverter's latest reading date, hardware ID and last production date."""
    status_df = (
        staged.withColumn("site_key", name_key("site_name"))
        .withColumn("inverter_key", name_key("inverter_name"))
        .filter("site_key != '' AND inverter_key != '' AND reading_date IS NOT NULL")
        .groupBy("site_key", "inverter_key")
        .agg(
            expr("count(*) AS rows_seen"),
            expr(
                "max(struct(reading_date AS last_date, staging_id, hw_id, idc_total)) AS latest"
            ),
            expr("max(IF(idc_total > 0, reading_date, NULL)) AS last_producing_date"),
        )
        .select("*", "latest.*")
    )
    return _sync_aggregate_to_table(
        store, INVERTER_STATUS, status_df, ["site_key", "inverter_key"], every
    )


def keep_issue_counts(
    store: Store, issues: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the number of issues per UTC hour, type and severity."""
    counts_df = (
        issues.filter("created_at IS NOT NULL")
        .groupBy(
            truncate_to_utc_hour("created_at").alias("hour_start"),
            "issue_type",
            "severity",
        )
        .agg(
            expr("count(*) AS issues"),
            expr("min(issue_id) AS first_issue_id"),
            expr("max(issue_id) AS last_issue_id"),
        )
    )
    return _sync_aggregate_to_table(
        store, HOURLY_ISSUES, counts_df, ["hour_start", "issue_type", "severity"], every
    )


def _sync_aggregate_to_table(
    store: Store,
    table: Table,
    aggregate_df: DataFrame,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert the results of a streaming aggregation into a table.

    Each batch's updates are materialized once and read back in the store's session. The streaming
    session has no adaptive query execution and would write files for every state partition.
    """

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        group_keys = updates_df.select(*keys)
        txn.rewrite(
            table,
            lambda stored_df: replace_groups(stored_df, group_keys, updates_df),
            updates_df,
        )

    materialize_batch = partial(materialize, session=store.spark)
    return start_stream(
        store,
        table.name,
        aggregate_df.select(*table.types),
        upsert_batch,
        materialize_batch,
        every,
    )
