"""Test that streaming output is independent of arrival order, batching and restarts."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest

from sunsift import Store
from sunsift.plans.setup import initialize_store
from sunsift.queries.streams import stream_drop_folder
from sunsift.schemas import (
    DAILY_SHEETS,
    MONITORING,
    STAGING,
)
from sunsift.streaming import aggregates, alerts
from sunsift.streaming.runner import read_parquet_stream
from tests.support import make_arrow_table, make_reading, collect_sorted_rows

NUM_BATCHES = 3


def batch_randomly(_):
    return random.randrange(NUM_BATCHES)


def batch_by_upload(row):
    return (row["upload_id"] or 0) % NUM_BATCHES


def batch_in_upload_order(row):
    return (row["upload_id"] - 20) // 4


def crash_after_publish(publish):
    def publish_and_crash(store, version):
        is_batch_commit = version.last_batches != store._version.last_batches
        publish(store, version)
        if is_batch_commit:
            raise OSError("stopped before Spark noted the batch as done")

    return publish_and_crash


@pytest.mark.parametrize(
    ("start", "table"),
    [
        (aggregates.keep_monitoring_current, MONITORING),
        (aggregates.keep_inverter_status, aggregates.INVERTER_STATUS),
        (alerts.keep_alerts_current, alerts.LATEST_READINGS),
    ],
)
def test_single_row_batch_rewrites_one_partition(spark, tmp_path, start, table):
    store = Store(spark, str(tmp_path / "store"))
    readings = [
        make_reading(n % 9 + 1, [10], inverter_name=f"I{n}", upload_id=1)
        for n in range(40)
    ]

    def ingest_batch(name, rows):
        pq.write_table(make_arrow_table(STAGING, rows), tmp_path / f"{name}.parquet")
        start(
            store, read_parquet_stream(spark, f"{tmp_path}/*.parquet", STAGING)
        ).awaitTermination()
        return set(store.paths(table))

    paths_before = ingest_batch("all", readings)
    paths_after = ingest_batch("one", readings[:1])
    assert len(paths_before) >= 9 and len(paths_before - paths_after) == 1
    assert store.read(table).count() == 40


def test_backlog_is_processed_in_bounded_batches_without_streaming_state(
    spark, tmp_path
):
    for amps in (10, 20, 60):
        arrow_table = make_arrow_table(STAGING, [make_reading(1, [amps], upload_id=1)])
        pq.write_table(arrow_table, tmp_path / f"{amps}.parquet")
    store = Store(spark, str(tmp_path / "store"))
    stream_df = read_parquet_stream(
        spark, f"{tmp_path}/*.parquet", STAGING, batch_bytes=1
    )
    query = aggregates.keep_monitoring_current(store, stream_df)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 3
    assert collect_sorted_rows(store.read(MONITORING), "avg_value") == [(30,)]
