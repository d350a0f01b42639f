"""Test that deletes rewrite date partitions of any size in chunks. The data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit, rand

from sunsift.operators.partitioning import repartition_in_chunks
from sunsift.plans.daily_load import load_daily
from sunsift.plans.derived_tables import update_monitoring
from sunsift.schemas import DAILY_SHEETS, MONITORING, STAGING
from tests.support import day, make_dataframe, make_reading, collect_sorted_rows

STORED_ROWS = 800_000
MAX_ROWS_PER_TASK = 550_000


def write_large_partition(store, table, measure_columns):
    """Write a single-file date partition in which every hundredth row belongs to site Alder."""
    partition_df = store.spark.range(0, STORED_ROWS, 1, 1).select(
        lit(1).alias("upload_id"),
        expr("IF(id % 100 = 0, 'Alder', 'Birch')").alias("site_name"),
        lit(day(1)).alias("reading_date"),
        *((rand(seed) * 999).alias(name) for seed, name in enumerate(measure_columns)),
    )
    with store.change() as txn:
        txn.append(table, partition_df)


def assert_alder_replaced_in_bounded_tasks(store, table):
    partition_dirs = [Path(path.removeprefix("file:")) for path in store.paths(table)]
    files = [
        file
        for partition_dir in partition_dirs
        for file in partition_dir.glob("*.parquet")
    ]
    assert max(pq.read_metadata(file).num_rows for file in files) <= MAX_ROWS_PER_TASK
    counts_df = store.read(table).groupBy("site_name", "upload_id").count()
    assert collect_sorted_rows(counts_df) == [
        ("Alder", 2, 1),
        ("Birch", 1, STORED_ROWS * 99 // 100),
    ]


def test_monitoring_partition_rewrite_is_split_across_tasks(spark, store):
    write_large_partition(store, MONITORING, ["avg_value", "max_current"])
    update_monitoring(
        store, make_dataframe(spark, STAGING, [make_reading(currents=[5], upload_id=2)])
    )
    assert_alder_replaced_in_bounded_tasks(store, MONITORING)


def test_chunked_repartition_preserves_duplicates_and_null_ids_and_dates(spark):
    rows = [
        make_reading(on=day_no, staging_id=n)
        for day_no in (1, 1, 2, None)
        for n in (-7, 1, 2, None)
    ]
    staging_df = make_dataframe(spark, STAGING, rows)
    assert collect_sorted_rows(
        repartition_in_chunks(staging_df, staging_df, STAGING)
    ) == collect_sorted_rows(staging_df)
    assert (
        collect_sorted_rows(
            repartition_in_chunks(staging_df.limit(0), staging_df.limit(0), STAGING)
        )
        == []
    )
