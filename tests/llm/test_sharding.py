"""Tests that shards are contiguous, balanced and gap-free regardless of partitioning or keys."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from sunsift.llm.sharding import assign_shards, write_shards
from tests.llm.support import assert_extra_columns_preserved, table, with_extra_columns
from tests.support import get_executed_plan, collect_sorted_rows

SIZES_SCHEMA = "doc_id long, size long"


@pytest.fixture(autouse=True)
def many_ranges(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "11",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def reference_shard_positions(sizes, num_shards):
    """Yield the expected (shard, slot, byte offset) for each record size, in order."""
    total_bytes = max(sum(sizes), 1)
    offset = 0
    shard_counts = Counter()
    for size in sizes:
        shard = min(
            (2 * offset + size) * num_shards // (2 * total_bytes), num_shards - 1
        )
        yield shard, shard_counts[shard], offset
        shard_counts[shard] += 1
        offset += size


@pytest.mark.parametrize(
    "sizes",
    [
        [random.Random(n).randrange(5000) for n in range(900)],
        [5, 10**17, 5],
        [0, 0],
        [3, 0],
        [7],
    ],
    ids=["many", "one huge", "all empty", "empty last", "single"],
)
def test_shard_positions_match_global_cumulative_sum(spark, sizes):
    sharded_df = assign_shards(
        table(spark, enumerate(sizes), SIZES_SCHEMA), 100, size="size"
    )
    assert collect_sorted_rows(
        sharded_df, "doc_id", "shard", "slot", "byte_offset"
    ) == [
        (n, *position)
        for n, position in enumerate(reference_shard_positions(sizes, 100))
    ]


def test_assigns_unique_slots_to_nulls_ties_and_duplicates(spark):
    rows = [(None, 10), (None, 10), (1, None), (1, -4), *[(2, 10)] * 6]
    sharded_df = assign_shards(table(spark, rows, SIZES_SCHEMA), 2, size="size")
    assert collect_sorted_rows(sharded_df, "shard", "slot", "doc_id") == [
        *zip([0] * 6, range(6), [None, None, 1, 1, 2, 2]),
        *zip([1] * 4, range(4), [2] * 4),
    ]


def test_spreads_skewed_key_across_partitions_without_python_udfs(spark):
    skewed_df = spark.range(6000).selectExpr(
        "id", "IF(id < 4000, 'hot', string(id)) AS source"
    )
    sharded_df = assign_shards(skewed_df, 4, size=lit(1), order=["source"])
    assert collect_sorted_rows(sharded_df.groupBy("shard").count()) == [
        (shard, 1500) for shard in range(4)
    ]
    partition_counts_df = (
        sharded_df.filter("source = 'hot'").groupBy(spark_partition_id()).count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 2000
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    extra_columns = ("row", "part", "bytes", "position", "_place", "key_0", "a.b")
    df = with_extra_columns(
        table(spark, [(1, 5), (2, 5)], SIZES_SCHEMA), *extra_columns, "shard"
    )
    sharded_df = assign_shards(df.withColumn("tags", expr("map(1, 2)")), 2, size="size")
    assert collect_sorted_rows(sharded_df, "doc_id", "shard") == [(1, 0), (2, 1)]
    assert_extra_columns_preserved(sharded_df, *extra_columns)
    assert assign_shards(df.limit(0), 2, size="size").collect() == []


def test_written_shards_preserve_sort_order(spark, tmp_path):
    sharded_df = assign_shards(
        table(spark, [(n, 1) for n in range(300)], SIZES_SCHEMA), 3, size="size"
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()]
        assert ids == list(range(100 * shard, 100 * shard + 100))
