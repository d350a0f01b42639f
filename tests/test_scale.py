"""Test that query plans scale to large fleets with skewed keys."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, monotonically_increasing_id
from sunsift.analytics import strings
from sunsift.audits.readings import reconcile_history
from sunsift.operators.checks import list_issues
from sunsift.operators.joins import lookup
from sunsift.operators.large_groups import exact_medians
from sunsift.operators.merge import upsert
from sunsift.operators.ranking import first_per_key, with_global_position
from sunsift.sources.literals import create_literal_df
from tests.support import NO_BROADCAST_CONF, get_executed_plan, collect_sorted_rows


def skewed_df(spark):
    """Return a DataFrame in which one third of the rows have key 0."""
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "20",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    df = skewed_df(spark)
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    plan = get_executed_plan(
        joined_df.groupBy("key").agg(F.max("text"), F.max("count"))
    )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    pre_shuffle_plan = get_executed_plan(
        first_per_key(skewed_df(spark), ["key"], ["text"])
    ).rpartition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_small_upsert_does_not_shuffle_unmatched_target_rows(spark, settings):
    target_df = spark.range(5000).selectExpr(
        "id", "nullif(id, 0) AS key", "'b' AS text"
    )
    changes = [(None, "c"), (1, "a"), (2, "c"), (3, None), (-1, "a")]
    source_df = create_literal_df(spark, changes, "key long, text string")
    upsert_args = (
        target_df,
        source_df,
        ["key"],
        "new.text IS NULL OR new.text > old.text",
    )

    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    merged_df = upsert(*upsert_args)
    unmatched_plan = get_executed_plan(merged_df).partition("Range")[0]
    assert "LeftAnti" in unmatched_plan and "Exchange" not in unmatched_plan
    rows = collect_sorted_rows(merged_df)
    assert rows[:6] == [
        (None, None, "c"),
        (None, -1, "a"),
        (0, None, "b"),
        (1, 1, "b"),
        (2, 2, "c"),
        (3, 3, None),
    ]
    settings(NO_BROADCAST_CONF)
    assert rows == collect_sorted_rows(upsert(*upsert_args))


def test_global_positions_are_contiguous_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_global_position(spark.range(5000), [desc("id")])
    assert collect_sorted_rows(ranked_df) == [(n, 5000 - n) for n in range(5000)]


def test_medians_are_exact_for_groups_exceeding_task_limit(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    groups = {
        "even": [rng.random() for _ in range(6000)],
        "odd": [rng.expovariate(1) for _ in range(501)],
        "two values": [1.0, 9.0] * 400,
        "small": [3.0, 1.0, 10.0, 2.0],
    }
    df = create_literal_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    indexed_df = df.withColumn("id", monotonically_increasing_id())
    medians_df = exact_medians(
        indexed_df, ["key"], "value", "id", max_values_in_task=100
    )
    assert collect_sorted_rows(medians_df) == sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )
