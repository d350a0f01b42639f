"""Compute TrustRank and Anti-TrustRank on the host link graph using only Spark SQL.

Reputable hosts rarely link to spam hosts, so trust propagates forward along links from trusted
seeds (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004), and distrust propagates backward
from blocked seeds (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from sunsift.operators.joins import lookup
from sunsift.workspace import materialize

# Probability that the random walk follows a link instead of restarting.
DAMPING = 0.85

_WALK_TYPES = ("trust", "distrust")


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    *,
    damping: float = DAMPING,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each reachable ``host``; each column sums to 1.

    ``edges`` has columns (``source``, ``target``, ``weight``) and ``seeds`` has (``host``,
    ``trust``, ``distrust``). Duplicate rows are summed; self-loops, null hosts and non-positive
    weights are ignored. A walk with no seeds scores 0 for every host. Both personalised PageRanks
    are computed in the same iterations, until the L1 change of each is below ``tolerance``. The
    change decays by a factor of ``damping`` or faster per iteration, so no iteration cap is needed.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance positive."
        )
    transitions_df = materialize(_compute_transition_probabilities(edges))
    state_df = materialize(
        _compute_restart_probabilities(seeds).withColumn("inflow", lit(0.0))
    )
    # Probability mass from restarts and dangling nodes is redistributed to the seeds.
    score = col("restart")
    while True:
        scores_df = state_df.select("walk", "host", score.alias("score"))
        contributions_df = lookup(
            transitions_df, scores_df, ["walk", "host"], "inner"
        ).selectExpr(
            "walk",
            "target AS host",
            "0D AS restart",
            f"{damping}D * share * score AS inflow",
        )
        previous_df = state_df.selectExpr(
            "walk", "host", "restart", "0D AS inflow", "inflow AS earlier"
        )
        state_df, inflows, delta = _materialize_iteration(
            previous_df.unionByName(contributions_df.withColumn("earlier", lit(0.0)))
            .groupBy("walk", "host")
            .agg(
                *(F.sum(name).alias(name) for name in ("restart", "inflow", "earlier"))
            )
        )
        restart_mass = _select_by_walk(
            {walk: 1 - inflow for walk, inflow in inflows.items()}
        )
        score = col("inflow") + restart_mass * col("restart")
        if delta < tolerance:
            break
    return state_df.groupBy("host").agg(
        *(
            F.sum(when(col("walk") == walk, score).otherwise(0.0)).alias(walk)
            for walk in _WALK_TYPES
        )
    )


def _materialize_iteration(
    state_df: DataFrame,
) -> tuple[DataFrame, dict[str, float], float]:
    """Materialize the state and return it with each walk's total inflow and the larger L1 change.

    The metrics are collected with an ``Observation`` during the write.
    """

    def sum_for_walk(walk: str, expr: str) -> Column:
        return F.expr(f"coalesce(sum(IF(walk = '{walk}', {expr}, 0)), 0)")

    observation = Observation()
    inflows = (sum_for_walk(walk, "inflow").alias(walk) for walk in _WALK_TYPES)
    delta = greatest(
        *(sum_for_walk(walk, "abs(inflow - earlier)") for walk in _WALK_TYPES)
    )
    materialized_df = materialize(
        state_df.observe(observation, *inflows, delta.alias("change")).drop("earlier")
    )
    metrics = observation.get
    return (
        materialized_df,
        {walk: metrics[walk] for walk in _WALK_TYPES},
        metrics["change"],
    )


def _compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Compute each walk's transition probability (``share``) from a host to each ``target``."""
    directed_df = edges.filter("source != target AND weight > 0").selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (walk, host, target)",
        "double(weight) AS weight",
    )
    directed_df = materialize(directed_df)
    out_weights_df = directed_df.groupBy("walk", "host").agg(
        F.sum("weight").alias("leaving")
    )
    return lookup(directed_df, out_weights_df, ["walk", "host"], "inner").selectExpr(
        "walk", "host", "target", "weight / leaving AS share"
    )


def _compute_restart_probabilities(seeds: DataFrame) -> DataFrame:
    """Normalize the seed weights into per-host restart probabilities for each walk."""
    weights_df = seeds.selectExpr(
        "host",
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (walk, weight)",
    ).filter("host IS NOT NULL AND weight > 0")
    total_weight = _select_by_walk(
        dict(weights_df.groupBy("walk").sum("weight").collect())
    )
    return weights_df.groupBy("walk", "host").agg(
        F.sum(col("weight") / total_weight).alias("restart")
    )


def _select_by_walk(values: dict[str, float]) -> Column:
    trust, distrust = (values.get(walk, 1.0) for walk in _WALK_TYPES)
    return when(col("walk") == "trust", trust).otherwise(distrust)
