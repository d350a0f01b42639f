"""Fuzzy-match names within an edit distance of two, using blocking to avoid a cross join.

Two edits leave at least one of a name's three segments intact, so matches share a blocking key of
name length, segment index and segment text. Small blocks are compared pairwise. In oversized
blocks, such as all names ending in "solar farm", names are compared only if deleting up to two
characters from each makes them equal. Both strategies find every match, and each block uses the
cheaper one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from sunsift.operators.joins import lookup

MAX_EDIT_DISTANCE = 2

_PARTS = MAX_EDIT_DISTANCE + 1
_PART_START = f"int(size * part DIV {_PARTS})"
_PART_LENGTH = f"int(size * (part + 1) DIV {_PARTS}) - {_PART_START}"
_SHIFTS = f"sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE})"


def fuzzy_match_names(names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return ``(name, known, distance)`` for all pairs within ``MAX_EDIT_DISTANCE``.

    Each input must have a single column of distinct names. The result may contain duplicates.
    """
    probes = _segment_blocking_keys(names.toDF("text"), _SHIFTS).distinct()
    index = _segment_blocking_keys(known_names.toDF("text"), "array(0)")
    # A name of length n has about n * n / 2 variants with two characters deleted.
    oversized_blocks = (
        index.groupBy("block")
        .agg(expr("count(*) > pow(max(length(text)), 2) / 2 AS crowded"))
        .filter("crowded")
    )
    small_block_index = lookup(index, oversized_blocks, ["block"], "left_anti")
    candidates = _pairs(probes, small_block_index).union(
        _pairs(
            *(
                _deletion_blocking_keys(
                    lookup(side, oversized_blocks, ["block"], "left_semi")
                )
                for side in (probes, index)
            )
        )
    )
    distance = levenshtein("name", "known", MAX_EDIT_DISTANCE)
    return candidates.withColumn("distance", distance).filter("distance >= 0")


def _segment_blocking_keys(names: DataFrame, offsets_sql: str) -> DataFrame:
    """Generate segment blocking keys, varying name length and segment start by ``offsets_sql``."""
    segment = f"substr(text, {_PART_START} + shift + 1, {_PART_LENGTH})"
    return (
        names.selectExpr("text", f"explode({offsets_sql}) AS growth")
        .selectExpr("*", f"explode({offsets_sql}) AS shift")
        .filter(
            f"abs(shift) + abs(growth - shift) <= {MAX_EDIT_DISTANCE} AND length(text) >= growth"
        )
        .selectExpr(
            "*",
            "length(text) - growth AS size",
            f"explode(sequence(0, {MAX_EDIT_DISTANCE})) AS part",
        )
        .filter(f"{_PART_START} + shift >= 0")
        .selectExpr("text", f"xxhash64(size, part, {segment}) AS block")
    )


def _deletion_blocking_keys(names: DataFrame) -> DataFrame:
    """Generate a blocking key for each variant with up to ``MAX_EDIT_DISTANCE`` deletions.

    Deleting past the end is a no-op. In a run of repeated characters, only the first is tried.
    """
    variants = (
        names.select("text").distinct().selectExpr("text", "text AS rest", "1 AS start")
    )
    for _ in range(MAX_EDIT_DISTANCE):
        variants = (
            variants.selectExpr(
                "*", "explode(sequence(start, length(rest) + 1)) AS place"
            )
            .filter(
                "place = start OR substr(rest, place, 1) != substr(rest, place - 1, 1)"
            )
            .selectExpr("text", "overlay(rest, '', place, 1) AS rest", "place AS start")
        )
    return variants.selectExpr("text", "xxhash64(rest) AS block")


def _pairs(names: DataFrame, known_names: DataFrame) -> DataFrame:
    # Force a sort-merge join: size estimates ignore explode fan-out, so broadcasting is unsafe.
    known_names = known_names.withColumnRenamed("text", "known").hint("merge")
    return lookup(names, known_names, ["block"], "inner").selectExpr(
        "text AS name", "known"
    )
