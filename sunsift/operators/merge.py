"""Upsert and replace operations that take a table's existing rows and return its updated rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from sunsift.operators.joins import fits_broadcast, lookup
from sunsift.workspace import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], only_if: str = "true"
) -> DataFrame:
    """Update or insert a row for each key in ``incoming``, which must have unique keys.

    Incoming columns overwrite stored values, even with nulls. Other columns, such as the ID, keep
    their stored values and are null in inserted rows. ``only_if`` is a SQL condition over the
    ``old`` and ``new`` aliases that must hold for a matched row to be updated.

    When only ``incoming`` is small enough to broadcast, stored rows without a matching key are not
    shuffled.
    """
    if fits_broadcast(stored) or not fits_broadcast(incoming):
        return _merge_all(stored, incoming, keys, only_if)
    matched, unmatched = (
        lookup(stored, incoming.select(*keys), keys, how).select(*stored.columns)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.union(_merge_all(matched, incoming, keys, only_if))


def _merge_all(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], only_if: str
) -> DataFrame:
    old = stored.selectExpr("*", "true AS present").alias("old")
    new = incoming.selectExpr("*", "true AS present").alias("new")
    upsert_condition = f"new.present AND (old.present IS NULL OR ({only_if}))"
    update_cols = set(incoming.columns) - set(keys)
    return old.join(new, list(keys), "full").selectExpr(
        *(
            (
                f"IF({upsert_condition}, new.{name}, old.{name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in stored.columns
        )
    )


def replace_groups(stored: DataFrame, groups: DataFrame, fresh: DataFrame) -> DataFrame:
    """Delete stored rows matching the distinct keys in ``groups`` and append the ``fresh`` rows.

    Most groups are usually new. If ``groups`` is too large to broadcast, it is first filtered to
    existing keys with a key-only semi join, which usually avoids shuffling the wide rows.
    """
    keys = groups.columns
    if not (fits_broadcast(groups) or fits_broadcast(stored)):
        groups = materialize(
            groups.join(stored.select(*keys).distinct(), keys, "left_semi")
        )
    return union_all([lookup(stored, groups, keys, "left_anti"), fresh])
