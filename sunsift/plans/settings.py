"""Admin operations for configuring site aliases, inverter aliases and check severities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sunsift.functions.sql_text import any_null
from sunsift.operators.checks import CHECKS
from sunsift.operators.joins import lookup
from sunsift.operators.merge import upsert
from sunsift.schemas import INVERTER_ALIASES, RULE_CONFIG, SITE_ALIASES, SITES, Table
from sunsift.sources.literals import create_literal_df
from sunsift.sources.store import Transaction, Store


def set_site_aliases(store: Store, aliases: DataFrame) -> None:
    """Upsert site aliases from ``raw_site_name``, ``site_id`` and optionally ``is_active``."""
    _set_aliases(store, SITE_ALIASES, aliases, ["raw_site_name"], "site_id")


def set_inverter_aliases(store: Store, aliases: DataFrame) -> None:
    """Upsert inverter aliases. The ``is_active`` column is optional.

    Each row maps a ``site_id`` and ``raw_inverter_name`` to a ``metadata_inverter_name``.
    """
    _set_aliases(
        store,
        INVERTER_ALIASES,
        aliases,
        ["site_id", "raw_inverter_name"],
        "metadata_inverter_name",
    )


def set_rule(
    store: Store, issue_type: str, severity: str, is_active: bool = True
) -> None:
    """Set the severity of a check. Only 'error' excludes a row from the validated table."""
    if issue_type not in {check.issue_type for check in CHECKS}:
        raise ValueError(f"There is no check {issue_type}.")
    rule_config = create_literal_df(
        store.spark,
        [(issue_type, severity, is_active)],
        "rule_name string, severity string, is_active boolean",
    )
    with store.change() as txn:
        _upsert(txn, RULE_CONFIG, rule_config, ["rule_name"])


def _set_aliases(
    store: Store, table: Table, aliases: DataFrame, keys: Sequence[str], target_col: str
) -> None:
    if "is_active" not in aliases.columns:
        aliases = aliases.withColumn("is_active", lit(True))
    aliases = aliases.select(
        [col(name).cast(table.types[name]) for name in (*keys, target_col, "is_active")]
    )
    with store.change() as txn:
        violations = {
            "are incomplete": aliases.filter(any_null([*keys, target_col])),
            "are given twice": aliases.groupBy(*keys).count().filter("count > 1"),
            "point to no site": lookup(
                aliases, txn.read(SITES).select("site_id"), ["site_id"], "left_anti"
            ),
        }
        for violation, invalid_rows in violations.items():
            if example := invalid_rows.first():
                raise ValueError(
                    f"Some aliases {violation}, such as {example.asDict()}."
                )
        _upsert(txn, table, aliases, keys)


def _upsert(txn: Transaction, table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    incoming = df.withColumn("updated_at", txn.changed_at)
    txn.overwrite(table, upsert(txn.read(table), incoming, keys))
