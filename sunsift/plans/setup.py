"""Initialize a store, or add missing tables and default rules to an existing one."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import col

from sunsift.operators.checks import CHECKS
from sunsift.schemas import CORE_TABLES, RULE_CONFIG, Table
from sunsift.sources.literals import create_literal_df
from sunsift.sources.store import Transaction, Store
from sunsift.workspace import run_concurrently


def initialize_store(store: Store) -> list[str]:
    """Create missing tables, seed missing default rules and return the seeded rule names.

    Existing tables and customized rules are preserved.
    """
    with store.change() as change:
        missing = [table for table in CORE_TABLES if not change.has(table)]
        run_concurrently(
            store.spark, *(partial(_create_table, change, table) for table in missing)
        )
        return _seed_rules(change)


def _create_table(change: Transaction, table: Table) -> None:
    change.append(table, change.read(table, missing_ok=True))


def _seed_rules(change: Transaction) -> list[str]:
    defaults = {check.issue_type: check for check in CHECKS}
    existing = change.read(RULE_CONFIG).filter(col("rule_name").isin(*defaults))
    for (name,) in existing.select("rule_name").collect():
        defaults.pop(name, None)
    if defaults:
        rules = create_literal_df(
            change.spark,
            [
                (name, check.severity, True, check.description)
                for name, check in defaults.items()
            ],
            "rule_name string, severity string, is_active boolean, description string",
        )
        change.append(
            RULE_CONFIG, rules.coalesce(1).withColumn("updated_at", change.changed_at)
        )
    return list(defaults)
