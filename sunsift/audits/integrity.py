"""Audit the foreign key, unique and not-null constraints declared in ``schemas``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sunsift.functions.sql_text import any_null
from sunsift.operators.merge import union_all
from sunsift.schemas import CORE_TABLES, FOREIGN_KEYS, ForeignKey, Table
from sunsift.sources.store import Snapshot


def count_foreign_key_violations(snapshot: Snapshot) -> DataFrame:
    """Count the null references and orphan rows for each foreign key."""

    def audit_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        parent_ids = snapshot.read(foreign_key.parent).selectExpr(
            f"{foreign_key.parent.id_column} AS id", "true AS found"
        )
        return (
            snapshot.read(foreign_key.child)
            .groupBy(col(foreign_key.column).alias("id"))
            .count()
            .join(parent_ids, "id", "left")
            .selectExpr(
                f"'{foreign_key.child.name}' AS table_name",
                f"'{foreign_key.column}' AS column_name",
                "coalesce(sum(count), 0) AS row_count",
                "coalesce(sum(IF(id IS NULL, count, 0)), 0) AS null_rows",
                "coalesce(sum(IF(id IS NULL OR found, 0, count)), 0) AS orphan_rows",
                "count_if(id IS NOT NULL AND found IS NULL) AS missing_ids",
            )
        )

    return union_all(map(audit_foreign_key, FOREIGN_KEYS))


def count_constraint_violations(snapshot: Snapshot) -> DataFrame:
    """Count each table's rows with a null required column and its duplicates per unique key.

    As in SQL, a key that contains a null never violates a unique constraint.
    """

    def build_report(
        df: DataFrame,
        count_sql: str,
        table: Table,
        constraint_type: str,
        columns: Sequence[str],
    ) -> DataFrame:
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{constraint_type}' AS kind",
            f"'{', '.join(columns)}' AS column_names",
            f"{count_sql} AS violating_rows",
        )

    reports = []
    for table in CORE_TABLES:
        if table.required:
            null_rows = snapshot.read(table).filter(any_null(table.required))
            reports.append(
                build_report(null_rows, "count(*)", table, "required", table.required)
            )
        for key in table.unique:
            key_counts = snapshot.read(table).dropna(subset=key).groupBy(*key).count()
            reports.append(
                build_report(
                    key_counts, "coalesce(sum(count - 1), 0)", table, "unique", key
                )
            )
    return union_all(reports)
