"""Create aliases from the suggestions for unknown names, and count the rows each one recovers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sunsift.audits.spellings import suggest_inverter_aliases, suggest_site_aliases
from sunsift.functions.text import name_key
from sunsift.operators.checks import (
    Check,
    with_rejection_reason,
    configure_checks,
    run_checks,
)
from sunsift.operators.merge import union_all
from sunsift.operators.names import MasterData
from sunsift.schemas import (
    FILE_ROW_KEY,
    INVERTER_ALIASES,
    READING_KEY,
    RULE_CONFIG,
    SITE_ALIASES,
    STAGING,
)
from sunsift.sources.store import Transaction, Store
from sunsift.workspace import materialize, run_concurrently

_SUGGESTION_TYPES = {
    "alias_type": "string",
    "site_id": "bigint",
    "raw_name": "string",
    "target_name": "string",
}
_ALIAS_KEY = ["alias_type", "site_id", "raw_name"]


def adopt_suggestions(store: Store, reviewed: DataFrame | None = None) -> DataFrame:
    """Add the suggested site aliases, then the inverter aliases suggested once those are applied.

    A name that already has an alias is 'skipped', so inactive aliases stay inactive and the job is
    idempotent. Returns each suggestion with its ``action``, ``staged_rows`` and ``rows_gained``,
    the number of those rows that were rejected before and pass once all aliases are added.

    If ``reviewed`` is given (``alias_type``, ``site_id``, ``raw_name``, ``target_name``, as
    reported by a dry run), it acts as an allowlist. Entries that match no suggestion are reported
    as 'not_suggested'.
    """
    if reviewed is not None:
        typed_cols = (
            col(name).try_cast(sql_type) for name, sql_type in _SUGGESTION_TYPES.items()
        )
        reviewed = materialize(
            reviewed.select(*typed_cols).toDF(*_SUGGESTION_TYPES).distinct()
        )

    with store.change() as txn:
        checks = configure_checks(txn.read(RULE_CONFIG))
        validate = partial(_validate_staged, txn.read(STAGING), checks)
        master = MasterData.of(txn)

        def adopt_and_revalidate() -> tuple[DataFrame, DataFrame]:
            alias_reports = [
                _adopt_site_aliases(txn, reviewed),
                _adopt_inverter_aliases(txn, reviewed),
            ]
            return union_all(alias_reports), validate(MasterData.of(txn))

        before, (report, after) = run_concurrently(
            store.spark, lambda: validate(master), adopt_and_revalidate
        )
        report = materialize(
            report.join(_count_recovered_rows(before, after), _ALIAS_KEY, "left")
        )

    if reviewed is not None:
        unmatched = reviewed.join(report, list(_SUGGESTION_TYPES), "left_anti")
        report = union_all(
            [report, unmatched.withColumn("action", lit("not_suggested"))]
        )
    return report.fillna(0, ["staged_rows", "rows_gained"])


def _adopt_site_aliases(txn: Transaction, reviewed: DataFrame | None) -> DataFrame:
    master = MasterData.of(txn)
    site_suggestions = suggest_site_aliases(
        txn.read(STAGING), master.sites, master.site_aliases
    )
    suggestions = site_suggestions.selectExpr(
        "'site' AS alias_type",
        "suggested_site_id AS site_id",
        "site_key AS raw_name",
        "suggested_site_name AS target_name",
        "staged_rows",
    )
    existing_keys = master.site_aliases.select(
        name_key("raw_site_name").alias("raw_name")
    )
    classified = _classify_suggestions(suggestions, existing_keys, reviewed)
    new_aliases = classified.filter("action = 'added'")
    txn.append(
        SITE_ALIASES,
        new_aliases.selectExpr(
            "raw_name AS raw_site_name", "site_id", "true AS is_active"
        ),
    )
    return classified


def _adopt_inverter_aliases(txn: Transaction, reviewed: DataFrame | None) -> DataFrame:
    master = MasterData.of(txn)
    suggestions = suggest_inverter_aliases(txn.read(STAGING), master).selectExpr(
        "'inverter' AS alias_type",
        "site_id",
        "inverter_key AS raw_name",
        "suggested_inverter_name AS target_name",
        "staged_rows",
    )
    raw_name = name_key("raw_inverter_name").alias("raw_name")
    classified = _classify_suggestions(
        suggestions, master.inverter_aliases.select("site_id", raw_name), reviewed
    )
    new_aliases = classified.filter("action = 'added'").selectExpr(
        "site_id",
        "raw_name AS raw_inverter_name",
        "target_name AS metadata_inverter_name",
        "true AS is_active",
    )
    txn.append(INVERTER_ALIASES, new_aliases)
    return classified


def _classify_suggestions(
    suggestions: DataFrame, existing_keys: DataFrame, reviewed: DataFrame | None
) -> DataFrame:
    """Label each eligible suggestion 'skipped' if it is in ``existing_keys``, otherwise 'added'."""
    eligible = suggestions.filter("target_name IS NOT NULL")
    if reviewed is not None:
        eligible = eligible.join(reviewed, list(_SUGGESTION_TYPES), "left_semi")
    flagged = eligible.join(
        existing_keys.distinct().withColumn("taken", lit(True)),
        existing_keys.columns,
        "left",
    )
    action_expr = "IF(taken, 'skipped', 'added') AS action"
    return materialize(
        flagged.selectExpr(*_SUGGESTION_TYPES, action_expr, "staged_rows")
    )


def _validate_staged(
    staged: DataFrame, checks: Sequence[Check], master: MasterData
) -> DataFrame:
    columns = ("staging_id", *FILE_ROW_KEY, "site_id", *READING_KEY, "error_count")
    return with_rejection_reason(
        materialize(run_checks(staged, checks, master).select(*columns))
    )


def _count_recovered_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows rejected ``before`` that pass ``after``, by site name and by inverter name."""
    rejected_ids = before.filter("reason IS NOT NULL").select("staging_id")
    recovered = after.filter("reason IS NULL").join(
        rejected_ids, "staging_id", "left_semi"
    )
    name_keys = (
        name_key(f"{alias_type}_name").alias(alias_type)
        for alias_type in ("site", "inverter")
    )
    return (
        recovered.select("site_id", *name_keys)
        .unpivot("site_id", None, "alias_type", "raw_name")
        .groupBy(*_ALIAS_KEY)
        .agg(expr("count(*) AS rows_gained"))
    )
