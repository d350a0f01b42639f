"""Run the six data quality checks on staged readings and filter rows for the validated table.

All checks are predicates on one wide row, so they share a single pass over the readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from sunsift.functions.sql_text import any_null, sql_call
from sunsift.operators.joins import lookup
from sunsift.operators.names import MasterData, with_master_data
from sunsift.operators.partitioning import stage_break
from sunsift.schemas import (
    FILE_ROW_KEY,
    INVERTER_COLUMNS,
    READING_KEY,
    READINGS,
    TRACKERS,
)
from sunsift.workspace import materialize

ERROR = "error"
WARNING = "warning"

ISSUE_COLUMNS = (
    "staging_id",
    *FILE_ROW_KEY,
    "site_id",
    *READING_KEY,
    "mppt_no",
    "issue_type",
    "severity",
    "issue_message",
)


@dataclass(frozen=True)
class Check:
    """A data quality rule for readings.

    ``fails`` and ``message`` are SQL expressions over a reading joined to its master data. A
    ``per_tracker`` check runs for each tracker ``{n}``, and its issues use the rulebook's inverter
    name. Issues include the site ID only if ``needs_site`` is set.
    """

    issue_type: str
    severity: str
    description: str
    fails: str
    message: str
    needs_site: bool = False
    per_tracker: bool = False


SITE_NOT_FOUND = Check(
    "SITE_NOT_FOUND",
    ERROR,
    "Site from raw daily file is not found in sites or site_alias.",
    fails="site_id IS NULL",
    message="'Site not found in sites or site_alias: ' || coalesce(site_name, '[blank]')",
)
INVERTER_NOT_FOUND = Check(
    "INVERTER_NOT_FOUND",
    ERROR,
    "Inverter from raw daily file is not found in metadata or inverter_alias.",
    fails="site_id IS NOT NULL AND alias_target IS NULL AND in_rulebook IS NULL",
    message="'Inverter not found in metadata_rulebook or inverter_alias: '"
    " || coalesce(inverter_name, '[blank]')",
    needs_site=True,
)
MISSING_DATE = Check(
    "MISSING_DATE",
    ERROR,
    "Reading date is missing or invalid.",
    fails="reading_date IS NULL",
    message="'Reading date is missing or invalid.'",
)
MISSING_REQUIRED_VALUE = Check(
    "MISSING_REQUIRED_VALUE",
    ERROR,
    "Important required raw value is missing.",
    fails=" OR ".join(
        [
            "reading_date IS NULL",
            *(f"coalesce(trim({name}), '') = ''" for name in INVERTER_COLUMNS),
        ]
    ),
    message="'Required field missing: site_name, hw_id, inverter_name, or date.'",
)
NEGATIVE_VALUE = Check(
    "NEGATIVE_VALUE",
    ERROR,
    "IDC or VDC value is negative.",
    fails=f"{sql_call('least', READINGS)} < 0",
    message="'Negative IDC or VDC value found.'",
)
VDC_OUT_OF_RANGE = Check(
    "VDC_OUT_OF_RANGE",
    WARNING,
    "VDC value is outside MPPT voltage range.",
    fails="(vdc_{n} < mppt_v_min_{n} OR vdc_{n} > mppt_v_max_{n}) AND vdc_{n} != 0"
    " AND mppt_v_min_{n} IS NOT NULL AND mppt_v_max_{n} IS NOT NULL",
    message="concat('VDC ', string(vdc_{n}), ' outside expected range ',"
    " string(mppt_v_min_{n}), '-', string(mppt_v_max_{n}), ' for MPPT {n}')",
    needs_site=True,
    per_tracker=True,
)

ROW_VALUE_CHECKS = (MISSING_DATE, MISSING_REQUIRED_VALUE, NEGATIVE_VALUE)
CHECKS = (SITE_NOT_FOUND, INVERTER_NOT_FOUND, *ROW_VALUE_CHECKS, VDC_OUT_OF_RANGE)


def configure_checks(
    rule_config: DataFrame,
    checks: Sequence[Check] = CHECKS,
    skip_inactive: bool = False,
) -> list[Check]:
    """Apply administrator overrides from ``rule_config``, which has at most one row per check.

    An active setting overrides the severity. Checks with an inactive or missing setting still run
    at their default severity. With ``skip_inactive``, ``is_active = false`` disables the check.
    """
    configured = {check.issue_type: check for check in checks}
    settings = rule_config.filter(col("rule_name").isin(*configured))
    for name, severity, is_active in settings.select(
        "rule_name", "severity", "is_active"
    ).collect():
        if is_active:
            configured[name] = replace(configured[name], severity=severity)
        elif skip_inactive and is_active is not None:
            configured[name] = replace(configured[name], fails="false")
    return list(configured.values())


def expand_checks(checks: Sequence[Check]) -> list[tuple[Check, int | None]]:
    """Return ``(check, tracker or None)`` pairs, each producing at most one issue per row."""
    return [
        (check, n)
        for check in checks
        for n in (TRACKERS if check.per_tracker else [None])
    ]


def run_checks(
    staged: DataFrame, checks: Sequence[Check], master: MasterData | None = None
) -> DataFrame:
    """Run checks on staged rows that belong to an upload.

    Adds ``site_id``, ``error_count``, ``warning_count``, ``failed_tests`` (a bitmask with bit i set
    if entry i of :func:`expand_checks` fails) and ``issues`` (exploded by :func:`list_issues`).
    ``master`` is not required for ``ROW_VALUE_CHECKS``.
    """
    df = staged.filter("upload_id IS NOT NULL")
    if master is None:
        df = df.selectExpr("*", "bigint(NULL) AS site_id")
    else:
        df = with_master_data(df, master, ["mppt_v_min", "mppt_v_max"])

    indexed_checks = list(enumerate(expand_checks(checks)))
    failure_bits = (
        f"IF({check.fails.format(n=n)}, {1 << i}L, 0L)"
        for i, (check, n) in indexed_checks
    )
    issue_exprs = (
        f"IF(getbit(failed_tests, {i}) = 1, {_build_issue_sql(*entry)}, NULL)"
        for i, entry in indexed_checks
    )

    def build_count_sql(severity: str) -> str:
        mask = sum(
            1 << i for i, (check, _) in indexed_checks if check.severity == severity
        )
        return f"bit_count(failed_tests & {mask}L)"

    # Split codegen: fusing the messages with the lookups would exceed the JIT method size limit.
    return stage_break(
        df.selectExpr("*", f"{' | '.join(failure_bits)} AS failed_tests")
    ).selectExpr(
        *staged.columns,
        "site_id",
        "failed_tests",
        f"{build_count_sql(ERROR)} AS error_count",
        f"{build_count_sql(WARNING)} AS warning_count",
        f"IF(failed_tests = 0, NULL, {sql_call('array', issue_exprs)}) AS issues",
    )


def list_issues(checked: DataFrame) -> DataFrame:
    """Return one row per issue found by :func:`run_checks`."""
    return (
        checked.selectExpr(
            "staging_id", *FILE_ROW_KEY, *READING_KEY, "inline_outer(issues)"
        )
        .filter("issue_type IS NOT NULL")
        .withColumn("inverter_name", coalesce("listed_name", "inverter_name"))
        .selectExpr(*ISSUE_COLUMNS)
    )


def with_rejection_reason(checked: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for accepted rows.

    An error rejects every staged copy of the same source line. Copies rarely have conflicting
    results, so conflicts are detected from just three columns to avoid shuffling the wide rows.
    """
    conflicts = materialize(
        checked.filter("row_no IS NOT NULL")
        .groupBy(*FILE_ROW_KEY)
        .agg(expr("min(error_count) = 0 AND max(error_count) > 0 AS copy_has_error"))
        .filter("copy_has_error")
    )
    reason = f"""CASE
        WHEN row_no IS NOT NULL AND (error_count > 0 OR copy_has_error) THEN 'error_issue'
        WHEN site_id IS NULL THEN 'no_site'
        WHEN {any_null(READING_KEY)} THEN 'null_key'
    END"""
    with_reason = lookup(checked, conflicts, FILE_ROW_KEY).withColumn(
        "reason", expr(reason)
    )
    return with_reason.drop("copy_has_error")


def filter_accepted_rows(checked: DataFrame) -> DataFrame:
    return (
        with_rejection_reason(checked).filter("reason IS NULL").drop("reason", "issues")
    )


def _build_issue_sql(check: Check, tracker: int | None) -> str:
    """Build the SQL for an issue struct. Severity is admin-supplied text, so it is hex-encoded."""
    return f"""struct(
        bigint({"site_id" if check.needs_site else "NULL"}) AS site_id,
        string({"alias_target" if check.per_tracker else "NULL"}) AS listed_name,
        int({tracker or "NULL"}) AS mppt_no,
        '{check.issue_type}' AS issue_type,
        string(X'{check.severity.encode().hex()}') AS severity,
        {check.message.format(n=tracker)} AS issue_message
    )"""
