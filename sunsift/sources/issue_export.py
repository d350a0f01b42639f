"""CSV export of validation issues, used to correct the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunsift.schemas import FILE_ROW_KEY, ISSUES, READING_KEY

EXPORT_COLUMNS = (
    "issue_id",
    *FILE_ROW_KEY,
    *READING_KEY,
    "mppt_no",
    "issue_type",
    "severity",
    "issue_message",
    "created_at",
)

# Use RFC 4180 quoting for spreadsheet compatibility; preserve whitespace and timestamp precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_issues(issues_df: DataFrame, path: str) -> None:
    """Write issues as CSV files with headers to ``path``, which must not already exist."""
    issues_df.selectExpr(*EXPORT_COLUMNS).write.options(
        **_CSV_OPTIONS, emptyValue=""
    ).csv(path)


def read_issue_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an issue export. Empty strings become null; all other values round-trip unchanged."""
    schema = ", ".join(f"{name} {ISSUES.types[name]}" for name in EXPORT_COLUMNS)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(path)
