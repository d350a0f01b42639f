"""Table schemas, shared column groups and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

TRACKERS = range(1, 7)
CURRENTS = tuple(f"idc_{n}" for n in TRACKERS)
VOLTAGES = tuple(f"vdc_{n}" for n in TRACKERS)
CHANNELS = (*CURRENTS, *VOLTAGES)
READINGS = ("idc_total", *CURRENTS, "vdc_avg", *VOLTAGES)
READING_TYPE = "decimal(14,4)"

INVERTER_COLUMNS = ("site_name", "hw_id", "inverter_name")
READING_KEY = (*INVERTER_COLUMNS, "reading_date")
FILE_ROW_KEY = ("upload_id", "row_no")
# Among staged rows with the same reading key, the one that sorts last is the latest.
INGESTION_ORDER = (*FILE_ROW_KEY, "staging_id")
# A file saved again under the same name is treated as a new file.
FILE_IDENTITY_TYPES = {
    "storage_path": "string",
    "file_modified_at": "timestamp",
    "file_length": "bigint",
}
# Per-file date format detection results, set when a load is given candidate formats.
DATE_DETECTION_TYPES = {"date_layout": "string", "dates_doubtful": "boolean"}

PAYLOAD_TYPES = {
    "raw_site_id": "string",
    "site_name": "string",
    "hw_id": "string",
    "inverter_name": "string",
    "reading_date": "date",
    "has_rsds": "boolean",
    **dict.fromkeys(READINGS, READING_TYPE),
}
SITE_VALUE_TYPES = {
    "site_code": "string",
    "commission_date": "date",
    "dc_kw": "decimal(12,2)",
    "ac_kw": "decimal(12,2)",
    "manufacturer": "string",
}
RULE_VALUE_TYPES = {
    "strings_per_mppt": "int",
    "modules_per_string": "int",
    "total_modules": "int",
    "module_wattage": "decimal(12,2)",
    "dc_load_kw": "decimal(12,2)",
    "tilt_degrees": "decimal(6,2)",
    "azimuth_degrees": "decimal(6,2)",
    "mppt_v_min": "decimal(10,2)",
    "mppt_v_max": "decimal(10,2)",
    "manufacturer": "string",
}

_FILE_ROW_TYPES = {"upload_id": "bigint", "row_no": "int"}
_READING_KEY_TYPES = {name: PAYLOAD_TYPES[name] for name in READING_KEY}
_SHEET_ROW_TYPES = {**_FILE_ROW_TYPES, "cells": "array<string>"}
_AUDIT_TIMESTAMP_TYPES = {"created_at": "timestamp", "updated_at": "timestamp"}


class Partitioning(NamedTuple):
    """Partition spec for ``<name>=<value>`` folders, where ``value`` is a SQL expression."""

    name: str
    value: str


BY_DAY = Partitioning("day", "reading_date")


def hash_partitioning(keys: Sequence[str], num_buckets: int = 16) -> Partitioning:
    return Partitioning("bucket", f"pmod(xxhash64({', '.join(keys)}), {num_buckets})")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and storage layout.

    The store generates ``id_column`` for new rows. Parquet enforces neither ``required`` columns
    nor ``unique`` keys, so an audit reports the rows that violate these constraints.
    """

    name: str
    types: Mapping[str, str]
    id_column: str | None = None
    partitioning: Partitioning | None = None
    required: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {sql_type}" for name, sql_type in self.types.items())


SITES = Table(
    "sites",
    {
        "site_id": "bigint",
        "site_name": "string",
        **SITE_VALUE_TYPES,
        **_AUDIT_TIMESTAMP_TYPES,
    },
    id_column="site_id",
    required=["site_name"],
    unique=[["site_name"], ["site_code"]],
)
RULEBOOK = Table(
    "metadata_rulebook",
    {
        "metadata_id": "bigint",
        "site_id": "bigint",
        "inverter_name": "string",
        "mppt_no": "int",
        **RULE_VALUE_TYPES,
        **_AUDIT_TIMESTAMP_TYPES,
    },
    id_column="metadata_id",
    required=["site_id", "inverter_name", "mppt_no"],
    unique=[["site_id", "inverter_name", "mppt_no"]],
)
SITE_ALIASES = Table(
    "site_alias",
    {
        "alias_id": "bigint",
        "raw_site_name": "string",
        "site_id": "bigint",
        "is_active": "boolean",
        **_AUDIT_TIMESTAMP_TYPES,
    },
    id_column="alias_id",
    required=["raw_site_name", "site_id"],
    unique=[["raw_site_name"]],
)
INVERTER_ALIASES = Table(
    "inverter_alias",
    {
        "alias_id": "bigint",
        "site_id": "bigint",
        "raw_inverter_name": "string",
        "metadata_inverter_name": "string",
        "is_active": "boolean",
        **_AUDIT_TIMESTAMP_TYPES,
    },
    id_column="alias_id",
    required=["site_id", "raw_inverter_name", "metadata_inverter_name"],
    unique=[["site_id", "raw_inverter_name"]],
)
RULE_CONFIG = Table(
    "validation_rule_config",
    {
        "rule_name": "string",
        "severity": "string",
        "is_active": "boolean",
        "description": "string",
        "updated_at": "timestamp",
    },
    required=["rule_name", "severity"],
    unique=[["rule_name"]],
)
UPLOADS = Table(
    "upload_batch",
    {
        "upload_id": "bigint",
        "file_name": "string",
        "file_type": "string",
        "uploaded_by": "string",
        "storage_path": "string",
        "loaded_at": "timestamp",
        "status": "string",
        "remarks": "string",
        **FILE_IDENTITY_TYPES,
        # Date partitions that may contain the upload's rows; null means any partition.
        "reading_dates": "array<date>",
        "processed_at": "timestamp",
        **DATE_DETECTION_TYPES,
    },
    id_column="upload_id",
    required=["file_name", "file_type"],
)
STAGING = Table(
    "raw_daily_staging",
    {
        "staging_id": "bigint",
        **_FILE_ROW_TYPES,
        **PAYLOAD_TYPES,
        "loaded_at": "timestamp",
    },
    id_column="staging_id",
    partitioning=BY_DAY,
)
HISTORY = Table(
    "raw_daily_history",
    {
        "raw_history_id": "bigint",
        **_FILE_ROW_TYPES,
        **PAYLOAD_TYPES,
        "loaded_at": "timestamp",
        "staging_id": "bigint",
    },
    id_column="raw_history_id",
    partitioning=BY_DAY,
    unique=[FILE_ROW_KEY],
)
VALIDATED = Table(
    "daily_validated_data",
    {
        "validated_id": "bigint",
        "site_id": "bigint",
        **PAYLOAD_TYPES,
        "source_upload_id": "bigint",
        **_AUDIT_TIMESTAMP_TYPES,
        "source_row_no": "int",
        "source_staging_id": "bigint",
        "warning_count": "bigint",
    },
    id_column="validated_id",
    partitioning=BY_DAY,
    required=READING_KEY,
    unique=[READING_KEY],
)
ISSUES = Table(
    "validation_issues",
    {
        "issue_id": "bigint",
        **_FILE_ROW_TYPES,
        "site_id": "bigint",
        **_READING_KEY_TYPES,
        "mppt_no": "int",
        "issue_type": "string",
        "severity": "string",
        "issue_message": "string",
        "created_at": "timestamp",
        "staging_id": "bigint",
    },
    id_column="issue_id",
    partitioning=BY_DAY,
)
MONITORING = Table(
    "daily_string_monitoring",
    {
        "monitoring_id": "bigint",
        "upload_id": "bigint",
        "raw_site_id": "string",
        **_READING_KEY_TYPES,
        "string_number": "int",
        "measurement_type": "string",
        "avg_value": "double",
        "max_current": "double",
        "max_voltage": "double",
        "deviation_percent": "double",
        "is_anomaly": "boolean",
        "current_category": "string",
        "created_at": "timestamp",
    },
    id_column="monitoring_id",
    partitioning=BY_DAY,
)
# Field inspection reports, maintained externally and read-only here.
INSPECTIONS = Table(
    "string_inspections",
    {
        "inspection_id": "bigint",
        "hw_id": "string",
        "string_number": "int",
        "inspected_on": "date",
        "finding": "string",
    },
    id_column="inspection_id",
)

# Raw file contents as rows of text cells, for both pending and processed files.
DAILY_SHEETS = Table("daily_sheet_rows", _SHEET_ROW_TYPES)
DESIGN_SHEETS = Table("metadata_sheet_rows", _SHEET_ROW_TYPES)
ARCHIVED_SHEETS = Table("archived_sheet_rows", _SHEET_ROW_TYPES)
FAILED_SHEETS = Table("failed_sheet_rows", _SHEET_ROW_TYPES)

MASTER_TABLES = (SITES, RULEBOOK, SITE_ALIASES, INVERTER_ALIASES, RULE_CONFIG)
CORE_TABLES = (*MASTER_TABLES, UPLOADS, STAGING, HISTORY, VALIDATED, ISSUES, MONITORING)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: ON DELETE CASCADE if ``cascades``, otherwise ON DELETE SET NULL."""

    child: Table
    column: str
    parent: Table
    cascades: bool


FOREIGN_KEYS = (
    ForeignKey(RULEBOOK, "site_id", SITES, cascades=True),
    ForeignKey(SITE_ALIASES, "site_id", SITES, cascades=True),
    ForeignKey(INVERTER_ALIASES, "site_id", SITES, cascades=True),
    ForeignKey(VALIDATED, "site_id", SITES, cascades=False),
    ForeignKey(ISSUES, "site_id", SITES, cascades=False),
    ForeignKey(STAGING, "upload_id", UPLOADS, cascades=True),
    ForeignKey(ISSUES, "upload_id", UPLOADS, cascades=True),
    ForeignKey(HISTORY, "upload_id", UPLOADS, cascades=False),
    ForeignKey(VALIDATED, "source_upload_id", UPLOADS, cascades=False),
)
