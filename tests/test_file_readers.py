"""Round-trip tests for workbook and CSV cell values. Corrupt files are synthetic."""

import csv
import random

import pytest

from sunsift.schemas import ISSUES
from sunsift.sources.issue_export import export_issues
from tests.support import make_dataframe

EDGE_CASE_STRINGS = [
    '"',
    '""',
    "a,b",
    "two\nlines",
    "\n",
    "cr\r\nlf",
    "end\r",
    " pad ",
    "\\",
    "é❄😀",
    "#",
    "<&>",
    None,
]


def test_exports_issues_as_standard_csv(spark, tmp_path):
    issues_df = make_dataframe(
        spark, ISSUES, [{"issue_message": text} for text in EDGE_CASE_STRINGS]
    )
    export_issues(issues_df, str(tmp_path / "export"))
    messages = {}
    for path in (tmp_path / "export").glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            messages |= {
                int(row["issue_id"]): row["issue_message"]
                for row in csv.DictReader(file)
            }
    assert messages == {n: text or "" for n, text in enumerate(EDGE_CASE_STRINGS, 1)}
