"""Tests for inferring one date format per file and flagging ambiguous formats."""

from datetime import date

import pytest

from sunsift.operators.date_layouts import COMMON_DATE_FORMATS, DateRules, parse_dates
from sunsift.sources.literals import create_literal_df
from tests.support import collect_sorted_rows

ISO, MONTH_FIRST, DAY_FIRST = COMMON_DATE_FORMATS
MARCH_4 = date(2024, 3, 4)
APRIL_3 = date(2024, 4, 3)
APRIL_13 = date(2024, 4, 13)


def read(spark, files, date_formats=COMMON_DATE_FORMATS):
    """Return the inferred format, ambiguity flag and parsed dates for each file's cells."""
    cells = [(n, *cell) for n, file in enumerate(files) for cell in enumerate(file, 2)]
    cells_df = create_literal_df(
        spark, cells[::-1], "upload_id bigint, row_no int, cell string"
    )
    dates_by_file = {}
    for upload_id, _, _, fmt, ambiguous, parsed_date in collect_sorted_rows(
        parse_dates(cells_df, "cell", date_formats)
    ):
        dates_by_file.setdefault((upload_id, fmt, ambiguous), []).append(parsed_date)
    return [
        (fmt, ambiguous, dates) for (_, fmt, ambiguous), dates in dates_by_file.items()
    ]


def test_infers_file_format_from_first_parseable_cell(spark):
    cases = {
        ("2024-03-04", "2024-04-03", "4/13/2024"): (
            ISO,
            False,
            [MARCH_4, APRIL_3, None],
        ),
        ("2024-03-04", "4/13/2024"): (ISO, True, [MARCH_4, None]),
        ("3/4/2024",): (MONTH_FIRST, True, [MARCH_4]),
        ("3/4/2024", "04/13/2024"): (MONTH_FIRST, False, [MARCH_4, APRIL_13]),
        ("3/4/2024", "13/4/2024"): (MONTH_FIRST, True, [MARCH_4, None]),
        ("nan", "\xa013/4/2024 23:59:59\t", "3/4/2024"): (
            DAY_FIRST,
            False,
            [None, APRIL_13, APRIL_3],
        ),
    }
    assert read(spark, cases) == list(cases.values())


def test_file_without_valid_dates_has_no_format(spark):
    cells = [
        None,
        "",
        "2/30/2024",
        "3/4/24",
        "2024-3-4",
        "3/4/0000",
        "٣/4/2024",
        "3/4/2024 24:00:00",
    ]
    assert read(spark, [cells]) == [(None, False, [None] * len(cells))]


def test_custom_formats_are_tried_in_order(spark):
    files = [["3/4/2024"], ["13.4.2024", "13x4x2024"], ["20240304"]]
    assert read(
        spark, files, [DAY_FIRST, MONTH_FIRST, "d.M.yyyy", "d.M.yyyy", "yyyyMMdd"]
    ) == [
        (DAY_FIRST, True, [APRIL_3]),
        ("d.M.yyyy", False, [APRIL_13, None]),
        ("yyyyMMdd", False, [MARCH_4]),
    ]


@pytest.mark.parametrize(
    "layout", ["", "M/d/yy", "d MMM yyyy", "M/M/yyyy", "yyyy-MM-dd HH"]
)
def test_format_requires_one_numeric_year_month_and_day(layout):
    with pytest.raises(ValueError, match="date layout"):
        DateRules([layout])
