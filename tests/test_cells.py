"""Tests for parsing cell text into typed values. Malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from sunsift.functions.cells import parse_cell, range_bounds
from sunsift.functions.text import loose_name_key, name_key, name_number
from sunsift.sources.literals import create_literal_df


@pytest.fixture
def check(spark):
    def assert_cases(transform, cases):
        cells_df = create_literal_df(
            spark, [(text,) for text in [*cases, None]], "cell string"
        )
        assert dict(cells_df.select("cell", transform(col("cell"))).collect()) == {
            **cases,
            None: None,
        }

    return assert_cases


def test_trims_whitespace_and_converts_blanks_to_null(check):
    cases = {
        "\t\xa0a  b\n ": "a  b",
        " NaN ": None,
        "": None,
        "\N{EM SPACE}": None,
        "nano": "nano",
        "N/A": "N/A",
    }
    check(lambda cell: parse_cell(cell, "string"), cases)


def test_parses_booleans(check):
    cases = {
        " YES": True,
        "y": True,
        "1": True,
        "False": False,
        "0": False,
        "1.0": None,
        "t": None,
    }
    check(lambda cell: parse_cell(cell, "boolean"), cases)


def test_parses_only_valid_iso_dates(check):
    leap_day = date(2024, 2, 29)
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "29.02.2024",
        "2024-02-29 24:00:00",
        "2024-02-29 1:00",
        "0000-01-01",
    ]
    cases = {
        "2024-02-29": leap_day,
        " 2024-02-29 23:59:59\n": leap_day,
        **dict.fromkeys(invalid_dates),
    }
    check(lambda cell: parse_cell(cell, "date"), cases)


def test_decimals_round_half_away_from_zero(check):
    cases = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "1.000049999": "1",
        "+.5": "0.5",
        "12.": "12",
        " 6.1E2\t": "610",
    }
    check(
        lambda cell: parse_cell(cell, "decimal(14,4)"),
        {text: Decimal(value) for text, value in cases.items()},
    )


def test_malformed_or_overflowing_decimals_are_null(check):
    cases = [
        "1,204",
        "8f",
        "1d",
        "inf",
        "NaN",
        "0x1F",
        "612 V",
        ".",
        "1e",
        "١٢",
        "9999999999.99995",
        "3.4e38",
    ]
    check(lambda cell: parse_cell(cell, "decimal(14,4)"), dict.fromkeys(cases))


def test_extreme_exponents_do_not_hang_or_raise(check):
    cases = {"1e-999999999": 0, "0e50": 0, "1e2147483647": None, "1e99999999999": None}
    check(lambda cell: parse_cell(cell, "decimal(14,4)"), cases)


def test_design_integers_drop_commas_and_truncate_toward_zero(check):
    cases = {
        "3.0": 3,
        "1,080": 1080,
        "-7.9": -7,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        ", 5": None,
    }
    check(lambda cell: parse_cell(cell, "int", thousands_commas=True), cases)


def test_range_bounds_extracts_first_two_numbers_verbatim(check):
    cases = {
        "850 to 480.5 V (max 1100)": ["850", "480.5"],
        "1,000-1,500": ["1", "000"],
        "600": None,
    }
    check(range_bounds, cases)


def test_only_loose_name_key_ignores_tabs(check):
    check(name_key, {" Älder ": "älder", "\tAlder": "\talder"})
    check(loose_name_key, {" Älder ": "älder", "\tAlder": "alder"})


def test_name_number_extracts_last_digit_sequence(check):
    check(
        name_number,
        {"B2-010 (east)": "10", "INV-000": "0", "Roof": None, "9" * 30: "9" * 30},
    )
