"""Parse spreadsheet cell text into typed values. Unparseable values become null."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    try_to_date,
    when,
)

from sunsift.functions.text import strip

# Lowercase cell values that are parsed as null, true and false.
NULL_VALUES = ("", "nan")
TRUE_VALUES = ("true", "yes", "y", "1")
FALSE_VALUES = ("false", "no", "n", "0")

_TIME_SUFFIX_PATTERN = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_DATE_PATTERN = r"\A(?!0000)(\d{4}-\d\d-\d\d)" + _TIME_SUFFIX_PATTERN
# Regex for each supported date format field.
_DATE_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_PLAIN_NUMBER_PATTERN = r"\A-?\d++\.?\d*+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_text(cell: Column) -> Column:
    text = strip(cell)
    return when(~lower(text).isin(*NULL_VALUES), text)


def parse_boolean(cell: Column) -> Column:
    text = lower(strip(cell))
    return when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def parse_date(cell: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. A valid time suffix is accepted and dropped."""
    return regexp_extract(strip(cell), _DATE_PATTERN, 1).try_cast("date")


def parse_date_with_format(cell: Column, date_format: str) -> Column:
    """Parse a date like :func:`parse_date`, using a numeric format such as ``d.M.yyyy``."""
    text, (pattern, iso_replacement) = strip(cell), date_format_to_regex(date_format)
    iso_text = regexp_replace(text, pattern, iso_replacement)
    return when(text.rlike(pattern), iso_text).try_cast("date")


def parse_any_date(cell: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first matching Spark datetime pattern, such as ``d MMM yyyy``."""
    return coalesce(*(try_to_date(strip(cell), pattern) for pattern in formats))


def date_format_to_regex(date_format: str) -> tuple[str, str]:
    """Return a regex for a date format and a replacement that puts its fields in ISO order."""
    tokens = re.findall(r"y+|M+|d+|[^yMd]", date_format)
    fields = [token[0] for token in tokens if token in _DATE_FIELD_PATTERNS]
    if sorted(fields) != sorted("yMd") or sum(map(str.isalpha, tokens)) != len(fields):
        raise ValueError(
            f"A date layout is made of yyyy, M or MM, and d or dd, unlike {date_format!r}."
        )
    regex_parts = (
        (
            f"({_DATE_FIELD_PATTERNS[token]})"
            if token in _DATE_FIELD_PATTERNS
            else re.escape(token)
        )
        for token in tokens
    )
    iso_replacement = "-".join(f"${fields.index(field) + 1}" for field in "yMd")
    return r"\A" + "".join(regex_parts) + _TIME_SUFFIX_PATTERN, iso_replacement


def parse_number(cell: Column, sql_type: str, thousands_commas: bool = False) -> Column:
    """Parse a number with an optional sign and exponent. Commas require ``thousands_commas``.

    Decimal types round half away from zero. ``int`` truncates toward zero, since spreadsheets write
    3 as '3.0'. Spark's built-in cast is too lenient (it accepts non-ASCII digits) and stalls on huge
    exponents, so anything but a plain number is first validated by regex and by magnitude.
    """
    text = replace(strip(cell), lit(",")) if thousands_commas else strip(cell)
    magnitude = F.abs(text.try_cast("double"))
    range_checked = when(magnitude < 1e-38, "0").when(magnitude < 1e38, text)
    number = when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell).when(
        text.rlike(_NUMBER_PATTERN), range_checked
    )
    return (
        number.try_cast("decimal(38,28)") if sql_type == "int" else number
    ).try_cast(sql_type)


def parse_cell(cell: Column, sql_type: str, thousands_commas: bool = False) -> Column:
    """Parse a cell as ``sql_type``."""
    parser = {"string": parse_text, "boolean": parse_boolean, "date": parse_date}.get(
        sql_type
    )
    return parser(cell) if parser else parse_number(cell, sql_type, thousands_commas)


def range_bounds(cell: Column) -> Column:
    """Extract the first two numeric tokens (digits and dots) from text such as '480 V - 850 V'.

    Return them as a string array in their original order, or null if there are fewer than two.
    """
    matches = regexp_extract_all(cell, lit("[0-9.]+"), 0)
    return when(size(matches) >= 2, F.slice(matches, 1, 2))
