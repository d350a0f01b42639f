"""Helpers that build SQL expression strings for ``selectExpr`` and ``expr``.

Most formulas are applied to six or twelve channels at once. Parsing such an expression from SQL is
much faster than building it from Python one ``Column`` object at a time.
"""

from __future__ import annotations

from collections.abc import Iterable


def sql_call(function: str, arguments: Iterable[str]) -> str:
    return f"{function}({', '.join(arguments)})"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals.

    Values are not escaped, so they must be code constants without quotes or backslashes.
    """
    return sql_call("array", (f"'{value}'" for value in values))


def total(values: Iterable[str]) -> str:
    """Sum the non-null values, returning 0 if all are null."""
    return "(" + " + ".join(f"coalesce({value}, 0)" for value in values) + ")"


def count_true(conditions: Iterable[str]) -> str:
    return (
        "("
        + " + ".join(["0", *(f"IF({condition}, 1, 0)" for condition in conditions)])
        + ")"
    )


def any_null(values: Iterable[str]) -> str:
    return "(" + " OR ".join(f"{value} IS NULL" for value in values) + ")"


def sorted_array_median(sorted_array: str) -> str:
    """Compute the median of a sorted array, or null if it is empty."""
    lower, upper = (
        f"get({sorted_array}, int((size({sorted_array}) - {n}) DIV 2))" for n in (1, 0)
    )
    return f"(({lower} + {upper}) / 2)"


def round4(value: str) -> str:
    """Round to four decimal places, avoiding the string conversion in Spark's ``round``.

    Adding zero normalizes negative zero to positive zero.
    """
    return f"(rint(({value}) * 10000) / 10000 + 0)"
