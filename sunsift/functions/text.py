"""Name normalization for matching and join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    reverse,
    trim,
)

# Every code point with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def name_key(name: Column | str) -> Column:
    """Build the master data join key by trimming spaces and lowercasing the name."""
    return lower(trim(name))


def loose_name_key(name: Column | str) -> Column:
    """Build the lowercase join key for the quick site check, trimming any Unicode whitespace."""
    return lower(strip(name))


def name_number(name: Column | str) -> Column:
    """Extract a name's last digit sequence as a string without leading zeros, or null if none."""
    last_digits = reverse(regexp_substr(reverse(name), lit("[0-9]+")))
    return regexp_replace(last_digits, "^0+(?=.)", "")
