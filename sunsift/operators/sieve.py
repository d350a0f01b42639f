"""Bloom filters that split off rows unaffected by a join or aggregation without shuffling them.

Most readings have a unique key, so shuffling them is wasted work. The filter is a bitmap over the
hashes of the relevant keys. Its size is bounded, so it can always be broadcast. It matches every
row with such a key, plus a few false positives; the exact operation then runs on those rows only.
A more saturated filter saves less work, but never changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import IntegralType

from sunsift.functions.sql_text import sql_call

# Maximum number of bitmap rows. At two longs per row, this is 16 MB.
_WORDS = 1 << 20


def build_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over all keys in ``df``."""
    return _build_bitmap(_hashes(df, keys))


def build_duplicate_bloom_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the duplicate keys in ``df``."""
    return _build_bitmap(
        _hashes(df, keys).groupBy("key_hash").count().filter("count > 1")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``bloom_filter`` and possible matches.

    Rows with equal keys end up in the same output.
    """
    word_index, bit_mask = _place(_key_hash_sql(df, keys))
    might_contain = expr(
        f"sieve_word = {word_index} AND (sieve_bits & {bit_mask}) != 0"
    )
    bloom_filter = broadcast(bloom_filter)
    return df.join(bloom_filter, might_contain, "left_anti"), df.join(
        bloom_filter, might_contain, "left_semi"
    )


def _key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes ``keys``, widening integers so that equal values hash equally."""
    integral_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return sql_call(
        "xxhash64", (f"bigint({key})" if key in integral_cols else key for key in keys)
    )


def _hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr(f"{_key_hash_sql(df, keys)} AS key_hash")


def _build_bitmap(hashes: DataFrame) -> DataFrame:
    word_index, bit_mask = _place("key_hash")
    hashes_by_word = hashes.groupBy(expr(f"{word_index} AS sieve_word"))
    return hashes_by_word.agg(expr(f"bit_or({bit_mask}) AS sieve_bits"))


def _place(key_hash: str) -> tuple[str, str]:
    return (
        f"(shiftright({key_hash}, 6) & {_WORDS - 1})",
        f"shiftleft(1L, int({key_hash} & 63))",
    )
