"""Near-duplicate detection and removal using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64
from xxhash import xxh64_intdigest

from sunsift.llm.columns import unique_column_name, map_chunks, to_valid_utf8
from sunsift.llm.hamming import find_spanning_edges
from sunsift.operators.components import find_component_roots
from sunsift.operators.joins import lookup
from sunsift.operators.ranking import first_per_key
from sunsift.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long: the bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, A-Z is lowercased, and every shingle occurrence counts.
    Text with fewer than ``shingle_words`` words forms one shingle; null or blank text yields 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        contents = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(content, shingle_words) for content in contents
        )
        return [np.frombuffer(packed, np.int64)]

    return map_chunks(compute_fingerprints, to_valid_utf8(text), "fingerprint long")[
        "fingerprint"
    ]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are connected, so all null and blank
    texts share a group. ``component_id`` is the minimum id in the connected component, and is null
    only if all its ids are null. Sharing an id does not connect two rows.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(col(doc_id).alias("doc_id"), fingerprint))
    return _with_component_min(fingerprints, "doc_id", max_distance).selectExpr(
        "doc_id", "fingerprint", "least AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept; null ids sort last, and the text hash breaks ties. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    row_key = struct(
        col(doc_id).isNull().alias("lacks_id"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("content"),
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("identity"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    duplicate_keys = materialize(
        _with_component_min(fingerprints, "identity", max_distance)
        .groupBy("identity")
        .agg(expr("count_if(identity = least) AS staying"))
        .filter("staying != 1")
    )
    join_key = unique_column_name(docs, "identity")
    keys_to_drop = duplicate_keys.filter("staying = 0").select(
        col("identity").alias(join_key)
    )
    deduped_df = lookup(
        docs.withColumn(join_key, row_key), keys_to_drop, [join_key], "left_anti"
    )
    if not duplicate_keys.filter("staying > 1").isEmpty():
        packed_df = deduped_df.select(
            col(join_key).alias("identity"), struct("*").alias("row")
        )
        deduped_df = first_per_key(packed_df, ["identity"], ["identity"]).select(
            "row.*"
        )
    return deduped_df.drop(join_key)


def _with_component_min(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add ``least``, the minimum of ``column`` in each row's connected component.

    Fingerprints are deduplicated first so that each is searched only once.
    """
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(column).alias("least"))
    )
    roots = find_component_roots(find_spanning_edges(distinct_df, max_distance)).toDF(
        "fingerprint", "root"
    )
    components = lookup(distinct_df, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_mins = components.groupBy("root").agg(F.min("least").alias("least"))
    groups = lookup(components.drop("least"), component_mins, ["root"]).drop("root")
    return lookup(fingerprints, materialize(groups), ["fingerprint"])


def _compute_fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
