"""Merkle tree fingerprints of texts: roots test equality, and differing subtrees locate edits.

The leaves are newline-delimited paragraphs. A section ends at a blank line or after a paragraph
whose hash marks a boundary (one in eight on average). Because boundaries are content-defined, an
insertion changes only the section that contains it. To locate edits within a paragraph, each leaf
also stores fast hashes of its sentences, split on the space after ``.``, ``!`` or ``?``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from xxhash import xxh3_64_intdigest

from sunsift.llm.characters import HASH_BASE, lengths_to_offsets
from sunsift.llm.columns import apply_struct_udf, map_chunks, to_valid_utf8
from sunsift.operators.ranking import first_per_key

_TREE_SCHEMA = """root string, sections array<struct<hash: long, paragraphs: array<struct<
    hash: long, sentences: array<struct<hash: long, length: int>>>>>>"""
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_COMPARISON_SCHEMA = (
    f"equal boolean, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
)
# Domain separation: each level has its own hash prefix, so text cannot forge an internal node.
_PARAGRAPH = b"\x00"
_SECTION = b"\x01"
_ROOT = b"\x02"
_SENTENCE_TERMINATORS = ".!?"
_PARAGRAPHS_PER_SECTION = 8
_TREES_PER_BATCH = 200


class _Level(NamedTuple):
    """Nodes at one level of a batch of trees. Equal hashes at the same tree index share a key."""

    trees: np.ndarray
    parents: np.ndarray
    keys: np.ndarray


class _Forest(NamedTuple):
    """A batch of trees, with each sentence's length including its trailing separator."""

    roots: pa.Array
    levels: list[_Level]
    sizes: np.ndarray


def add_merkle_trees(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add each text's :func:`merkle_tree` as ``tree``, without a shuffle. Duplicates are kept."""
    return docs.withColumn("tree", merkle_tree(text))


def diff_corpus_versions(
    old: DataFrame, new: DataFrame, *, doc_id: str = "doc_id"
) -> DataFrame:
    """Diff two versions of a corpus by document id, using only their ``tree`` columns.

    Returns ``doc_id``, ``status`` (new, gone, unchanged or edited) and, for edited texts, the
    results of :func:`compare_trees`. Only trees with different roots are traversed. Rows with a
    null id cannot be matched and are dropped; duplicate ids keep the row with the smallest root.
    """

    def deduplicate_by_id(df: DataFrame, side: str) -> DataFrame:
        non_null_df = df.select(
            col(doc_id).alias("doc_id"), col("tree").alias(side)
        ).dropna()
        return first_per_key(non_null_df, ["doc_id"], [f"{side}.root"])

    status = """CASE WHEN old IS NULL THEN 'new' WHEN new IS NULL THEN 'gone'
        WHEN old.root = new.root THEN 'unchanged' ELSE 'edited' END AS status"""
    edited_trees = (
        when(col("status") == "edited", col(side)) for side in ("old", "new")
    )
    return (
        deduplicate_by_id(old, "old")
        .join(deduplicate_by_id(new, "new"), "doc_id", "full")
        .selectExpr("*", status)
        .withColumn("edits", compare_trees(*edited_trees))
        .select("doc_id", "status", "edits.likeness", "edits.removed", "edits.added")
    )


def merkle_tree(text: Column | str) -> Column:
    """Return a struct of ``root`` (a SHA-256 hex digest) and ``sections`` of ``paragraphs``.

    Each paragraph lists its ``sentences``. Nodes below the root store 64-bit hashes. Null text is
    treated as empty and yields one empty sentence. Runtime and output size are linear in the text
    length, even for very long texts.
    """
    return map_chunks(_build_trees, to_valid_utf8(text), _TREE_SCHEMA)


def compare_trees(old: Column, new: Column) -> Column:
    """Compare two trees, returning ``equal``, ``likeness``, ``removed`` and ``added``.

    Only sections and paragraphs missing from the other tree are traversed. Their unmatched
    sentences become ``removed`` spans in the old text and ``added`` spans in the new text, with
    adjacent spans merged. Duplicate nodes are matched in order, and moves do not count as edits.
    ``likeness`` is the unchanged fraction of both texts, from 0 to 1. A null tree yields nulls.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> Iterator[Sequence]:
        for start in range(0, len(old_trees), _TREES_PER_BATCH):
            yield _compare_tree_batches(
                *(
                    _unpack_trees(trees.slice(start, _TREES_PER_BATCH))
                    for trees in (old_trees, new_trees)
                )
            )

    return apply_struct_udf(compare, [old, new], _COMPARISON_SCHEMA)


def _build_trees(texts: pa.Array) -> list[Sequence]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    paragraphs = lines.flatten()
    text_offsets = lines.offsets.to_numpy()
    leaves = [
        sha256(_PARAGRAPH + content).digest() for content in _texts_to_bytes(paragraphs)
    ]

    ends_section = np.array(
        [digest[-1] % _PARAGRAPHS_PER_SECTION == 0 for digest in leaves], bool
    )
    ends_section |= (
        pc.binary_length(pc.utf8_ltrim_whitespace(paragraphs)).to_numpy() == 0
    )
    ends_section[text_offsets[1:] - 1] = True
    section_offsets = np.append(0, np.flatnonzero(ends_section) + 1)
    root_offsets = section_offsets.searchsorted(text_offsets)
    section_digests = _compute_parent_digests(_SECTION, leaves, section_offsets)
    roots = _compute_parent_digests(_ROOT, section_digests, root_offsets)

    paragraph_nodes = _build_node_lists(
        section_offsets,
        hash=_truncate_digests(leaves),
        sentences=_build_sentence_nodes(paragraphs),
    )
    sections = _build_node_lists(
        root_offsets,
        hash=_truncate_digests(section_digests),
        paragraphs=paragraph_nodes,
    )
    return [[root.hex() for root in roots], sections]


def _build_sentence_nodes(paragraphs: pa.Array) -> pa.ListArray:
    for terminator in _SENTENCE_TERMINATORS:
        paragraphs = pc.replace_substring(
            paragraphs, f"{terminator} ", f"{terminator}\n"
        )
    sentences = pc.split_pattern(paragraphs, "\n")
    hashes = np.fromiter(
        map(xxh3_64_intdigest, _texts_to_bytes(sentences.values)), np.uint64
    )
    lengths = pc.utf8_length(sentences.values).cast(pa.int32())
    return _build_node_lists(
        sentences.offsets.to_numpy(), hash=hashes.view(np.int64), length=lengths
    )


def _texts_to_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _compute_parent_digests(
    tag: bytes, children: list[bytes], offsets: np.ndarray
) -> list[bytes]:
    sibling_groups = (children[start:end] for start, end in pairwise(offsets.tolist()))
    return [sha256(tag + b"".join(siblings)).digest() for siblings in sibling_groups]


def _truncate_digests(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">i8")[::4].astype(np.int64)


def _build_node_lists(offsets: np.ndarray, **fields: Sequence) -> pa.ListArray:
    nodes = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets, nodes)


def _unpack_trees(trees: pa.StructArray) -> _Forest:
    roots, children = trees.flatten()
    levels, tree_ids = [], np.arange(len(trees))
    while pa.types.is_nested(children.type):
        parents = np.repeat(
            np.arange(len(children)), pc.list_value_length(children).fill_null(0)
        )
        tree_ids = tree_ids[parents]
        hashes, children = children.flatten().flatten()
        keys = hashes.to_numpy().view(np.uint64) + tree_ids.view(np.uint64) * HASH_BASE
        levels.append(_Level(tree_ids, parents, keys))
    return _Forest(roots, levels, children.to_numpy() + 1)


def _compare_tree_batches(old: _Forest, new: _Forest) -> list[pa.Array]:
    """Compare all tree pairs level by level, descending only into unmatched nodes."""
    equal = pc.equal(old.roots, new.roots)
    removed = added = ~equal.fill_null(True).to_numpy(zero_copy_only=False)
    for old_level, new_level in zip(old.levels, new.levels):
        removed = removed[old_level.parents]
        added = added[new_level.parents]
        old_keys = old_level.keys[removed]
        new_keys = new_level.keys[added]
        removed[np.flatnonzero(removed)] = _is_unmatched(old_keys, new_keys)
        added[np.flatnonzero(added)] = _is_unmatched(new_keys, old_keys)
    edited_sizes = _sum_sizes_per_tree(old, removed) + _sum_sizes_per_tree(new, added)
    similarity = 1 - edited_sizes / np.maximum(
        _sum_sizes_per_tree(old) + _sum_sizes_per_tree(new), 1
    )
    results = (
        pa.array(similarity),
        _merge_sentence_spans(old, removed),
        _merge_sentence_spans(new, added),
    )
    return [equal, *(pc.if_else(equal.is_valid(), result, None) for result in results)]


def _is_unmatched(keys: np.ndarray, other_keys: np.ndarray) -> np.ndarray:
    """Flag the occurrences of each key that exceed its count in ``other_keys``."""
    order = np.argsort(keys, kind="stable")
    unmatched = np.empty(len(keys), bool)
    keys = keys[order]
    other_keys = np.sort(other_keys)
    ranks = np.arange(len(keys)) - keys.searchsorted(keys)
    unmatched[order] = ranks >= other_keys.searchsorted(
        keys, "right"
    ) - other_keys.searchsorted(keys)
    return unmatched


def _sum_sizes_per_tree(forest: _Forest, mask: np.ndarray | bool = True) -> np.ndarray:
    return np.bincount(forest.levels[-1].trees, forest.sizes * mask, len(forest.roots))


def _merge_sentence_spans(forest: _Forest, mask: np.ndarray) -> pa.ListArray:
    """Merge consecutive sentences selected by ``mask`` into character spans for each text."""
    tree_ids = forest.levels[-1].trees
    offsets = lengths_to_offsets(forest.sizes)
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1] & (tree_ids[1:] == tree_ids[:-1])
    first_idx, last_idx = (
        np.flatnonzero(mask & ~side) for side in (continues[:-1], continues[1:])
    )
    text_starts = offsets[tree_ids.searchsorted(tree_ids[first_idx])]
    return _build_node_lists(
        tree_ids[first_idx].searchsorted(np.arange(len(forest.roots) + 1)),
        start=(offsets[first_idx] - text_starts).astype(np.int32),
        end=(offsets[last_idx + 1] - text_starts - 1).astype(np.int32),
    )
