"""Select documents that resemble a target corpus using importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). A
generative hashed bag-of-n-grams model is fitted to each of the target and raw corpora. Documents
are weighted by their likelihood ratio and sampled without replacement using Gumbel top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from sunsift.llm.characters import (
    HASH_BASE,
    DIGIT,
    to_code_points,
    classify_code_points,
    to_lowercase,
    find_label_runs,
    mix_hashes,
    hash_spans,
    sum_segments,
)
from sunsift.llm.columns import (
    chunks,
    map_chunks,
    prepare_workers,
    to_valid_utf8,
    with_struct_fields,
)
from sunsift.operators.ranking import with_global_position
from sunsift.workspace import materialize, run_concurrently

_HASHED_BUCKETS = 1 << 16
# Token shapes are encoded in five bits, and each pair of shapes has a dedicated bucket.
_NUM_SHAPES = 1 << 5
NUM_BUCKETS = _HASHED_BUCKETS + _NUM_SHAPES**2


def select_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_target_docs: int = 100_000,
    keep_text: bool = True,
) -> DataFrame:
    """Resample ``docs`` towards those with quality 1 in ``labels`` (``doc_id``, ``quality``).

    The target corpus is a sample of up to ``max_target_docs`` positive documents, and the raw
    corpus is all of ``docs``. The selected fraction is at least the positive label rate; with no
    labels, every text containing a token is selected. Adds the columns from
    :func:`add_importance_weights` and :func:`resample`. Set ``keep_text=False`` to drop the text
    column and avoid materializing it.
    """
    positive_ids = labels.filter("quality = 1").select(doc_id).distinct()
    sampled_ids = positive_ids.orderBy(xxhash64(doc_id), doc_id).limit(max_target_docs)
    raw_df = docs.select(doc_id, text)
    target_df = raw_df.join(broadcast(sampled_ids), doc_id, "left_semi")
    weighted_df = add_importance_weights(
        docs, fit_log_ratios(target_df, raw_df, text=text), text=text
    )
    ((positive_rate,),) = labels.agg(
        expr("coalesce(avg(int(quality = 1)), 1)")
    ).collect()
    candidates_df = weighted_df if keep_text else weighted_df.drop(text)
    return resample(candidates_df, min_share=positive_rate, doc_id=doc_id)


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, *, text: str = "text", smoothing: float = 20.0
) -> np.ndarray:
    """Return the log probability ratio of ``target`` to ``raw`` for each bucket.

    Counts are scaled to the smaller corpus, then ``smoothing`` pseudocounts are added per bucket
    so that rare buckets have little effect. If either corpus has no tokens, all log ratios are 0.
    """
    corpus_counts = run_concurrently(
        raw.sparkSession,
        lambda: count_ngrams(target, text),
        lambda: count_ngrams(raw, text),
    )
    min_total = min(counts.sum() for counts in corpus_counts)
    target_counts, raw_counts = (
        counts * (min_total / max(counts.sum(), 1)) + smoothing
        for counts in corpus_counts
    )
    return np.log(target_counts / raw_counts)


def count_ngrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Count n-grams per bucket across all texts. Each task emits one row per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for texts in chunks(batch.column(0)):
                counts += np.bincount(
                    hash_ngrams(texts)[0].ravel(), minlength=NUM_BUCKETS
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "ngrams": counts[nonzero_buckets]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(to_valid_utf8(text).alias("text")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    counts = np.zeros(NUM_BUCKETS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["ngrams"].to_numpy()
    return counts


def add_importance_weights(
    docs: DataFrame, log_ratios: np.ndarray, *, text: str = "text"
) -> DataFrame:
    """Add ``log_weight``, computed over the full text. It is null for null or blank text."""

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        buckets, offsets = hash_ngrams(texts)
        sums = sum_segments(log_ratios.take(buckets).sum(axis=0), offsets)
        return [pa.array(sums, mask=np.diff(offsets) == 0)]

    return with_struct_fields(
        docs, map_chunks(compute_log_weights, to_valid_utf8(text), "log_weight double")
    )


def resample(
    weighted_df: DataFrame,
    *,
    count: int | None = None,
    min_share: float = 0.0,
    doc_id: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``gumbel_key`` (log weight plus Gumbel noise) and flag the top ``count`` as ``selected``.

    ``count`` defaults to the number of rows more likely under the target model than the raw model,
    but at least ``min_share`` of the weighted rows. Rows with a null weight are never selected.
    The noise is a hash of ``seed`` and the id (all null ids hash alike), so the sample is stable
    across reruns and task retries. Rows tied at the cutoff, such as duplicates, are all selected.
    """
    gumbel_key = col("log_weight") + _gumbel_noise(col(doc_id), seed)
    keyed_df = materialize(weighted_df.withColumn("gumbel_key", gumbel_key))
    ((num_candidates, num_positive),) = keyed_df.selectExpr(
        "count(log_weight)", "count_if(log_weight > 0)"
    ).collect()
    if count is None:
        count = max(num_positive, math.ceil(min_share * num_candidates))
    ranked_df = with_global_position(
        keyed_df.select("gumbel_key").dropna(), [desc("gumbel_key")]
    )
    cutoff_rows = ranked_df.filter(
        col("position") == min(count, num_candidates)
    ).collect()
    is_selected = col("gumbel_key") >= (
        cutoff_rows[0].gumbel_key if cutoff_rows else math.inf
    )
    return keyed_df.withColumn("selected", coalesce(is_selected, lit(False)))


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return three feature buckets per token and the token offsets of each text.

    A token is a run of alphanumeric characters or a run of symbols. Its features are the unigram,
    the bigram with the previous token, and that bigram's shapes: character class, capitalization
    and repetition. Shapes detect all-caps and repetitive text, whose many rare words would
    otherwise be lost to hash collisions.
    """
    code_points, text_offsets = to_code_points(texts)
    char_classes = classify_code_points(code_points)
    starts, ends = find_label_runs(np.minimum(char_classes, DIGIT))
    tokens = hash_spans(code_points, starts, ends)
    offsets = starts.searchsorted(text_offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.insert(values, 0, 0)
        shifted[offsets] = 0
        return shifted[:-1]

    prev_tokens = lag(tokens)
    first_chars = code_points[starts]
    last_chars = code_points[ends - 1]
    shapes = (
        char_classes[starts]
        | (to_lowercase(first_chars) != first_chars) << 2
        | (to_lowercase(last_chars) != last_chars) << 3
        | (tokens == lag(prev_tokens)) << 4
    )
    buckets = np.empty((3, len(tokens)), np.int64)
    buckets[0] = tokens % _HASHED_BUCKETS
    buckets[1] = mix_hashes((prev_tokens + 1) * HASH_BASE + tokens) % _HASHED_BUCKETS
    buckets[2] = _HASHED_BUCKETS + lag(shapes) * _NUM_SHAPES + shapes
    return buckets, offsets


def _gumbel_noise(id_col: Column, seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), id_col), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))
