"""Train a language identification model on labelled texts and apply it to documents."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from sunsift.llm.columns import map_chunks, to_valid_utf8, with_struct_fields
from sunsift.llm.language_model import Example, LanguageModel, fit
from sunsift.operators.joins import lookup
from sunsift.operators.ranking import top_n_per_key
from sunsift.workspace import materialize

UNDETERMINED = "und"

# Matches up to 300 characters, ending at a word boundary where possible.
_PASSAGE_PATTERN = r"(?s).{1,270}\S{0,30}"
_LETTER_PATTERN = r"\p{L}"
# Word counts of the snippets added alongside full passages to model uncertainty on short texts.
_SHORT_EXAMPLE_LENGTHS = (1, 2, 4, 8)
# After the first 20 passages of a language, hold out every fifth one for calibration.
_HELD_OUT_EVERY, _NEVER_HELD_OUT = 5, 20


def train_language_model(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", passages: int = 1000
) -> LanguageModel | None:
    """Train a model on at most ``passages`` passages per language, each up to 300 characters.

    Passages are sampled by hash from all parts of the distinct texts, so row order and duplicates
    do not affect the sample. Rows with a null language or no letters are ignored. Returns ``None``
    if no rows remain.
    """
    sample = _sample_passages(docs, text, lang, passages).collect()
    sample.sort(key=lambda row: (row.lang, row.position))
    if not sample:
        return None

    def is_held_out(row: Row) -> bool:
        return row.position > _NEVER_HELD_OUT and row.position % _HELD_OUT_EVERY == 0

    train_examples = _build_examples(row for row in sample if not is_held_out(row))
    return fit(
        train_examples, _build_examples(filter(is_held_out, sample)) or train_examples
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel | None,
    *,
    text: str = "text",
    min_score: float = 0.65,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Each full text is classified independently, without a shuffle, so duplicates get identical
    results. A text is rejected if its score is below ``min_score`` or it resembles none of the
    training languages. Ties are broken by language name. If the text is null or has no letters, or
    ``model`` is ``None``, the row is labelled ``und`` with score 0 and rejected.
    """

    def predict_chunk(texts: pa.Array) -> list:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if model and len(valid_idx):
            probabilities, is_known_language = model.predict(texts.take(valid_idx))
            predictions[valid_idx] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[valid_idx] = probabilities.max(axis=1)
            rejected[valid_idx] = (scores[valid_idx] < min_score) | ~is_known_language
        return [predictions, scores, rejected]

    schema_ddl = "lang_pred string, score double, rejected boolean"
    return with_struct_fields(
        docs, map_chunks(predict_chunk, to_valid_utf8(text), schema_ddl)
    )


def _sample_passages(
    docs: DataFrame, text_col: str, lang_col: str, max_passages: int
) -> DataFrame:
    """Sample up to ``max_passages`` distinct passages per language.

    Only about ``max_passages`` texts per language pass the scan filter, regardless of input size.
    """
    labelled_df = docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    counts_df = labelled_df.groupBy("lang").agg(
        approx_count_distinct("text").alias("texts")
    )
    sampled_df = lookup(labelled_df, materialize(counts_df), ["lang"], "inner").filter(
        pmod(xxhash64("text"), col("texts")) < max_passages
    )
    passages = regexp_extract_all(to_valid_utf8("text"), lit(_PASSAGE_PATTERN), 0)
    passages_df = sampled_df.select("lang", explode(passages).alias("text")).distinct()
    valid_df = passages_df.filter(col("text").rlike(_LETTER_PATTERN))
    return top_n_per_key(valid_df, ["lang"], [xxhash64("text"), "text"], max_passages)


def _build_examples(passages: Iterable[Row]) -> list[Example]:
    examples = []
    for passage in passages:
        words = passage.text.split()
        snippets = (
            " ".join(words[length - 1 :][:length]) for length in _SHORT_EXAMPLE_LENGTHS
        )
        examples += [(text, passage.lang) for text in (passage.text, *snippets) if text]
    return examples
