"""Parse raw chat transcripts into turns and render them as ChatML.

Parsing uses a hidden Markov model (HMM) with two states per role: a line either starts a turn or
continues one. The observations are the line features from :mod:`sunsift.llm.transcript_lines`, so
Viterbi decoding can assign roles to unseen speaker names, detect turns that have no speaker marker,
and ignore text that only looks like a marker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size, struct, transform

from sunsift.llm.columns import (
    chunks,
    map_chunks,
    prepare_workers,
    to_valid_utf8,
    with_struct_fields,
)
from sunsift.llm.transcript_lines import (
    FEATURE_VALUES,
    FEATURES,
    extract_line_features,
    split_lines,
)

ROLES = ("system", "user", "assistant")
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_CHAT_SCHEMA = """turns array<struct<role: string, text: string>>, chat string,
    turn_spans array<struct<role: string, start: int, end: int>>"""
_TURNS_PER_BATCH = 1000


@dataclass(frozen=True)
class TranscriptModel:
    """An HMM in which state ``2 * r`` starts a turn of role ``r`` and ``2 * r + 1`` continues it.

    ``transitions`` holds log probabilities indexed by previous and next state; its last row is the
    initial state distribution. ``emissions`` holds log likelihoods indexed by feature, value and
    state, up to an additive constant per value.
    """

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray

    def best_path(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence, one state per line, using Viterbi decoding."""
        emission_scores = self.emissions[np.arange(FEATURES), features].sum(axis=1)
        best_scores = self.transitions[-1] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            path_scores = best_scores[:, None] + self.transitions[:-1]
            backpointers.append(path_scores.argmax(axis=0).tolist())
            best_scores = path_scores.max(axis=0) + line_scores
        path = [int(best_scores.argmax())]
        for prev_states in reversed(backpointers):
            path.append(prev_states[path[-1]])
        return path[::-1]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Return each turn's role and text, with the marker and surrounding whitespace removed."""
        if not transcript.strip():
            return []
        lines = split_lines(transcript.strip())
        states = self.best_path(extract_line_features(lines))
        turn_starts = [index for index, state in enumerate(states) if state % 2 == 0]
        turns = []
        for start, end in pairwise([*turn_starts, len(lines)]):
            text = "\n".join(
                [lines[start].body, *(line.text for line in lines[start + 1 : end])]
            )
            turns.append((self.roles[states[start] // 2], text.strip()))
        return turns


def train_transcript_model(
    examples: DataFrame, *, turns: str = "turns", roles: Sequence[str] = ROLES
) -> TranscriptModel:
    """Train the HMM from transition and feature counts in labelled transcripts.

    The ``turns`` column is an array of (``role``, ``text``) structs. Each text is verbatim,
    including its marker, so joining the texts with newlines gives the raw transcript. Duplicate
    transcripts are all counted. Transcripts that are null or empty, or contain a null text or a
    role outside ``roles``, are ignored. With no examples, all paths tie and earlier roles win.
    """
    num_states = 2 * len(roles)
    # Count transitions as an extra feature whose value is the previous state.
    shape = (FEATURES + 1, FEATURE_VALUES, num_states)

    def count_observations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0), _TURNS_PER_BATCH):
                for example_turns in chunk.to_pylist():
                    values, path = _extract_observations(example_turns, roles)
                    np.add.at(
                        counts, (np.arange(FEATURES + 1), values, path[:, None]), 1
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "lines": counts.ravel()[nonzero_indices]}
        )

    prepare_workers(examples.sparkSession)
    is_valid = forall(
        turns, lambda turn: turn.role.isin(*roles) & turn.text.isNotNull()
    )
    cleaned_turns = transform(
        turns,
        lambda turn: struct(
            turn.role.alias("role"), to_valid_utf8(turn.text).alias("text")
        ),
    )
    totals = (
        examples.filter(is_valid & (size(turns) > 0))
        .select(cleaned_turns.alias("turns"))
        .mapInArrow(count_observations, "cell long, lines long")
        .groupBy("cell")
        .agg(F.sum("lines").alias("lines"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["lines"].to_numpy()
    transitions = _estimate_transitions(counts[-1, : num_states + 1])
    return TranscriptModel(tuple(roles), transitions, _estimate_emissions(counts[:-1]))


def format_chats(
    transcripts: DataFrame, model: TranscriptModel, *, text: str = "transcript"
) -> DataFrame:
    """Add the parsed ``turns``, their ChatML rendering ``chat``, and ``turn_spans`` as columns.

    Each span covers a turn's text and end token in ``chat``, for use in a loss mask. Control tokens
    inside the text are escaped by inserting a space. A null or blank transcript produces no turns
    and an empty chat. Rows are parsed independently, in time linear in their length and without a
    shuffle, so duplicates are preserved.
    """

    def format_chunk(texts: pa.Array) -> list[list]:
        parsed = [model.parse(text) for text in texts.fill_null("").to_pylist()]
        rendered = [render_chatml(turns) for turns in parsed]
        return [
            parsed,
            [chat for chat, _ in rendered],
            [spans for _, spans in rendered],
        ]

    return with_struct_fields(
        transcripts, map_chunks(format_chunk, to_valid_utf8(text), _CHAT_SCHEMA)
    )


def render_chatml(
    turns: Sequence[tuple[str, str]],
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, spans, offset = [], [], 0
    for role, text in turns:
        for token in (TURN_START, TURN_END):
            text = text.replace(token, f"< {token[1:]}")
        header = f"{TURN_START}{role}\n"
        parts.append(f"{header}{text}{TURN_END}\n")
        spans.append((role, offset + len(header), offset + len(parts[-1]) - 1))
        offset += len(parts[-1])
    return "".join(parts), spans


def _extract_observations(
    turns: list[dict], roles: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's observations (feature values and previous state) and its true state."""
    lines, path = [], []
    for turn in turns:
        turn_lines = split_lines(turn["text"])
        start_state = 2 * roles.index(turn["role"])
        lines += turn_lines
        path += [start_state] + [start_state + 1] * (len(turn_lines) - 1)
    return np.column_stack(
        [extract_line_features(lines), [2 * len(roles), *path[:-1]]]
    ), np.array(path)


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate transition log probabilities with add-one smoothing.

    A turn can start after any state, but a continuation must follow a state of the same role.
    """
    prev_state, next_state = np.indices(counts.shape)
    is_allowed = (next_state % 2 == 0) | (next_state // 2 == prev_state // 2)
    smoothed = counts + 1
    totals = (smoothed * is_allowed).sum(axis=1, keepdims=True)
    return np.where(is_allowed, np.log(smoothed / totals), -np.inf)


def _estimate_emissions(counts: np.ndarray) -> np.ndarray:
    """Estimate emission scores as log(posterior / prior) by Bayes' rule. Unseen values score 0."""
    counts = counts.copy()
    counts[:, 0] = 0
    state_counts = counts.sum(axis=1, keepdims=True) + 1
    prior = state_counts / state_counts.sum(axis=2, keepdims=True)
    return np.log((counts + prior) / (counts.sum(axis=2, keepdims=True) + 1) / prior)
