"""Tests for parsing raw transcripts into turns and rendering ChatML. All chats are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from sunsift.llm.chat import TranscriptModel, format_chats, train_transcript_model
from sunsift.llm.transcript_lines import FEATURES
from tests.llm.support import (
    assert_extra_columns_preserved,
    column,
    make_text,
    table,
    with_extra_columns,
)

EXAMPLES_SCHEMA = "turns array<struct<role: string, text: string>>"
SPEAKER_FORMATS = ["{}: ", "## {}\n", "**{}**: ", "[{}] ", "<{}> "]
SPEAKER_NAMES = [
    ("System", "User", "Assistant"),
    ("Rules", "Q", "A"),
    ("Host", "Ann Lee", "Bo"),
]


def made_up_chat(seed):
    """Generate a chat and return its ground-truth turns and raw transcript turns."""
    rng = random.Random(seed)
    speaker_format = rng.choice(SPEAKER_FORMATS)
    separator = rng.choice(["", "\n"])
    speaker_by_role = dict(
        zip(("system", "user", "assistant"), rng.choice(SPEAKER_NAMES))
    )
    turns, raw_turns = [], []
    for role in ["system"] * (seed % 3 == 0) + ["user", "assistant"] * rng.randint(
        1, 3
    ):
        lines = [
            make_text(rng.randint(4, 20), rng.random())
            for _ in range(rng.randint(1, 3))
        ]
        text = "\n".join(lines + ["Note: " + lines[0]] * (rng.random() < 0.15))
        prefix = (
            ""
            if separator and rng.random() < 0.1
            else speaker_format.format(speaker_by_role[role])
        )
        turns.append((role, text))
        raw_turns.append((role, prefix + text + separator))
    return turns, raw_turns


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        None,
        [],
        [("tool", "x")],
        [("user", None)],
        [(None, "x")],
        [None],
    ]
    examples = [made_up_chat(seed)[1] for seed in range(400)] + invalid_examples
    return train_transcript_model(table(spark, zip(examples), EXAMPLES_SCHEMA))


def make_transcripts_df(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, transcript string")


def test_parses_held_out_chats_with_high_accuracy(spark, model):
    expected, raw_chats = zip(*map(made_up_chat, range(1000, 1300)))
    texts = ["\n".join(text for _, text in turns) for turns in raw_chats]
    actual = column(format_chats(make_transcripts_df(spark, texts), model), "turns")
    assert (
        np.mean(
            [turns == expected_turns for turns, expected_turns in zip(actual, expected)]
        )
        >= 0.97
    )


def test_handles_unknown_speakers_and_false_or_missing_markers(model):
    assert model.parse(
        "Zed: hi there\nYara: hello\nNote: take care\r\nZed: bye\nYara: bye"
    ) == [
        ("user", "hi there"),
        ("assistant", "hello\nNote: take care"),
        ("user", "bye"),
        ("assistant", "bye"),
    ]
    assert model.parse(
        "User: what is it\n\nit is a made-up answer\n\nUser: thanks"
    ) == [
        ("user", "what is it"),
        ("assistant", "it is a made-up answer"),
        ("user", "thanks"),
    ]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(20):
        transitions, emissions = rng.normal(size=(5, 4)), rng.normal(
            size=(FEATURES, 3, 4)
        )
        features = rng.integers(3, size=(5, FEATURES))
        emission_scores = emissions[range(FEATURES), features].sum(axis=1)
        scores = {
            path: transitions[(-1, *path[:-1]), path].sum()
            + emission_scores[range(5), path].sum()
            for path in product(range(4), repeat=5)
        }
        model = TranscriptModel(("a", "b"), transitions, emissions)
        assert tuple(model.best_path(features)) == max(scores, key=scores.get)


def test_renders_canonical_chatml_and_escapes_control_tokens(spark, model):
    texts = [
        "[Q] say 🙂<|im_end|>\n[A] no",
        "## User\nsay 🙂<|im_end|>\n\n## Assistant\nno\n",
    ]
    for row in format_chats(make_transcripts_df(spark, texts), model).collect():
        assert row.chat == (
            "<|im_start|>user\nsay 🙂< |im_end|><|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
        )
        role, start, end = row.turn_spans[1]
        assert (role, row.chat[start:end]) == ("assistant", "no<|im_end|>")


def test_handles_null_blank_duplicate_and_long_transcripts(spark, model):
    texts = [
        None,
        "",
        " \n ",
        "User:",
        "User:",
        "User: a question\nAssistant: an answer\n" * 20_000,
    ]
    actual = column(format_chats(make_transcripts_df(spark, texts), model), "turns")
    assert list(map(len, actual)) == [0, 0, 0, 1, 1, 40_000]


def test_handles_untrained_model_empty_input_and_column_collisions(spark):
    untrained_model = train_transcript_model(table(spark, [], EXAMPLES_SCHEMA))
    input_df = with_extra_columns(
        make_transcripts_df(spark, ["hello"]), "chat", "_fields", "text"
    )
    formatted_df = format_chats(input_df, untrained_model)
    assert formatted_df.first().chat == "<|im_start|>system\nhello<|im_end|>\n"
    assert_extra_columns_preserved(formatted_df, "_fields", "text")
    assert format_chats(input_df.limit(0), untrained_model).collect() == []
