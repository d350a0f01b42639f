"""Extract speaker features from transcript lines: turn marker, position and length."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np

_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24}){0,2}"
# Supported turn marker styles: "## Name", "**Name:**", "[Name]", "<|name|>" and "Name:".
_TURN_MARKER_PATTERN = re.compile(
    rf"""[ \t]{{0,8}}(?:
        \#{{1,6}}[ ]?((?-x:{_SPEAKER_NAME_PATTERN}))(?::|$)
      | \*\*((?-x:{_SPEAKER_NAME_PATTERN})):?\*\*:?
      | \[((?-x:{_SPEAKER_NAME_PATTERN}))\]:?
      | <\|?((?-x:{_SPEAKER_NAME_PATTERN}))\|?>:?
      | ((?-x:{_SPEAKER_NAME_PATTERN}))[:>](?=[ ]|$)
    )[ ]?""",
    re.VERBOSE,
)

# A line's features are its layout, length, speaker name and speaker history. Each takes fewer
# than FEATURE_VALUES values, with 0 meaning not applicable.
FEATURES, FEATURE_VALUES = 4, 1 << 12


class Line(NamedTuple):
    text: str
    style: int  # 0 if the line has no marker
    speaker: str
    body: str  # text after the marker


def split_lines(transcript: str) -> list[Line]:
    lines = []
    for text in transcript.split("\n"):
        text = text.removesuffix("\r")
        if marker := _TURN_MARKER_PATTERN.match(text):
            style = marker.lastindex
            lines.append(
                Line(text, style, marker[style].casefold(), text[marker.end() :])
            )
        else:
            lines.append(Line(text, 0, "", text))
    return lines


def extract_line_features(lines: list[Line]) -> np.ndarray:
    """Return a feature matrix with one row per transcript line."""
    style_counts = Counter(line.style for line in lines if line.style)
    speaker_counts = Counter(line.speaker for line in lines)
    first_style = next(iter(style_counts), 0)
    has_blank_lines = any(not line.text.strip() for line in lines[1:-1])
    rows, recent, after_blank = [], [], True
    for line in lines:
        is_blank = not line.text.strip()
        line_type = 2 + (line.style == first_style) if line.style else is_blank
        layout = 1 + (
            line_type << 3
            | after_blank << 2
            | has_blank_lines << 1
            | bool(style_counts)
        )
        name_hash = history = 0
        if line.style:
            name_hash = 1 + zlib.crc32(line.speaker.encode()) % (FEATURE_VALUES - 1)
            recency = (
                recent.index(line.speaker)
                if line.speaker in recent
                else 2 + len(recent)
            )
            history = 1 + (recency << 1 | (speaker_counts[line.speaker] > 1))
            recent = list(dict.fromkeys([line.speaker, *recent]))[:2]
        rows.append((layout, len(line.body).bit_length(), name_hash, history))
        after_blank = is_blank
    return np.array(rows)
