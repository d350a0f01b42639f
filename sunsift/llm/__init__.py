"""Operators that turn raw text into training data for language models.

All operators follow the same conventions. Those that add columns overwrite input columns with the
same names and preserve all others, regardless of name. Empty input produces an empty result with
the usual output schema. Invalid UTF-8 bytes are decoded as U+FFFD. Text offsets are zero-based code
point indices, and end offsets are exclusive.
"""
