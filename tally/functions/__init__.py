"""Column expressions and caller-supplied function runners."""

from tally.functions.text import (
    TOKEN_PATTERN,
    after_first,
    before_first,
    csv_fields,
    java_split,
    raw_fields,
    regex_matches,
    space_tokens,
    tokens,
    utf16_length,
)

__all__ = [
    "TOKEN_PATTERN",
    "after_first",
    "before_first",
    "csv_fields",
    "java_split",
    "raw_fields",
    "regex_matches",
    "space_tokens",
    "tokens",
    "utf16_length",
]
