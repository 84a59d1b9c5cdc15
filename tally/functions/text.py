"""Column expressions for text lines.

Everything here builds on Spark's built-in functions, so it runs inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters of a classic string tokenizer: space, tab, line feed,
# carriage return and form feed. A vertical tab and other Unicode spaces are
# part of a token.
TOKEN_DELIMITERS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """Maximal runs of non-delimiter characters, in line order.

    Case, punctuation and markup are kept; an empty line or a line of only
    delimiters gives an empty array. Extracting the runs directly is faster
    than splitting at delimiter runs and dropping the empty pieces.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def space_tokens(c) -> Column:
    """Split at every single space and drop the empty pieces."""
    return F.array_remove(F.split(_col(c), " "), "")


def java_split(c, separator: str) -> Column:
    """Split at a one-character separator the way ``String.split`` does.

    Trailing empty pieces are dropped while leading and inner ones stay; an
    empty string gives one empty piece and a string made only of separators
    gives none. ``separator`` is a literal character, not a pattern.
    """
    col = _col(c)
    trimmed = F.rtrim(col, F.lit(separator))
    # A plain character, or a backslash and a punctuation character, takes
    # the fast path of Java's split instead of compiling a pattern per row.
    pattern = separator if separator not in ".$|()[{^?*+\\" else "\\" + separator
    return (F.when(col.isNull(), F.lit(None))
            .when((col != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, pattern)))


def raw_fields(c) -> Column:
    """Comma-separated fields of a line, quotes ignored, trailing empties dropped."""
    return java_split(c, ",")


def raw_field_count(c, separator: str = ",") -> Column:
    """Number of pieces :func:`java_split` gives, without building the array.

    Counts separators by byte length (the separator is one ASCII byte) after
    dropping trailing separators: an empty string has one field and a string
    made only of separators none.
    """
    col = _col(c)
    trimmed = F.rtrim(col, F.lit(separator))
    separators = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(separator),
                                                                    F.lit("")))
    return (F.when(col == "", F.lit(1)).when(trimmed == "", F.lit(0))
            .otherwise(separators + 1).cast("int"))


def raw_field(c, k: int, separator: str = ",") -> Column:
    """The ``k``-th piece (1-based) of a one-character split, without an array.

    Only meaningful when the line has at least ``k`` pieces, which callers
    check with :func:`raw_field_count`.
    """
    head = F.substring_index(F.rtrim(_col(c), F.lit(separator)), separator, k)
    return F.substring_index(head, separator, -1)


def before_first(c, separator: str) -> Column:
    """Text before the first ``separator``; the whole text when it is absent."""
    return F.substring_index(_col(c), separator, 1)


def after_first(c, separator: str, missing: Column | None = None) -> Column:
    """Text after the first ``separator``; ``missing`` when it is absent."""
    col = _col(c)
    pos = F.instr(col, separator)
    rest = F.when(pos > 0, F.substr(col, pos + len(separator)))
    return rest if missing is None else F.coalesce(rest, missing)


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count twice.

    A line whose UTF-8 byte count equals its character count is ASCII and its
    length is final; only other lines are encoded to UTF-16 and measured.
    """
    col = _col(c)
    chars = F.length(col)
    return (F.when(F.octet_length(col) == chars, chars)
            .otherwise((F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")))


def regex_matches(c, pattern: str) -> Column:
    """All non-overlapping matches of ``pattern``, left to right."""
    return F.regexp_extract_all(_col(c), F.lit(pattern), 0)


def csv_fields(c, names: list[str]) -> Column:
    """Parse a line as quote-aware CSV into a struct of string fields.

    A comma inside quotes is text, a doubled quote inside quotes is one quote,
    an empty field is null, missing fields are null and extra fields are
    dropped.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(_col(c), schema, {"escape": '"', "mode": "PERMISSIVE"})
