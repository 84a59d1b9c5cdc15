"""Token and match counts over line tables.

Each count explodes a line into tokens or matches and aggregates them by
value. The aggregate runs partially inside every task before the shuffle, so
a very frequent token costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import regex_matches, tokens, utf16_length


def token_rows(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select("path", "offset",
                        F.posexplode(tokens(value)).alias("position", "word"))


def word_counts(lines: DataFrame, value: str = "value") -> DataFrame:
    """Occurrences of each whitespace-delimited token: ``word, n``."""
    words = lines.select(F.explode(tokens(value)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def match_rows(lines: DataFrame, pattern: str, value: str = "value") -> DataFrame:
    """One row per regex match with its 0-based index in the line."""
    return lines.select("path", "offset",
                        F.posexplode(regex_matches(value, pattern)).alias("match_index", "hit"))


def match_counts(lines: DataFrame, pattern: str, value: str = "value") -> DataFrame:
    """Occurrences of each matched string (matches, not lines): ``n, hit``."""
    hits = lines.select(F.explode(regex_matches(value, pattern)).alias("hit"))
    return hits.groupBy("hit").agg(F.count(F.lit(1)).alias("n")).select("n", "hit")


def total_length(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row: the UTF-16 length summed over all lines, 0 for no lines."""
    return lines.agg(F.coalesce(F.sum(utf16_length(value).cast("bigint")),
                                F.lit(0)).cast("bigint").alias("total"))
