"""Headerless ``key,count`` lookup files such as the title holders list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import after_first, before_first


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Split each lookup line at its first comma.

    Returns path, offset, ``country`` (text before the comma, exactly as
    written), ``wins_text`` (text after it, as written) and ``wins`` (that text
    as an integer, surrounding spaces ignored). A line whose number cannot be
    read fails the job.
    """
    wins_text = after_first("value", ",")
    parsed = F.expr("try_cast(trim(_wins_text) AS INT)")
    return (lines.select("path", "offset", before_first("value", ",").alias("country"),
                         wins_text.alias("_wins_text"))
            .select("path", "offset", "country", F.col("_wins_text").alias("wins_text"),
                    F.when(parsed.isNull(),
                           F.raise_error(F.concat(F.lit("unreadable count in lookup line: "),
                                                  F.coalesce("country", F.lit("")), F.lit(","),
                                                  F.coalesce("_wins_text", F.lit("")))))
                    .otherwise(parsed).alias("wins")))


def latest_per_key(parsed: DataFrame) -> DataFrame:
    """One row per country: the count from its last line (largest path, offset)."""
    return (parsed.groupBy("country")
            .agg(F.max_by("wins", F.struct("path", "offset")).alias("wins")))
