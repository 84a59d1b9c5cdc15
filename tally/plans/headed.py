"""Vocabulary-headed files: count the body words each file's header lists.

Input is the ``headed_lines`` line table. Line 1 of each file (its smallest
offset) is a comma-separated vocabulary; every other line is body text split
at single spaces. Of any line only the text before its first tab counts.
Matching is exact and per file: another file's vocabulary never applies.

Scale notes. Each file's first offset comes from a hash aggregate over two
columns; first lines are then picked with a broadcast semi join when the
table of first offsets is within a checked size, else with a partial ``min_by``
per path. The vocabulary count never joins raw lines: body tokens are counted per
(path, word) in one aggregate that adds every line's tokens and subtracts the
header line's own, and only those counts meet the vocabulary. Row-level
outputs remove header lines with an anti join on ``(path, offset)``, a key with
no hot value however large one file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import space_tokens
from tally.sinks.text import write_tsv
from tally.sources.headed import (
    body_lines,
    body_text,
    file_headers,
    first_offsets,
    header_words,
    split_key_value as key_value_split,
)
from tally.sources.lines import load_lines


def _headed(spark: SparkSession, tables: str) -> DataFrame:
    return load_lines(spark, tables, "headed_lines")


def split_key_value(spark: SparkSession, tables: str) -> DataFrame:
    """Every line split at its first tab into key and value."""
    return key_value_split(_headed(spark, tables))


def file_header_words(spark: SparkSession, tables: str) -> DataFrame:
    """Each file's vocabulary: one row per distinct (path, word)."""
    return header_words(file_headers(_headed(spark, tables)))


def file_body_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line but the first of its file, unchanged."""
    return body_lines(_headed(spark, tables)).select(
        "path", "offset", F.col("value").alias("line"))


def headed_space_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Body tokens split at single spaces, empty ones dropped, with positions."""
    body = body_lines(_headed(spark, tables))
    return body.select("path", "offset",
                       F.posexplode(space_tokens(body_text("value"))).alias("position", "word"))


def headed_tokens_in_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Body tokens listed in their own file's header vocabulary."""
    lines = _headed(spark, tables)
    firsts = first_offsets(lines)
    headers = file_headers(lines, firsts)
    tokens = body_lines(lines, firsts).select(
        "path", "offset", F.posexplode(space_tokens(body_text("value"))).alias("position", "word"))
    return tokens.join(header_words(headers), ["path", "word"], "left_semi").select(
        "path", "offset", "position", "word")


def headed_vocabulary_count(spark: SparkSession, tables: str) -> DataFrame:
    """Body words found in their own file's vocabulary, summed over files.

    Rows are in byte order of word. A file with an empty first line fails the
    job.
    """
    lines = _headed(spark, tables)
    headers = file_headers(lines)
    every_line = lines.select("path", F.explode(space_tokens(body_text("value"))).alias("word"),
                              F.lit(1).alias("w"))
    header_line = headers.select("path", F.explode(space_tokens(body_text("header"))).alias("word"),
                                 F.lit(-1).alias("w"))
    body_counts = (every_line.unionByName(header_line)
                   .groupBy("path", "word").agg(F.sum("w").alias("c"))
                   .filter(F.col("c") > 0))
    listed = body_counts.join(header_words(headers), ["path", "word"], "left_semi")
    return (listed.groupBy("word").agg(F.sum("c").cast("bigint").alias("n"))
            .orderBy("word"))


def run_headed_vocabulary_count(spark: SparkSession, tables: str, out: str) -> None:
    """Write ``word<TAB>n`` lines in byte order, replacing earlier output."""
    write_tsv(headed_vocabulary_count(spark, tables), ["word", "n"], out)
