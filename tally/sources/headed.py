"""Self-describing files whose first line controls how the rest is read.

A vocabulary-headed file lists comma-separated words on its first line; every
other line is body text. Each file has its own vocabulary, so the header is
found per path (the row with the smallest offset) with partial aggregates and
a size-checked broadcast, never by gathering a file's lines in one task, so it
stays cheap even when one file holds a large share of all lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import after_first, before_first
from tally.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast
from tally.session import ensure_checkpoint_dir


def split_key_value(lines: DataFrame) -> DataFrame:
    """Split each line at its first tab, as a key/value line reader does.

    ``key`` is the text before the first tab and ``value`` the rest; a line
    without a tab has the whole line as key and an empty value.
    """
    return lines.select("path", "offset",
                        before_first("value", "\t").alias("key"),
                        after_first("value", "\t", F.lit("")).alias("value"))


class FirstOffsets(NamedTuple):
    """Each file's smallest offset, and whether that table is small enough to broadcast."""

    table: DataFrame
    small: bool


def first_offsets(lines: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> FirstOffsets:
    """Find where each file starts.

    The table is computed once and pinned with a checkpoint, so measuring it
    and joining it do not scan the lines twice.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    firsts = lines.groupBy("path").agg(F.min("offset").alias("offset")).checkpoint(eager=True)
    return FirstOffsets(firsts, fits_broadcast(firsts, max_broadcast_bytes))


def file_headers(lines: DataFrame, firsts: FirstOffsets | None = None) -> DataFrame:
    """The first line of each file: path, offset and header text.

    ``firsts`` is what :func:`first_offsets` found for ``lines``, if the caller
    has it already. While that table is small it is broadcast and the first
    lines are picked with a semi join, so the lines are neither shuffled nor
    sorted. With more files the first lines come from a partial ``min_by`` per
    path instead. An empty first line fails the job, since such a file has no
    vocabulary.
    """
    firsts = firsts or first_offsets(lines)
    if firsts.small:
        first = lines.join(F.broadcast(firsts.table), ["path", "offset"], "left_semi").select(
            "path", "offset", F.col("value").alias("_header"))
    else:
        picked = lines.groupBy("path").agg(
            F.min_by(F.struct("offset", "value"), "offset").alias("_first"))
        first = picked.select("path", F.col("_first.offset").alias("offset"),
                              F.col("_first.value").alias("_header"))
    header = F.col("_header")
    return first.select(
        "path", "offset",
        F.when(header == "", F.raise_error(F.concat(F.lit("empty header line in file "),
                                                    F.col("path"))))
        .otherwise(header).alias("header"))


def header_words(headers: DataFrame) -> DataFrame:
    """The vocabulary of each file: one row per distinct (path, word).

    Only the header text before its first tab counts; entries are split at
    commas, kept untrimmed and case-sensitive, and empty entries are dropped.
    """
    entries = F.split(before_first("header", "\t"), ",")
    vocabulary = F.array_distinct(F.filter(entries, lambda w: w != ""))
    return headers.select("path", F.explode(vocabulary).alias("word"))


def body_lines(lines: DataFrame, firsts: FirstOffsets | None = None) -> DataFrame:
    """Every line except its file's first one.

    The lines are anti-joined with each file's first offset. That table is
    broadcast when its size is within bounds; otherwise the join shuffles on
    ``(path, offset)``, a key that identifies a line and so has no hot value
    even when one file is very large.
    """
    firsts = firsts or first_offsets(lines)
    starts = F.broadcast(firsts.table) if firsts.small else firsts.table
    return lines.join(starts, ["path", "offset"], "left_anti")


def body_text(c: str = "value"):
    """The part of a line that counts: the text before its first tab."""
    return before_first(c, "\t")
