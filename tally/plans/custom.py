"""Jobs that run caller-supplied Python logic through :mod:`tally.functions.custom`.

Each job pairs one runner with a concrete function, so the runner's contract
(per-row, fold, flat map with setup, grouped reducer, predicate) is exercised
on real tables. The functions themselves are small module-level helpers.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.custom import (
    filter_rows,
    flat_map_rows,
    fold_by_key,
    map_values,
    reduce_groups,
)
from tally.functions.text import raw_field, utf16_length
from tally.operators.records import FIELD_POSITIONS, MIN_RECORD_FIELDS, PLAYER_HEADER, player_records
from tally.plans.roster import title_lookup
from tally.sources.lines import load_lines
from tally.sources.messages import read_messages
from tally.session import table_path

# The lookup handed to every mapper task must stay small; the titles list
# has a few dozen lines, so this bound is generous.
MAX_LOOKUP_ROWS = 100_000


def utf16_units(text: str) -> int:
    """Length of a string in UTF-16 code units."""
    return len(text.encode("utf-16-le")) // 2


def split_fields(line: str) -> list[str]:
    """Comma fields of a line with trailing empty ones dropped, as ``String.split``."""
    parts = line.split(",")
    if line == "":
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def custom_row_length(spark: SparkSession, tables: str) -> DataFrame:
    """A one-value Python function (UTF-16 length) applied to every corpus line."""
    lines = load_lines(spark, tables, "corpus_lines")
    return map_values(lines, "value", utf16_units, "int").select("path", "offset", "result")


def custom_fold_sum(spark: SparkSession, tables: str) -> DataFrame:
    """Addition folded over the UTF-16 line lengths of each corpus file."""
    lengths = load_lines(spark, tables, "corpus_lines").select(
        "path", utf16_length("value").cast("bigint").alias("length"))
    return fold_by_key(lengths, "path", "length", operator.add, "bigint", "total")


def custom_flat_map(spark: SparkSession, tables: str,
                    max_lookup_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """A mapper with per-task setup: each player line emits its title count.

    The lookup is computed by Spark. Up to ``max_lookup_rows`` it is shipped to
    every task once as a broadcast variable, which each task's setup reads. A
    larger one is joined to the lines, and the mapper finds its line's own entry
    there. Header lines and short lines emit nothing.
    """
    lookup = title_lookup(spark, tables)
    lines = load_lines(spark, tables, "player_lines")
    lookup_rows = lookup.limit(max_lookup_rows + 1).collect()
    shared = None
    if len(lookup_rows) <= max_lookup_rows:
        shared = spark.sparkContext.broadcast({r["country"]: r["wins"] for r in lookup_rows})
    else:
        nationality = raw_field("value", FIELD_POSITIONS["nationality"])
        lines = lines.withColumn("country", nationality).join(lookup, "country", "left")

    def setup():
        return shared.value if shared else None

    def emit(lookup: dict | None, row: dict):
        value = row["value"]
        if value == PLAYER_HEADER:
            return
        fields = split_fields(value)
        if len(fields) < MIN_RECORD_FIELDS:
            return
        wins = row["wins"] or 0 if lookup is None else lookup.get(fields[11], 0)
        yield row["path"], row["offset"], str(wins)

    return flat_map_rows(lines, setup, emit, "path STRING, offset BIGINT, wins STRING")


def _sum_values(key, values):
    return sum(values)


def _count_reducer(key, values):
    yield key, sum(values)


def custom_group_reducer(spark: SparkSession, tables: str) -> DataFrame:
    """A grouped reducer counting player records per nationality.

    Each record emits ``(nationality, 1)``; a combiner sums inside every task
    first, so the one nationality with a large share of the records is
    reduced from at most one value per task.
    """
    pairs = player_records(load_lines(spark, tables, "player_lines")).select(
        "nationality", F.lit(1).cast("bigint").alias("one"))
    return reduce_groups(pairs, "nationality", "one", _count_reducer,
                         "nationality STRING, n BIGINT", combiner=_sum_values)


def _mentions_storm(row: dict) -> bool:
    text = row["text"]
    return text is not None and "storm" in text


def custom_row_predicate(spark: SparkSession, tables: str) -> DataFrame:
    """A Python row predicate keeping messages whose text contains ``storm``."""
    messages = read_messages(spark, table_path(tables, "messages"))
    return filter_rows(messages, _mentions_storm, columns=["text"]).select("message_id", "text")
