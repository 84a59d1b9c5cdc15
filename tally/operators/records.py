"""Roster lines: header removal, raw field projection and line quality.

A roster line is comma-separated with no quoting rules: the raw fields come
from splitting at every comma, so a quoted name holding a comma shifts every
later field. A *player record* is a line that is not the header and has at
least twelve raw fields; its nationality is raw field 12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import raw_field, raw_field_count

# Column names of a roster export, in file order; joined by commas they form
# the header line.
PLAYER_COLUMNS = [
    "name", "club", "age", "position", "position_cat", "market_value", "page_views",
    "fpl_value", "fpl_sel", "fpl_points", "region", "nationality", "new_foreign",
    "age_cat", "club_id", "big_club", "new_signing",
]
PLAYER_HEADER = ",".join(PLAYER_COLUMNS)

# A record needs at least this many raw fields; nationality is field 12.
MIN_RECORD_FIELDS = 12
FIELD_POSITIONS = {"name": 1, "club": 2, "nationality": 12}


def drop_header_lines(lines: DataFrame, header: str = PLAYER_HEADER) -> DataFrame:
    """Remove every line exactly equal to ``header``, wherever it stands."""
    return lines.filter(F.col("value") != header)


def with_field_count(lines: DataFrame) -> DataFrame:
    """Add ``fields``, the number of raw comma-separated fields of the line."""
    return lines.withColumn("fields", raw_field_count("value"))


def player_records(lines: DataFrame, fields: tuple[str, ...] = ("nationality",),
                   header: str = PLAYER_HEADER) -> DataFrame:
    """Player records with the requested raw fields picked by position.

    Keeps path, offset and value. Header lines and lines with fewer than
    twelve raw fields are dropped; nothing is carried over from an earlier
    line.
    """
    # Fields are counted and picked with string functions, not a split array:
    # no per-line array, and nothing computed twice for filter and projection.
    records = (drop_header_lines(lines, header)
               .filter(raw_field_count("value") >= MIN_RECORD_FIELDS))
    picked = [raw_field("value", FIELD_POSITIONS[f]).alias(f) for f in fields]
    return records.select("path", "offset", "value", *picked)


def quarantine_status(lines: DataFrame, header: str = PLAYER_HEADER,
                      keep_value: bool = False) -> DataFrame:
    """Mark every non-header line ``ok`` or ``short`` with its raw field count."""
    counted = with_field_count(drop_header_lines(lines, header))
    extra = ["value"] if keep_value else []
    return counted.select(
        "path", "offset", F.col("fields").cast("int").alias("fields"),
        F.when(F.col("fields") >= MIN_RECORD_FIELDS, F.lit("ok"))
        .otherwise(F.lit("short")).alias("status"), *extra)


def raw_field_histogram(lines: DataFrame) -> DataFrame:
    """Number of lines per raw field count, header lines included."""
    return (with_field_count(lines)
            .groupBy(F.col("fields").cast("int").alias("fields"))
            .agg(F.count(F.lit(1)).alias("lines")))


def line_quality_counts(lines: DataFrame, header: str = PLAYER_HEADER) -> DataFrame:
    """Per file: lines, header, blank, short, usable and repeated record counts.

    Lines are first counted per distinct ``(path, value)`` (a partial
    aggregate, so repeated lines collapse before the shuffle); the line class
    is then worked out once per distinct value, and the per-file sums follow.
    """
    distinct_values = lines.groupBy("path", "value").agg(F.count(F.lit(1)).alias("copies"))
    fields = raw_field_count("value")
    kind = (F.when(F.col("value") == header, F.lit("header"))
            .when(F.col("value") == "", F.lit("blank"))
            .when(fields < MIN_RECORD_FIELDS, F.lit("short"))
            .otherwise(F.lit("record")))
    classed = distinct_values.select("path", "copies", kind.alias("kind"))

    def total(name: str, condition):
        copies = F.when(condition, F.col("copies")).otherwise(F.lit(0))
        return F.sum(copies).cast("bigint").alias(name)

    record = F.col("kind") == "record"
    return classed.groupBy("path").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        total("header_lines", F.col("kind") == "header"),
        total("blank_lines", F.col("kind") == "blank"),
        total("short_lines", F.col("kind") == "short"),
        total("records", record),
        F.sum(F.when(record, F.col("copies") - 1).otherwise(F.lit(0)))
        .cast("bigint").alias("repeated_records"),
    )
