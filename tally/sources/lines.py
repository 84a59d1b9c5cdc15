"""Line tables: text files as a DataFrame of ``(path, offset, value)`` rows.

A line table holds one row per line of a set of files: the file it belongs
to, the byte position where the line starts and the line without its line
break. It is how every text job in this library sees its input, whether the
lines come from a Parquet table or from a folder of text files.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.session import table_path
from tally.sources.marks import with_marks

LINE_SCHEMA = "path STRING, offset BIGINT, value STRING"


def read_line_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet line table with columns path, offset and value."""
    return spark.read.parquet(location).select("path", "offset", "value")


def load_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the line table ``name`` from a folder of Parquet tables."""
    return read_line_table(spark, table_path(tables_dir, name))


def exact_path(path: str) -> str:
    """The pattern that matches only this path, whatever it holds."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def exact_location(uri: str) -> str:
    """The location that reads only the file with this URI, whatever its name holds."""
    return exact_path(unquote(uri))


def scan_text(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read text files, or every text file under a folder, one row per line.

    Returns ``path`` (the file's full URI) and ``value``. Markup is read as
    plain text; files stay splittable, so a large file is read by many tasks.
    """
    return with_marks(spark.read.option("recursiveFileLookup", "true").text(location),
                      F.col("_metadata.file_path").alias("path")).select("path", "value")


def scan_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as a line table: ``path, offset, value``.

    Spark's text reader gives no byte offsets, so ``offset`` is a line-order
    key instead: the byte position where the line's file split starts plus
    the line's index within that split. A split holds fewer lines than it has
    bytes, so the key is unique and increases through each file, and a file's
    first line has the smallest key. Numbering within a split needs one
    shuffle keyed by split; a split is bounded in size, so a large file is
    spread over many small groups.
    """
    raw = with_marks(spark.read.option("recursiveFileLookup", "true").text(location),
                     F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_row"))
    split = Window.partitionBy("path", "_start")
    index = F.col("_row") - F.min("_row").over(split)
    return raw.select("path", (F.col("_start") + index).alias("offset"), "value")


# Lines of one file within this many bytes of each other are written by one
# task, so every file up to this size becomes exactly one text file.
CHUNK_BYTES = 128 * 1024 * 1024


def write_line_files(lines: DataFrame, folder: str, mode: str = "overwrite",
                     chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a line table as plain text files, one folder per path.

    Rows are grouped by path and by ``offset // chunk_bytes`` (offsets are
    byte positions), then sorted by offset within each task. A file up to
    ``chunk_bytes`` long is written whole, as one text file, by one task; a
    larger file is written by several tasks, one part file per chunk, so no
    task has to write an unbounded share of the data. Part files in name order
    hold the lines in offset order. Values are written
    byte for byte, without quoting.
    """
    chunk = F.floor(F.col("offset") / F.lit(chunk_bytes))
    (lines.select("path", "offset", "value")
     .repartitionByRange("path", chunk)
     .sortWithinPartitions("path", "offset")
     .select("path", "value")
     .write.mode(mode).partitionBy("path").text(folder))


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read back a folder written by :func:`write_line_files` as ``(path, value)``."""
    return with_marks(spark.read.schema("value STRING, path STRING")
                      .option("basePath", folder).text(folder)).select("path", "value")
