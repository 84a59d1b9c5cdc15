"""The message feed: a stream of short texts with author and times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of the feed. A stream never infers its schema.
MESSAGE_SCHEMA = ("message_id BIGINT, created_at TIMESTAMP, received_at TIMESTAMP, "
                  "user_name STRING, text STRING")


# Input of one micro-batch, so that a failure repeats no more than this.
BATCH_BYTES = 64 * 1024 ** 3


def read_message_stream(spark: SparkSession, folder: str, file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None,
                        file_format: str = "parquet") -> DataFrame:
    """Read the files landing in ``folder`` as a stream, in arrival order.

    ``file_format`` is ``parquet`` or ``json`` (one object per line). A
    micro-batch takes at most ``max_files_per_trigger`` files, or else 64 GB.

    Files are picked up in the order they arrive and rows in file order; no
    filter, deduplication or reordering happens at the source.
    ``file_pattern`` narrows which files of the folder belong to the feed.
    """
    reader = (spark.readStream.schema(MESSAGE_SCHEMA).format(file_format)
              .option("pathGlobFilter", file_pattern or f"*.{file_format}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.load(folder)


def read_json_stream(spark: SparkSession, folder: str, file_pattern: str = "*.json",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read JSON files (one object per line) that land in ``folder``, broken lines included.

    Adds ``path``, the line's file, and ``broken``: the line as it stands, if it
    is not a JSON object with the declared types; null for a whole message.
    Times without a zone are UTC.
    """
    reader = (spark.readStream.schema(f"{MESSAGE_SCHEMA}, broken STRING").format("json")
              .option("columnNameOfCorruptRecord", "broken").option("timeZone", "UTC")
              .option("pathGlobFilter", file_pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.load(folder).withColumn("path", F.col("_metadata.file_path"))


def stream_message_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table, one file or a folder of part files, as a stream.

    Fails if there is no table. A file source takes a folder or a pattern, so
    the location becomes a pattern that only it matches.
    """
    read_messages(spark, location)
    return read_message_stream(spark, f"{location[:-1]}[{location[-1]}]")


def read_messages(spark: SparkSession, location: str) -> DataFrame:
    """Read the feed's rows as a batch DataFrame with the declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(location)
