"""Text and binary writers for job results.

Text output is one unquoted line per row: a value holding a quote or a tab is
written as is, which the CSV writer would escape. A sorted DataFrame is
written in order: part files follow the range partitions and each part keeps
its rows' order. Writers replace earlier output at their target folder by
default (Spark's overwrite mode), so a rerun gives the same result instead of
failing or appending; point them at a folder that holds only this output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.marks import with_marks


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def tsv_line(*cols) -> Column:
    """Fields joined by tabs; a null field is written as an empty one."""
    return F.concat_ws("\t", *[_text(c) for c in cols])


def tuple_line(key, value) -> Column:
    """``(key,value)`` with no spaces."""
    return F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")"))


def write_lines(df: DataFrame, line, folder: str, mode: str = "overwrite",
                compression: str | None = None) -> None:
    """Write one text line per row, in row order."""
    col = F.col(line) if isinstance(line, str) else line
    writer = df.select(col.alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)


def write_tsv(df: DataFrame, cols: list, folder: str, mode: str = "overwrite",
              compression: str | None = None) -> None:
    """Write ``a<TAB>b...`` lines with no header and no quoting."""
    write_lines(df, tsv_line(*cols), folder, mode, compression)


def write_routed(df: DataFrame, bucket: str, cols: list, folder: str,
                 mode: str = "overwrite") -> None:
    """Write each bucket to its own sub-folder (``bucket=0``, ``bucket=1``...)."""
    (df.select(F.col(bucket), tsv_line(*cols).alias("value"))
     .write.mode(mode).partitionBy(bucket).text(folder))


def write_pairs(df: DataFrame, key: str, value: str, folder: str, mode: str = "overwrite",
                codec: str = "snappy") -> None:
    """Write key/value pairs as block-compressed binary files.

    Parquet compresses column chunks block by block with ``codec`` and keeps
    the key and value types, so the pairs read back exactly.
    """
    (df.select(F.col(key).alias("key"), F.col(value).alias("value"))
     .write.mode(mode).option("compression", codec).parquet(folder))


def read_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read pairs written by :func:`write_pairs` back as ``key, value``."""
    return spark.read.parquet(folder).select("key", "value")


def read_text_lines(spark: SparkSession, folder: str, name: str = "line") -> DataFrame:
    """Read every line written under ``folder`` (compressed files included)."""
    return with_marks(spark.read.text(folder)).select(F.col("value").alias(name))


def read_routed(spark: SparkSession, folder: str, bucket: str = "bucket") -> DataFrame:
    """Read a routed folder back as ``line`` and its bucket number."""
    return with_marks(spark.read.schema(f"value STRING, {bucket} INT").text(folder)).select(
        F.col("value").alias("line"), bucket)


def split_last_tab(line: str = "line") -> tuple[Column, Column]:
    """Key and value of a ``key<TAB>value`` line, split at its last tab."""
    col = F.col(line)
    key = F.regexp_extract(col, r"(?s)^(.*)\t[^\t]*$", 1)
    value = F.substring_index(col, "\t", -1)
    return key, value
