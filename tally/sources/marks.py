"""Text files that start with U+FEFF.

Spark's text reader takes a U+FEFF at the start of a file for a byte order mark
and drops it. Here it is part of the text, so it is put back. The first three
bytes of every file are read for that, as the file listing is made on the driver.
Files that start with it are read a second time; without any, nothing is added.
A compressed file, or one that holds nothing else, still loses it.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARK = "﻿"
_BYTES = [*MARK.encode()]


def _same_start(uri: str) -> str:
    """``file:///a`` and ``file:/a`` are the same file."""
    return re.sub(r"^([a-z0-9]+):/+(?=[^/]*)", r"\1:/", uri)


def marked_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Those of ``files`` that start with U+FEFF."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    # Every name looked up in the JVM is a call of its own, so it is done once for all files.
    to_path, to_uri, systems = jvm.org.apache.hadoop.fs.Path, jvm.java.net.URI, {}

    def is_marked(uri: str) -> bool:
        path, store = to_path(to_uri(uri)), urlsplit(uri)[:2]
        if store not in systems:
            systems[store] = path.getFileSystem(conf)
        stream = systems[store].open(path)
        try:
            return all(stream.read() == byte for byte in _BYTES)
        finally:
            stream.close()

    with ThreadPoolExecutor(16) as threads:
        return [uri for uri, marked in zip(files, threads.map(is_marked, files)) if marked]


def with_marks(lines: DataFrame, *columns: Column) -> DataFrame:
    """``lines``, as read from text files, and ``columns``, with each file's U+FEFF kept.

    ``columns`` may use the files' ``_metadata``. If a file starts with U+FEFF, the
    rows are not in file order.
    """
    spark, plain = lines.sparkSession, lines.select("*", *columns)
    marked = [(_same_start(x),) for x in marked_files(spark, lines.inputFiles())]
    if not marked:
        return plain
    file = F.regexp_replace(F.col("_metadata.file_path"), r"^([a-z0-9]+):/+", "$1:/")
    numbered = lines.select("*", *columns, file.alias("_mark_file"), (F.col("_metadata.file_block_start") == 0).alias("_mark_starts"),
                            F.monotonically_increasing_id().alias("_mark_row"))
    found = numbered.join(spark.createDataFrame(marked, "_mark_file STRING").withColumn("_mark_here", F.lit(True)), "_mark_file", "left")
    starts = F.col("_mark_here").isNotNull() & F.col("_mark_starts")
    first = F.col("_mark_row") == F.min("_mark_row").over(Window.partitionBy("_mark_file"))
    mended = found.filter(starts).withColumn("_mark_first", first).withColumn(
        "value", F.when(F.col("_mark_first"), F.concat(F.lit(MARK), "value")).otherwise(F.col("value")))
    return found.filter(~starts).select(*plain.columns).union(mended.select(*plain.columns))
