"""Word totals of a growing folder of text files.

The totals are saved with the list of files they cover. Each call reads only the
files that came since the last one and adds their words, so the cost follows the
new files and the vocabulary, not the folder.

Every call that finds new files writes a new state folder, with a success marker
as its last step. A call that fails leaves a folder without that marker, which
later calls ignore: nothing is lost or counted twice. One call may run at a time.
Earlier states stay until the store's retention policy removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import tokens
from tally.sources.lines import exact_location, scan_text

_STATE = "kind STRING, name STRING, n BIGINT, files BIGINT"


def _latest_state(spark: SparkSession, store: str) -> str | None:
    """The newest complete state folder."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{store}/state-*/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers) or []
    return max((x.getPath().getParent().toString() for x in found), default=None)


def _read_state(spark: SparkSession, state: str | None, kind: str) -> DataFrame:
    rows = spark.read.schema(_STATE).parquet(state) if state else spark.createDataFrame([], _STATE)
    return rows.filter(F.col("kind") == kind)


def word_totals(spark: SparkSession, store: str) -> DataFrame:
    """The saved totals: each word, its occurrences and the number of files that hold it."""
    return _read_state(spark, _latest_state(spark, store), "word").select(F.col("name").alias("word"), "n", "files")


def counted_files(spark: SparkSession, store: str) -> DataFrame:
    """The files that the saved totals cover."""
    return _read_state(spark, _latest_state(spark, store), "file").select(F.col("name").alias("path"))


def update_word_totals(spark: SparkSession, folder: str, store: str) -> int:
    """Add the files of ``folder`` that are not yet counted; return their number.

    A file is known by its path and counted once, when it is first seen whole.
    """
    state = _latest_state(spark, store)
    covered = {r["path"] for r in counted_files(spark, store).toLocalIterator()}
    arrived = spark.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    new = sorted({*arrived} - covered)
    if not new:
        return 0
    words = scan_text(spark, [exact_location(x) for x in new]).select("path", F.explode(tokens("value")).alias("name"))
    added = (words.groupBy("path", "name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")))
    totals = (_read_state(spark, state, "word").select("name", "n", "files").union(added)
              .groupBy("name").agg(F.sum("n").alias("n"), F.sum("files").alias("files")))
    files = _read_state(spark, state, "file").select("name").union(spark.createDataFrame([(x,) for x in new], "name STRING"))
    none = F.lit(None).cast("bigint")
    number = int(state.rsplit("/state-", 1)[1].split("-")[0]) + 1 if state else 0
    (totals.select(F.lit("word").alias("kind"), "name", "n", "files")
     .union(files.select(F.lit("file"), "name", none, none))
     .write.partitionBy("kind").parquet(f"{store}/state-{number:010d}-{uuid.uuid4().hex}"))
    return len(new)
