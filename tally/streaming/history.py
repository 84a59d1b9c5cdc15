"""What each micro-batch of a feed found, kept so that reading it all stays cheap.

Every batch writes a folder ``batch=<id>``. After each tenth batch the last ten are
combined into one more folder, after each hundredth the last hundred, and so on.
Readers take the longest runs of batches, at most nine of each length, so a feed
that has run for months is read from a few dozen folders. Each row is written once
for every length.

Nothing is removed. Folders whose batches a longer run covers are no longer read,
so the store's retention policy may remove them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.sources.lines import exact_path

FANOUT = 10
_RUN = re.compile(r"(?:/_combined/first=(\d+))?/batch=(-?\d+)/_SUCCESS$")


def _finished(spark: SparkSession, folder: str) -> list[tuple[int, int]]:
    """First and last batch of every folder that is completely written."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for names in ("batch=*", "_combined/first=*/batch=*"):
        markers = jvm.org.apache.hadoop.fs.Path(f"{exact_path(folder)}/{names}/_SUCCESS")
        for marker in markers.getFileSystem(conf).globStatus(markers) or []:
            first, last = _RUN.search(marker.getPath().toString()).groups()
            found.append((int(first or last), int(last)))
    return found


def longest_runs(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``runs`` (first and last batch) that hold every batch once, in as few runs as possible."""
    found = []
    for first, last in sorted(runs, key=lambda run: (run[0], -run[1])):
        if not found or first > found[-1][1]:
            found.append((first, last))
    return found


def _read(spark: SparkSession, folder: str, runs: list[tuple[int, int]]) -> DataFrame:
    single = [f"{folder}/batch={last}" for first, last in runs if first == last]
    longer = [f"{folder}/_combined/first={first}/batch={last}" for first, last in runs if first < last]
    parts = [spark.read.option("basePath", base).parquet(*map(exact_path, paths))
             for base, paths in ((folder, single), (f"{folder}/_combined", longer)) if paths]
    rows = parts[0].drop("first")
    return rows.unionByName(parts[1].drop("first")) if len(parts) > 1 else rows


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all finished batches, with ``batch``: the id, or that of the last one combined."""
    return _read(spark, folder, longest_runs(_finished(spark, folder)))


def write_batch(rows: DataFrame, folder: str, batch_id: int, combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write the rows of a batch, replacing those of an earlier try.

    ``combine`` turns the rows of several batches, with ``batch``, into fewer rows
    of the same columns that say the same. Without it batches are never combined.
    """
    rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    length = 1
    while (batch_id + 1) % (length * FANOUT) == 0:
        length *= FANOUT
    if combine is None or length == 1:
        return
    spark, start = rows.sparkSession, batch_id + 1 - length
    shorter = [run for run in _finished(spark, folder) if run[0] >= start and run[1] - run[0] + 1 < length]
    combined = combine(_read(spark, folder, longest_runs(shorter))).select(*rows.columns)
    combined.write.mode("overwrite").parquet(f"{folder}/_combined/first={start}/batch={batch_id}")
