"""Running streaming queries: sinks, triggers and reading their results.

A streaming query here always writes through a checkpoint, so a stopped or
failed query restarts where it left off and neither loses nor repeats rows:
file sinks commit each micro-batch atomically and record it in the sink's own
log, and per-batch writers overwrite only their own batch's folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.streaming.history import read_batches, write_batch

LIVE_INTERVAL = "1 second"


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)


def _finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def to_table(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
             interval: str = LIVE_INTERVAL) -> StreamingQuery:
    """Append the stream to a Parquet table at ``folder``, exactly once.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it runs every ``interval`` until stopped.
    """
    _start_empty(stream, folder)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", folder))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def _start_empty(stream: DataFrame, folder: str) -> None:
    """Give a new output folder an empty file with the stream's schema.

    A query that never receives data commits no batch, and its folder would
    not exist; with this file, reading it gives an empty table instead. Once a
    batch is committed, readers follow the sink's log and skip this file.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], stream.schema).write.mode("append").parquet(folder)


def read_table(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Read what a file sink committed (its log hides partial batches)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def to_console(stream: DataFrame, rows: int = 10, available_now: bool = False,
               interval: str = LIVE_INTERVAL, checkpoint: str | None = None) -> StreamingQuery:
    """Print up to ``rows`` records of every micro-batch, untruncated."""
    writer = (stream.writeStream.format("console").outputMode("append")
              .option("numRows", rows).option("truncate", False))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def for_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool = True, interval: str = LIVE_INTERVAL,
                   output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch and its id to ``fn``.

    A batch can be handed over again after a failure, so ``fn`` should write
    idempotently, for example by replacing a folder named after the batch id.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    return _finish(_trigger(writer, available_now, interval).start(), available_now)


def counts_to_table(counts: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                    interval: str = LIVE_INTERVAL, keys: list[str] | None = None) -> StreamingQuery:
    """Keep a running aggregate's changed rows, batch by batch, in ``folder``.

    The aggregate runs in update mode: each micro-batch emits only the keys
    whose totals changed, and they are written to ``folder/batch=<id>``
    (replacing that folder if the batch is retried). :func:`read_latest` then
    takes each key's row from its latest batch. A live job names the aggregate's
    ``keys``, so that older batches are combined and reading stays cheap.
    """
    combine = keys and (lambda rows: _latest(rows, keys, [c for c in counts.columns if c not in keys]))

    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, batch_id, combine)

    # Batch -1 holds no rows; it keeps the folder readable before any batch.
    _start_empty(counts, f"{folder}/batch=-1")
    return for_each_batch(counts, keep, checkpoint, available_now, interval,
                          output_mode="update")


def summaries_to_table(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], folder: str, checkpoint: str,
                       available_now: bool = True, interval: str = LIVE_INTERVAL,
                       combine: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write ``summarize(batch)`` of every micro-batch to ``folder/batch=<id>``.

    A retried batch replaces its own folder. All summaries together are read
    with :func:`tally.streaming.history.read_batches`. ``combine`` makes fewer rows
    of several batches' summaries, so that reading stays cheap however long the job runs.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(summarize(batch), folder, batch_id, combine)

    spark = stream.sparkSession
    _start_empty(summarize(spark.createDataFrame([], stream.schema)), f"{folder}/batch=-1")
    return for_each_batch(stream, keep, checkpoint, available_now, interval)


def late_rows(query: StreamingQuery) -> int:
    """Rows that a finished aggregate left out because their window was closed.

    Counted after each task's partial aggregation, so several messages of one
    key and window can be one row. Batches beyond those that Spark keeps figures
    of (``spark.sql.streaming.numRecentProgressUpdates``) are not included.
    """
    return sum(state["numRowsDroppedByWatermark"]
               for progress in query.recentProgress for state in progress["stateOperators"])


def _latest(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return batches.groupBy(*keys).agg(*[F.max_by(v, "batch").alias(v) for v in values])


def read_latest(spark: SparkSession, folder: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current totals of an aggregate written by :func:`counts_to_table`."""
    return _latest(read_batches(spark, folder), keys, values)
