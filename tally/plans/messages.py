"""Message feed jobs on Structured Streaming.

The feed is read as a stream with a declared schema from the Parquet files
landing in a folder (here the ``messages`` table of a tables folder). Every
job is the same code whether it runs live (one-second micro-batches until
stopped) or drains what has arrived and stops, which is how the functions
below produce a finished DataFrame: they run the stream with an
``availableNow`` trigger into a checkpointed sink under the shared
checkpoint folder and return what the sink committed.

Stateless jobs write through the exact-once Parquet file sink. Counting jobs
keep their totals in Spark's state store, partitioned by key, and write each
batch's changed totals; the latest total per key is the result.
"""

from __future__ import annotations

import datetime
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.session import table_path, work_path
from tally.sources.messages import (
    MESSAGE_SCHEMA,
    read_json_stream,
    read_message_stream,
    read_messages,
    stream_message_table,
)
from tally.streaming import feed, runs
from tally.streaming.history import read_batches

KEYWORD = "storm"
TERM = "rain"
RANGE_START = datetime.datetime(2026, 3, 5, tzinfo=datetime.timezone.utc)
SESSION_GAP_SECONDS = 30 * 60
RANGE_END = datetime.datetime(2026, 3, 6, tzinfo=datetime.timezone.utc)


def message_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The ``messages`` table of a tables folder, read as a stream."""
    return stream_message_table(spark, table_path(tables, "messages"))


@contextmanager
def all_progress_kept(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep the figures of every batch, not only of the last hundred."""
    held = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(held)
    spark.conf.set(held, str(2 ** 31 - 1))
    try:
        yield
    finally:
        spark.conf.set(held, before)


def drain(spark: SparkSession, stream: DataFrame, label: str) -> DataFrame:
    """Run a stateless stream until everything that arrived is processed.

    Returns the rows the file sink committed.
    """
    folder = work_path(spark, label)
    runs.to_table(stream, f"{folder}/table", f"{folder}/checkpoint")
    return runs.read_table(spark, f"{folder}/table", stream.schema)


def drain_counts(spark: SparkSession, counts: DataFrame, keys: list[str],
                 values: list[str], label: str) -> DataFrame:
    """Run a streaming aggregate until caught up; return the final totals.

    Warns if rows came too late for their window and are missing from the totals.
    """
    folder = work_path(spark, label)
    with all_progress_kept(spark):
        query = runs.counts_to_table(counts, f"{folder}/batches", f"{folder}/checkpoint", keys=keys)
    if late := runs.late_rows(query):
        warnings.warn(f"{late} rows came too late and are not in the counts of {label}", stacklevel=3)
    return runs.read_latest(spark, f"{folder}/batches", keys, values)


def message_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Every arrived message, unchanged, written to a table exactly once."""
    folder = work_path(spark, "message-ingest")
    return ingest(spark, message_stream(spark, tables), f"{folder}/table", f"{folder}/checkpoint")


def ingest(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Append what has arrived on ``stream`` to the table at ``out``; return the table.

    ``checkpoint`` holds the progress. A later call with the same two folders
    goes on after the last committed batch, so no row is lost or repeated.
    """
    runs.to_table(stream, out, checkpoint)
    return runs.read_table(spark, out, stream.schema)


def ingest_folder(spark: SparkSession, folder: str, out: str, checkpoint: str,
                  file_format: str = "parquet") -> DataFrame:
    """:func:`ingest` for the Parquet or JSON files that land in ``folder``."""
    return ingest(spark, read_message_stream(spark, folder, file_format=file_format), out, checkpoint)


def run_json_ingest(spark: SparkSession, folder: str, out: str, checkpoint: str, file_pattern: str = "*.json",
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Keep a message table current from the JSON files that land in ``folder``.

    ``out/messages`` holds each message once. The ids stored so far are kept in
    the stream's saved state, so a copy adds no row however late it comes, also
    after a restart. ``out/broken`` holds the lines that are no JSON object of
    the declared types or have no id, with their file; they don't stop the feed.
    A later call with the same folders goes on where the last one stopped. The
    number of state partitions is fixed by the first call.
    """
    feed_lines = read_json_stream(spark, folder, file_pattern, max_files_per_trigger)
    whole = F.col("broken").isNull() & F.col("message_id").isNotNull()
    columns = [c for c in feed_lines.columns if c not in ("broken", "path")]
    once = feed_lines.filter(whole).select(*columns).dropDuplicates(["message_id"])
    broken = feed_lines.filter(~whole).select(
        "path", F.coalesce("broken", F.to_json(F.struct(*columns))).alias("line"))
    return [runs.to_table(stream, f"{out}/{name}", f"{checkpoint}/{name}", available_now)
            for name, stream in (("messages", once), ("broken", broken))]


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The messages stored by :func:`run_json_ingest`."""
    return runs.read_table(spark, f"{out}/messages", MESSAGE_SCHEMA)


def read_broken(spark: SparkSession, out: str) -> DataFrame:
    """The lines set apart by :func:`run_json_ingest`."""
    return runs.read_table(spark, f"{out}/broken", "path STRING, line STRING")


def run_author_sessions(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                        gap_seconds: int = SESSION_GAP_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Keep the spans of time in which each author wrote at ``out``, copies of a message left out."""
    return runs.summaries_to_table(stream.dropDuplicates(["message_id"]),
                                   lambda batch: feed.activity_spans(batch, gap_seconds),
                                   out, checkpoint, available_now, combine=feed.joined_spans)


def read_author_sessions(spark: SparkSession, out: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of all messages that :func:`run_author_sessions` has seen."""
    return feed.sessions(read_batches(spark, out), gap_seconds)


def message_author_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of continuous activity per author: start, end and number of messages.

    A session ends when its author writes nothing for half an hour. Sessions are
    put together from all spans when they are read, so a late message counts
    where it was written and may join two sessions.
    """
    folder = work_path(spark, "author-sessions")
    run_author_sessions(spark, message_stream(spark, tables), f"{folder}/spans", f"{folder}/checkpoint")
    return read_author_sessions(spark, f"{folder}/spans")


def message_delay_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """How late messages arrive, per UTC day of writing: ``day, n, median_delay, p99_delay, max_delay``.

    Delays are in seconds; copies of a message count once. The number and the
    longest delay are exact. The other two are delays of that day whose rank is
    off by at most one in 10,000, from sketches gathered in every task.
    """
    once = read_messages(spark, table_path(tables, "messages")).dropDuplicates(["message_id"])
    created = F.unix_micros("created_at")
    day = F.date_from_unix_date(F.floor(created / F.lit(86_400_000_000)).cast("int"))
    delays = once.select(day.alias("day"), (F.unix_micros("received_at") - created).alias("delay"))
    found = delays.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("delay", [0.5, 0.99], 10_000).alias("ranked"),
        F.max("delay").alias("longest"))
    return found.select("day", "n", (F.col("ranked")[0] / 1e6).alias("median_delay"),
                        (F.col("ranked")[1] / 1e6).alias("p99_delay"), (F.col("longest") / 1e6).alias("max_delay"))


def message_stream_text(spark: SparkSession, tables: str) -> DataFrame:
    """The text of every arrived message."""
    return drain(spark, feed.texts(message_stream(spark, tables)), "message-text")


def message_stream_words(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every message, split at single spaces, with positions."""
    return drain(spark, feed.words(message_stream(spark, tables)), "message-words")


def message_stream_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every message that start with ``#``."""
    return drain(spark, feed.hashtags(feed.words(message_stream(spark, tables))),
                 "message-hashtags")


def message_stream_word_filter(spark: SparkSession, tables: str, term: str = TERM) -> DataFrame:
    """Words of every message that contain ``term``."""
    return drain(spark, feed.words_containing(feed.words(message_stream(spark, tables)), term),
                 "message-word-filter")


def message_stream_formatted(spark: SparkSession, tables: str) -> DataFrame:
    """Every message rendered as ``time user text``."""
    return drain(spark, feed.formatted(message_stream(spark, tables)), "message-formatted")


def message_stream_time_range(spark: SparkSession, tables: str) -> DataFrame:
    """Messages created within the fixed day, whenever they arrived."""
    kept = feed.created_between(message_stream(spark, tables), RANGE_START, RANGE_END)
    return drain(spark, kept.select("message_id", "created_at", "user_name", "text"),
                 "message-time-range")


def message_keyword_stream(spark: SparkSession, tables: str, keyword: str = KEYWORD) -> DataFrame:
    """Texts of the messages containing ``keyword``, every arrival counted."""
    kept = feed.containing(message_stream(spark, tables), keyword)
    return drain(spark, kept.select("text"), "message-keyword")


def message_keyword_time_range(spark: SparkSession, tables: str,
                               keyword: str = KEYWORD) -> DataFrame:
    """Keyword matches created within the fixed day."""
    kept = feed.created_between(feed.containing(message_stream(spark, tables), keyword),
                                RANGE_START, RANGE_END)
    return drain(spark, kept.select("message_id", "created_at", "text"),
                 "message-keyword-time-range")


def message_hashtag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each hashtag over the whole stream (a running count)."""
    tags = feed.hashtags(feed.words(message_stream(spark, tables)))
    counts = tags.groupBy(F.col("word").alias("hashtag")).agg(F.count(F.lit(1)).alias("n"))
    return drain_counts(spark, counts, ["hashtag"], ["n"], "message-hashtag-counts")


def message_hashtag_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Hashtags per hour of creation: ``window_start, hashtag, n``.

    An event-time window over ``created_at``. A stored table's files need not
    be in time order, so no hour is closed before all of them are read: every
    message lands in the hour it was written. A live job gives
    :func:`feed.hashtag_counts_by_hour` a watermark delay instead, which keeps
    its state bounded.
    """
    counts = feed.hashtag_counts_by_hour(message_stream(spark, tables))
    return drain_counts(spark, counts, ["window_start", "hashtag"], ["n"],
                        "message-hashtags-hourly")


def message_word_count(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each non-empty word over the whole stream."""
    counts = (feed.word_occurrences(message_stream(spark, tables))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return drain_counts(spark, counts, ["word"], ["n"], "message-word-count")


def message_keyword_counts_per_author(spark: SparkSession, tables: str,
                                      keyword: str = KEYWORD) -> DataFrame:
    """Keyword matches per user name over the whole stream (a running count).

    Counted in the state store keyed by author, with a partial count inside
    every task first, so an account posting a large share of the feed is
    counted by all tasks together.
    """
    matches = feed.containing(message_stream(spark, tables), keyword)
    counts = matches.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
    return drain_counts(spark, counts, ["user_name"], ["n"], "message-author-counts")


def run_keyword_console(spark: SparkSession, folder: str, keyword: str = KEYWORD,
                        rows: int = 10, available_now: bool = False,
                        file_pattern: str | None = None) -> StreamingQuery:
    """The live job: print up to ``rows`` matching texts of every one-second batch."""
    kept = feed.containing(read_message_stream(spark, folder, file_pattern), keyword)
    return runs.to_console(kept.select("text"), rows=rows, available_now=available_now)


def message_stream_console(spark: SparkSession, tables: str) -> DataFrame:
    """Run the console job over what has arrived; return its per-batch input counts.

    The printed rows go to the driver's standard output; the returned frame
    has one row per micro-batch with the number of feed rows it read.
    """
    kept = feed.containing(message_stream(spark, tables), KEYWORD).select("text")
    with all_progress_kept(spark):
        query = runs.to_console(kept, available_now=True)
    progress = [(p["batchId"], p["numInputRows"]) for p in query.recentProgress]
    return spark.createDataFrame(progress, "batch_id BIGINT, input_rows BIGINT")


def message_stream_foreach_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Hand every micro-batch to a per-batch function.

    The function used here summarizes its batch (rows, distinct authors,
    first and last arrival) and writes the summary to a folder named after
    the batch, so a retried batch replaces its own summary.
    """
    folder = work_path(spark, "message-batches")

    def summarize(batch: DataFrame, batch_id: int) -> None:
        summary = batch.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("user_name").alias("authors"),
                            F.min("received_at").alias("first_received"),
                            F.max("received_at").alias("last_received"))
        summary.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "overwrite").parquet(f"{folder}/summaries/batch={batch_id}")

    runs.for_each_batch(message_stream(spark, tables), summarize, f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/summaries").select(
        "batch_id", "rows", "authors", "first_received", "last_received")


def keyword_stream_to_files(spark: SparkSession, folder: str, out: str, checkpoint: str,
                            keyword: str = KEYWORD, file_pattern: str | None = None,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """The keyword filter written to a file sink with a checkpoint.

    Stopping and starting again with the same ``checkpoint`` resumes after
    the last committed batch: no row is lost or written twice.
    """
    source = read_message_stream(spark, folder, file_pattern, max_files_per_trigger)
    kept = feed.containing(source, keyword).select("message_id", "text")
    return runs.to_table(kept, out, checkpoint, available_now=available_now)

