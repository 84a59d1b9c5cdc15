"""Stateless transforms of the message feed, for streams and batches alike.

Every function takes a DataFrame with the feed's columns and returns a
DataFrame, so the same code filters a live stream and a stored table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import java_split

# English day abbreviations, Sunday first (Spark's dayofweek gives 1 for Sunday),
# and month abbreviations, January first, for rendering creation times.
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def texts(messages: DataFrame) -> DataFrame:
    """Only the text of each message, null and empty texts kept."""
    return messages.select("text")


def containing(messages: DataFrame, keyword: str, column: str = "text") -> DataFrame:
    """Messages whose text contains ``keyword``: case-sensitive, no word boundary."""
    return messages.filter(F.col(column).contains(keyword))


def created_between(messages: DataFrame, start: datetime.datetime,
                    end: datetime.datetime) -> DataFrame:
    """Messages created in ``[start, end)``; arrival time plays no part."""
    ts = F.col("created_at")
    return messages.filter((ts >= F.lit(start)) & (ts < F.lit(end)))


def words(messages: DataFrame) -> DataFrame:
    """Split each text at every single space: ``message_id, position, word``.

    Trailing empty tokens are dropped while leading and inner ones stay, so
    positions match the split; a null text gives no tokens.
    """
    return messages.select("message_id",
                           F.posexplode(java_split("text", " ")).alias("position", "word"))


def hashtags(word_rows: DataFrame) -> DataFrame:
    """Words whose first character is ``#``."""
    return word_rows.filter(F.col("word").startswith("#"))


def words_containing(word_rows: DataFrame, term: str) -> DataFrame:
    """Words containing ``term`` as a case-sensitive substring."""
    return word_rows.filter(F.col("word").contains(term))


def utc_text(ts) -> Column:
    """A timestamp as ``EEE MMM dd HH:mm:ss UTC yyyy`` in UTC.

    For example ``Mon Mar 02 00:13:54 UTC 2026``.

    Built from the epoch value, so the session's time zone plays no part:
    formatting through a local zone would shift times that fall into that
    zone's daylight-saving gap.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.floor(F.unix_micros(col) / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86_400))

    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    clock = F.concat_ws(":", two(F.floor(of_day / 3600)), two(F.floor(of_day / 60) % 60),
                        two(of_day % 60))
    return F.concat_ws(" ",
                       F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(day)),
                       F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(day)),
                       two(F.dayofmonth(day)), clock, F.lit("UTC"),
                       F.lpad(F.year(day).cast("string"), 4, "0"))


def formatted(messages: DataFrame) -> DataFrame:
    """One line per message: creation time in UTC, user name and text.

    A null text is written as ``null``. The time is rendered in UTC whatever
    the session's time zone.
    """
    line = F.concat_ws(" ", utc_text("created_at"), F.col("user_name"),
                       F.coalesce(F.col("text"), F.lit("null")))
    return messages.select("message_id", line.alias("line"))


def word_occurrences(messages: DataFrame) -> DataFrame:
    """Non-empty words of every text, one row per occurrence."""
    return words(messages).filter(F.col("word") != "").select("word")


def hashtag_counts_by_hour(messages: DataFrame, lateness: str | None = None) -> DataFrame:
    """Hashtags counted per hour of creation: ``window_start, hashtag, n``.

    On a stream, ``lateness`` is the watermark delay. A message created
    within that delay of the newest creation time seen is always counted in
    its hour; hours older than the watermark leave the state store, which
    keeps a live job's state bounded. (Spark may still count a message later
    than that, but does not promise to.) Without ``lateness`` every message is
    counted and no hour leaves the state store.
    """
    if lateness:
        messages = messages.withWatermark("created_at", lateness)
    stamped = messages.select(
        "created_at", F.posexplode(java_split("text", " ")).alias("position", "word"))
    tags = stamped.filter(F.col("word").startswith("#"))
    counts = (tags.groupBy(F.window("created_at", "1 hour").alias("w"),
                           F.col("word").alias("hashtag"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select(F.col("w.start").alias("window_start"), "hashtag", "n")


def activity_spans(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """Messages per author and time slot: ``user_name, slot, started, ended, messages``.

    A slot is half as long as the gap that ends a session, so all messages of a
    slot belong to one session. However much one author writes, the result has
    one row per slot.
    """
    slot = F.floor(F.unix_micros("created_at") / F.lit(gap_seconds * 500_000))
    return messages.groupBy("user_name", slot.alias("slot")).agg(
        F.min("created_at").alias("started"), F.max("created_at").alias("ended"),
        F.count(F.lit(1)).alias("messages"))


def joined_spans(spans: DataFrame) -> DataFrame:
    """One row per author and slot from the spans of several batches."""
    return spans.groupBy("user_name", "slot").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("messages").alias("messages"))


def sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """``user_name, session_start, session_end, messages`` from all spans seen so far.

    A message written less than ``gap_seconds`` after the author's previous one
    belongs to its session. Spans of one slot may come from several batches.
    """
    in_order = Window.partitionBy("user_name").orderBy("slot")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    first = F.when(pause < gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = joined_spans(spans).withColumn("first", first).withColumn("session", F.sum("first").over(in_order))
    return numbered.groupBy("user_name", "session").agg(
        F.min("started").alias("session_start"), F.max("ended").alias("session_end"),
        F.sum("messages").alias("messages")).drop("session")
