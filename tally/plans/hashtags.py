"""Hashtags that are used together, and hashtags on the rise.

A hashtag is a word of a message, split at single spaces, that starts with
``#``; case counts. Copies of a message and a hashtag's repeats within a
message count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.text import java_split
from tally.plans.messages import message_stream
from tally.session import table_path, work_path
from tally.sources.messages import read_messages
from tally.streaming import runs
from tally.streaming.history import read_batches

HOUR_MICROS = 3_600_000_000
HOURS_BEFORE = 24


def distinct_hashtags(text: str) -> Column:
    """The different hashtags of a text as an array; null for a null text."""
    return F.array_distinct(F.filter(java_split(text, " "), lambda word: word.startswith("#")))


def message_related_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of hashtags in one message: ``first_tag, second_tag, n, n_first, n_second, lift``.

    ``n`` messages use both, ``n_first`` and ``n_second`` each of them. ``lift``
    is how many times more often they meet than if they were used independently.
    Pairs are counted in every task before they are exchanged, and meet the
    hashtags' own counts only as totals.
    """
    messages = read_messages(spark, table_path(tables, "messages"))
    total = messages.agg(F.count_distinct("message_id")).first()[0]
    tagged = (messages.filter(F.col("text").contains("#")).dropDuplicates(["message_id"])
              .select(F.array_sort(distinct_hashtags("text")).alias("tags")))
    uses = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    # One row per hashtag with those after it, so that a message with very many never becomes one huge row.
    firsts = tagged.filter(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("place", "first_tag"))
    after = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pairs = (firsts.select("first_tag", F.explode(after).alias("second_tag"))
             .groupBy("first_tag", "second_tag").agg(F.count(F.lit(1)).alias("n")))
    found = (pairs.join(uses.toDF("first_tag", "n_first"), "first_tag")
             .join(uses.toDF("second_tag", "n_second"), "second_tag"))
    lift = F.col("n").cast("double") * total / (F.col("n_first").cast("double") * F.col("n_second"))
    return found.select("first_tag", "second_tag", "n", "n_first", "n_second", lift.alias("lift"))


def hashtags_by_hour(messages: DataFrame) -> DataFrame:
    """``hour_number, hashtag, n``: messages per hashtag and hour of creation since 1970, UTC."""
    hour = F.floor(F.unix_micros("created_at") / F.lit(HOUR_MICROS))
    return (messages.select(hour.alias("hour_number"), F.explode(distinct_hashtags("text")).alias("hashtag"))
            .groupBy("hour_number", "hashtag").agg(F.count(F.lit(1)).alias("n")))


def hour_totals(counts: DataFrame) -> DataFrame:
    """One row per hour and hashtag from the counts of several batches."""
    return counts.groupBy("hour_number", "hashtag").agg(F.sum("n").alias("n"))


def run_hashtag_hours(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hourly counts of the feed's hashtags at ``out``, each message counted once."""
    return runs.summaries_to_table(stream.dropDuplicates(["message_id"]), hashtags_by_hour, out, checkpoint, available_now,
                                   combine=hour_totals)


def read_trending(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The ``k`` hashtags that rise most in each hour: ``hour, rank, hashtag, n, n_before, rise``.

    Reads what :func:`run_hashtag_hours` has stored so far. ``n_before`` counts
    the 24 hours before the hour, and ``rise`` is ``n`` less their hourly average.
    Hashtags that don't rise are left out; equal ones rank in byte order.
    """
    hours = hour_totals(read_batches(spark, out))
    day_before = Window.partitionBy("hashtag").orderBy("hour_number").rangeBetween(-HOURS_BEFORE, -1)
    counted = hours.withColumn("n_before", F.coalesce(F.sum("n").over(day_before), F.lit(0)))
    # Whole numbers, so that equal rises tie exactly.
    rise = F.col("n") * HOURS_BEFORE - F.col("n_before")
    by_rise = Window.partitionBy("hour_number").orderBy(F.desc("scaled"), "hashtag")
    ranked = (counted.withColumn("scaled", rise).filter("scaled > 0")
              .withColumn("rank", F.row_number().over(by_rise)).filter(F.col("rank") <= k))
    return ranked.select(F.timestamp_micros(F.col("hour_number") * HOUR_MICROS).alias("hour"), "rank", "hashtag", "n",
                         "n_before", F.round(F.col("scaled") / HOURS_BEFORE, 6).alias("rise"))


def message_trending_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """The ten hashtags of each hour that rise most against their own past day.

    Hours are ranked when they are read, so a late message counts in the hour
    in which it was written.
    """
    folder = work_path(spark, "trending-hashtags")
    run_hashtag_hours(message_stream(spark, tables), f"{folder}/hours", f"{folder}/checkpoint")
    return read_trending(spark, f"{folder}/hours")
