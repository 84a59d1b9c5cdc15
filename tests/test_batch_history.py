"""Batch folders of long-running feeds: combined as they grow, read completely."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter

from pyspark.sql import functions as F

from tally.plans import hashtags
from tally.sources.messages import MESSAGE_SCHEMA
from tally.streaming import feed, history, runs


def _totals(rows):
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _write(spark, folder, batch, combine=_totals):
    rows = spark.createDataFrame([("a", 1), (f"w{batch % 3}", batch)], "word STRING, n BIGINT").coalesce(1)
    history.write_batch(rows, folder, batch, combine)


def test_longest_runs_hold_every_batch_once():
    singles = [(i, i) for i in range(-1, 125)]
    longer = [(i, i + 9) for i in range(0, 120, 10)] + [(0, 99)]
    assert history.longest_runs(singles + longer) == [
        (-1, -1), (0, 99), (100, 109), (110, 119), *[(i, i) for i in range(120, 125)]]
    # Where a run was never finished, its batches are read one by one.
    assert history.longest_runs(singles[:13]) == singles[:13]


def test_combined_batches_add_up_and_survive_retries(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "FANOUT", 3)
    folder = f"{scratch}/odd [name]"
    for batch in [*range(9), 8, *range(9, 14)]:  # the batch that combines all nine is tried twice
        _write(spark, folder, batch)
    rows = history.read_batches(spark, folder)
    assert sorted(r.batch for r in rows.select("batch").distinct().collect()) == [8, 11, 12, 13]
    expected = Counter({"a": 14})
    for batch in range(14):
        expected[f"w{batch % 3}"] += batch
    assert {r.word: r.n for r in _totals(rows).collect()} == expected


def test_an_unfinished_run_is_not_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "FANOUT", 2)
    for batch in range(2):
        _write(spark, scratch, batch)
    # Without its marker a run counts as a write that was cut off.
    os.remove(f"{scratch}/_combined/first=0/batch=1/_SUCCESS")
    assert sorted(r.batch for r in history.read_batches(spark, scratch).collect()) == [0, 0, 1, 1]


def _land(folder, batches):
    """Made-up messages, one JSON file a batch."""
    os.makedirs(folder)
    for i, texts in enumerate(batches):
        with open(f"{folder}/{i}.json", "w") as out:
            for j, text in enumerate(texts):
                time = f"2024-01-01T{i:02}:00:00Z"
                out.write(json.dumps({"message_id": 100 * i + j, "created_at": time, "received_at": time,
                                      "user_name": "u", "text": text}) + "\n")
        os.utime(f"{folder}/{i}.json", (1_700_000_000 + i,) * 2)


def test_running_counts_read_the_same_after_combining(spark, scratch, monkeypatch):
    monkeypatch.setattr(history, "FANOUT", 2)
    batches = [["#a #b"], ["#a"], ["#c #a"], ["x"], ["#b"]]
    _land(f"{scratch}/landing", batches)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1").json(f"{scratch}/landing")
    counts = feed.hashtags(feed.words(stream)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    runs.counts_to_table(counts, f"{scratch}/counts", f"{scratch}/checkpoint", keys=["word"])
    assert os.path.exists(f"{scratch}/counts/_combined/first=0/batch=3/_SUCCESS")
    found = runs.read_latest(spark, f"{scratch}/counts", ["word"], ["n"])
    assert {r.word: r.n for r in found.collect()} == {"#a": 3, "#b": 2, "#c": 1}

    hashtags.run_hashtag_hours(stream, f"{scratch}/hours", f"{scratch}/hours-checkpoint")
    trending = [(r.hour.astimezone(datetime.timezone.utc).hour, r.hashtag, r.n, r.n_before) for r in hashtags.read_trending(spark, f"{scratch}/hours").collect()]
    assert sorted(trending) == [(0, "#a", 1, 0), (0, "#b", 1, 0), (1, "#a", 1, 1), (2, "#a", 1, 2), (2, "#c", 1, 0),
                                (4, "#b", 1, 1)]
