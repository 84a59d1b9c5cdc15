"""Jobs on small hand-built tables, compared with rows written out by hand."""

from __future__ import annotations

import datetime

import pytest

from tables import write_line_table
from tally.operators.joins import fits_broadcast
from tally.operators.records import PLAYER_HEADER
from tally.plans import corpus, custom, headed, messages, roster
from tally.sources.headed import FirstOffsets, body_lines, file_headers, first_offsets
from tally.sources.messages import MESSAGE_SCHEMA


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


ANN = "Ann,x,20,GK,4,1.5,10,4.5,1%,7,1,Peru,0,1,3,0,0"  # a made-up player


@pytest.fixture
def rosters(spark, tmp_path) -> str:
    # One line is cut off.
    write_line_table(spark, str(tmp_path), "player_lines", {
        "a.csv": [PLAYER_HEADER, ANN, "Bo,y,21", "", ANN],
        "b.csv": ["Cy,z,22,CB,3,2.0,11,5.0,2%,8,2,Chad,0,1,4,0,0"]})
    write_line_table(spark, str(tmp_path), "title_lines", {"t.csv": ["Peru, 2"]})
    return str(tmp_path)


def test_roster_rows(spark, rosters):
    first = len(PLAYER_HEADER) + 1
    second = first + len(ANN) + 1 + len("Bo,y,21") + 1 + 1
    assert rows(roster.union_tagged_sources(spark, rosters)) == [
        ("Chad", "1", "1"), ("Peru", "0", " 2"), ("Peru", "1", "1"), ("Peru", "1", "1")]
    assert rows(custom.custom_flat_map(spark, rosters)) == [
        ("a.csv", first, "2"), ("a.csv", second, "2"), ("b.csv", 0, "0")]
    assert rows(roster.player_field_projection(spark, rosters)) == [
        ("a.csv", first, "Ann", "x", "Peru"), ("a.csv", second, "Ann", "x", "Peru"), ("b.csv", 0, "Cy", "z", "Chad")]
    summary = roster.player_line_quality_summary(spark, rosters).first().asDict()
    assert summary == {"files": 2, "lines": 6, "header_lines": 1, "blank_lines": 1, "short_lines": 1,
                       "records": 3, "repeated_records": 1}
    assert rows(roster.player_lookup_counters(spark, rosters)) == [
        ("header_lines", 1), ("lookup_hits", 2), ("records", 3), ("short_records", 2)]


def test_corpus_rows(spark, tmp_path):
    write_line_table(spark, str(tmp_path), "corpus_lines", {"a": ["the cat  The", ""], "b": ["\tcat 😀x"]})
    assert rows(corpus.corpus_file_word_counts(spark, str(tmp_path))) == [
        ("a", "The", 1), ("a", "cat", 1), ("a", "the", 1), ("b", "cat", 1), ("b", "😀x", 1)]
    assert sorted(r.word for r in corpus.corpus_tokens(spark, str(tmp_path)).collect()) == [
        "The", "cat", "cat", "the", "😀x"]
    by_length = {r.word: r for r in corpus.route_words_by_length(spark, str(tmp_path)).collect()}
    assert sorted(by_length) == ["The", "cat", "the", "😀x"] and by_length["cat"].n == 2


def test_message_rows(spark, tmp_path):
    t = datetime.datetime(2026, 3, 3)
    # Made-up messages; the first arrives twice.
    feed = [(1, t, t, "u", "a storm"), (1, t, t, "u", "a storm"), (2, t, t, "v", "brainstorm"), (3, t, t, "v", None)]
    spark.createDataFrame(feed, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "messages.parquet"))
    assert rows(messages.message_keyword_counts_per_author(spark, str(tmp_path))) == [("u", 2), ("v", 1)]
    ingested = messages.message_stream_ingest(spark, str(tmp_path)).select("message_id", "user_name", "text")
    assert rows(ingested) == [(1, "u", "a storm"), (1, "u", "a storm"), (2, "v", "brainstorm"), (3, "v", None)]


def test_late_hashtags_are_reported(spark, tmp_path):
    hour = datetime.timedelta(hours=1)
    t = datetime.datetime(2026, 3, 3)
    # Made-up messages; the last one arrives when its hour is long closed.
    for i, created in enumerate((t + 9 * hour, t + 10 * hour, t)):
        (spark.createDataFrame([(i, created, t, "u", "#tag")], MESSAGE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "feed")))
    stream = messages.feed.hashtag_counts_by_hour(
        messages.read_message_stream(spark, str(tmp_path / "feed"), max_files_per_trigger=1), "1 hour")
    with pytest.warns(UserWarning, match="1 rows came too late"):
        counts = messages.drain_counts(spark, stream, ["window_start", "hashtag"], ["n"], "late-hashtags")
    assert sum(r.n for r in counts.collect()) == 2


def test_first_lines_are_found_once_and_without_a_broadcast_too(spark, tmp_path):
    write_line_table(spark, str(tmp_path), "headed_lines", {"a": ["x,y", "x z y"], "b": ["z", "x z"]})
    assert rows(headed.headed_tokens_in_vocabulary(spark, str(tmp_path))) == [
        ("a", 4, 0, "x"), ("a", 4, 2, "y"), ("b", 2, 1, "z")]
    lines = spark.read.parquet(str(tmp_path / "headed_lines.parquet"))
    firsts = first_offsets(lines, max_broadcast_bytes=10)
    assert not firsts.small
    for read in (file_headers, body_lines):
        assert rows(read(lines, firsts)) == rows(read(lines, FirstOffsets(firsts.table, True)))


def test_long_keys_count_against_a_broadcast(spark):
    table = spark.createDataFrame([("k" * 1000, 1), (None, 2)], "key string, n bigint")
    assert fits_broadcast(table, 1032) and not fits_broadcast(table, 1031)
    assert fits_broadcast(table.limit(0), 0)
