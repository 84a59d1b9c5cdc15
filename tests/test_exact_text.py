"""Unusual characters, blank lines and line order survive the round trips."""

from __future__ import annotations

import glob

import pytest
from tables import write_line_table

from tally.functions.custom import flat_map_rows, fold_by_key, map_values
from tally.operators.records import PLAYER_HEADER
from tally.plans import corpus, custom, survey
from tally.sources.lines import write_line_files


def test_words_with_rare_line_separators_keep_their_text(spark, tmp_path):
    words = ["a b", "c\u0085d", "e"]
    write_line_table(spark, str(tmp_path), "corpus_lines", {"x.txt": [" ".join(words)]})
    got = corpus.route_words_by_length(spark, str(tmp_path)).collect()
    assert sorted((r.word, r.n) for r in got) == sorted((w, 1) for w in words)


def test_blank_survey_lines_are_rows(spark, tmp_path):
    write_line_table(spark, str(tmp_path), "survey_lines", {"s.csv": ['"Area","Rank"', "", '"A, ""b""",1', '"C",NA']})
    got = [(r[0], r[1]) for r in survey.scan_survey_csv_sql(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([("Area", "Rank"), (None, None), ('A, "b"', "1"), ("C", "NA")], key=str)


def test_large_files_keep_line_order(spark, tmp_path):
    lines = spark.createDataFrame([("p.txt", i * 10, f"line {i}") for i in range(200)],
                                  "path string, offset long, value string").repartition(4)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_line_files(lines, str(tmp_path / "out"), chunk_bytes=100)
    finally:
        spark.conf.set(key, before)
    parts = sorted(glob.glob(str(tmp_path / "out" / "*" / "part-*")))
    assert len(parts) > 1
    assert "".join(open(p).read() for p in parts) == "".join(f"line {i}\n" for i in range(200))


def test_text_folder_jobs(spark, tmp_path):
    (tmp_path / "a.txt").write_text("b a\nprop a\n")
    (tmp_path / "b.txt").write_text("a props\n")
    folder = str(tmp_path)
    assert [tuple(r) for r in corpus.text_word_count(spark, folder).collect()] == [
        ("a", 3), ("b", 1), ("prop", 1), ("props", 1)]
    assert [r.n for r in corpus.text_grep_count(spark, folder).collect()] == [2]
    assert corpus.text_total_length(spark, folder).first()[0] == 16


def test_caller_functions_get_exact_numbers_and_nulls(spark):
    large = 9007199254740993  # not a floating-point number
    rows = spark.createDataFrame([("k", large), ("k", None), ("n", None)], "key string, value bigint")
    assert [r.result for r in map_values(rows, "value", lambda v: v + 1, "bigint").collect()] == [large + 1, None, None]
    totals = fold_by_key(rows, "key", "value", lambda a, b: a + b, "bigint").collect()
    assert {r.key: r.total for r in totals} == {"k": large, "n": None}
    same = flat_map_rows(rows, lambda: None, lambda _, row: [(row["value"],)], "value bigint").collect()
    assert [r.value for r in same] == [large, None, None]


def test_more_keys_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr("tally.functions.custom.MAX_HELD_KEYS", 10)
    rows = spark.range(0, 30_000, 1, 1).selectExpr("id % 50 as key", "1L as value")
    totals = fold_by_key(rows, "key", "value", lambda a, b: a + b, "bigint").collect()
    assert {r.total for r in totals} == {600} and len(totals) == 50


def test_a_lookup_too_large_to_ship_is_joined(spark, tmp_path):
    lines = [f"n,c,1,P,1,1,1,1,1%,1,1,{x},0" for x in ("A", "b", "A", "C", "")] + ["short", PLAYER_HEADER, ""]
    write_line_table(spark, str(tmp_path), "title_lines", {"t.csv": ["A,1", "B,2", "C,3", "A,4"]})
    write_line_table(spark, str(tmp_path), "player_lines", {"p.csv": lines})
    shipped, joined = (sorted(map(tuple, custom.custom_flat_map(spark, str(tmp_path), max_lookup_rows=most).collect()))
                       for most in (10, 1))
    assert shipped == joined and [wins for _, _, wins in joined] == ["4", "0", "4", "3", "0"]
