"""Each job's writer produces exactly the job's rows as text lines, in order."""

from __future__ import annotations

import glob
import os

import pytest

from tally.plans import corpus, headed, roster


def _lines(folder: str) -> list[str]:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [line for p in parts for line in open(p, encoding="utf-8").read().split("\n")[:-1]]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_word_count_writer(spark, tables, tmp_path):
    corpus.run_corpus_word_count(spark, tables, str(tmp_path / "wc"))
    rows = corpus.corpus_word_count(spark, tables).collect()
    assert _lines(str(tmp_path / "wc")) == [f"{r.word}\t{r.n}" for r in rows]


def test_grep_writer_puts_the_count_first(spark, tables, tmp_path):
    corpus.run_corpus_grep_count(spark, tables, str(tmp_path / "grep"))
    rows = corpus.corpus_grep_count(spark, tables).collect()
    assert _lines(str(tmp_path / "grep")) == [f"{r.n}\t{r.hit}" for r in rows]


def test_vocabulary_writer(spark, tables, tmp_path):
    headed.run_headed_vocabulary_count(spark, tables, str(tmp_path / "vocab"))
    rows = headed.headed_vocabulary_count(spark, tables).collect()
    assert _lines(str(tmp_path / "vocab")) == [f"{r.word}\t{r.n}" for r in rows]


def test_report_and_tuple_writers(spark, tables, tmp_path):
    roster.run_champion_country_report(spark, tables, str(tmp_path / "report"))
    report = roster.champion_country_report(spark, tables).collect()
    assert _lines(str(tmp_path / "report")) == [r.line for r in report]
    roster.run_players_per_title_count(spark, tables, str(tmp_path / "tuples"))
    per_wins = roster.players_per_title_count(spark, tables).collect()
    assert _lines(str(tmp_path / "tuples")) == [f"({r.wins},{r.n})" for r in per_wins]


def test_histogram_writers_with_and_without_lookup(spark, tables, tmp_path):
    counters = roster.run_titles_histogram(spark, tables, str(tmp_path / "hist"))
    rows = roster.players_by_titles_histogram(spark, tables).collect()
    assert _lines(str(tmp_path / "hist")) == [f"{r.wins}\t{r.n}" for r in rows]
    assert counters["records"] == sum(r.n for r in rows)
    roster.run_titles_histogram(spark, tables, str(tmp_path / "plain"), use_lookup=False)
    assert _lines(str(tmp_path / "plain")) == [f"0\t{counters['records']}"]


def test_ranked_preview_prints_the_rows(spark, tables, capsys):
    shown = roster.show_ranked_title_counts(spark, tables)
    printed = capsys.readouterr().out
    for r in shown.collect():
        assert r.wins in printed
