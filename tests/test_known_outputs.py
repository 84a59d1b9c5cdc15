"""Small inputs whose complete results are known, checked end to end.

The champions table and player counts below are a seven-country lookup with
the number of player records per country; the expected outputs follow from
them for every roster pipeline.
"""

from __future__ import annotations

import pytest

from tables import write_line_table
from tally.operators.records import PLAYER_HEADER
from tally.plans import corpus, headed, roster

# Champion countries, their title counts and how many player records each has.
CHAMPIONS = [("Brazil", 5, 12), ("Germany", 4, 16), ("Italy", 4, 4), ("Argentina", 2, 17),
             ("Uruguay", 2, 1), ("France", 1, 25), ("Spain", 1, 28)]
UNLISTED = 10


def _player(i: int, nationality: str) -> str:
    # Made-up roster rows: only the nationality (field 12) matters here.
    return ",".join([f"Player {i}", "club", "25", "CM", "2", "10.5", "900", "6.0", "1.5%",
                     "80", "1", nationality, "0", "3", "4", "1", "0"])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("known"))
    rows = [PLAYER_HEADER]
    for country, _, players in CHAMPIONS:
        rows += [_player(len(rows), country) for _ in range(players)]
    rows += [_player(len(rows), "Elsewhere") for _ in range(UNLISTED)]
    write_line_table(spark, folder, "player_lines", {"epl/players.csv": rows})
    write_line_table(spark, folder, "title_lines",
                     {"champions.csv": [f"{c},{w}" for c, w, _ in CHAMPIONS]})
    return folder


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_histogram_with_and_without_lookup(spark, tables):
    assert _rows(roster.players_by_titles_histogram(spark, tables)) == [
        ("5", 12), ("4", 20), ("2", 18), ("1", 53), ("0", 10)]
    assert _rows(roster.players_by_titles_no_lookup(spark, tables)) == [("0", 113)]


def test_per_country_report(spark, tables):
    lines = [r[3] for r in _rows(roster.champion_country_report(spark, tables))]
    assert lines == [
        "Argentina\twins: 2\tplayers: 17", "Brazil\twins: 5\tplayers: 12",
        "France\twins: 1\tplayers: 25", "Germany\twins: 4\tplayers: 16",
        "Italy\twins: 4\tplayers: 4", "Spain\twins: 1\tplayers: 28",
        "Uruguay\twins: 2\tplayers: 1"]


def test_reaggregation_and_ranked_counts(spark, tables, tmp_path):
    out = str(tmp_path / "tuples")
    roster.run_players_per_title_count(spark, tables, out)
    assert [r.value for r in spark.read.text(out).collect()] == [
        "(5,12)", "(4,20)", "(2,18)", "(1,53)"]
    assert _rows(roster.ranked_title_counts(spark, tables)) == [
        ("1", 53), ("4", 20), ("2", 18), ("5", 12)]


def test_vocabulary_header_file(spark, tmp_path):
    # A made-up headed file: every body line has dog once, two of them cat once.
    body = ["the dog and the cat", "a dog barks", "my cat sees a dog", "one dog"]
    write_line_table(spark, str(tmp_path), "headed_lines", {"text.txt": ["dog,cat"] + body})
    assert _rows(headed.headed_vocabulary_count(spark, str(tmp_path))) == [("cat", 2), ("dog", 4)]


def test_tokenizer_unit_case(spark, tmp_path):
    write_line_table(spark, str(tmp_path), "corpus_lines", {"in.txt": ["cat dog"]})
    assert _rows(corpus.corpus_word_count(spark, str(tmp_path))) == [("cat", 1), ("dog", 1)]
