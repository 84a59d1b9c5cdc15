"""Roster jobs on small hand-built files, one case per semantic decision."""

from __future__ import annotations

import os

import pytest

from tables import write_line_table
from tally.operators.records import PLAYER_HEADER
from tally.plans import roster


def player(nationality: str, name: str = "P", club: str = "c") -> str:
    fields = [name, club, "20", "GK", "4", "1.0", "10", "4.5", "1%", "10", "1", nationality,
              "0", "1", "3", "0", "0"]
    return ",".join(fields)


@pytest.fixture
def tables(spark, tmp_path):
    def build(players: dict[str, list[str]], titles: list[str] | None = None) -> str:
        folder = str(tmp_path)
        write_line_table(spark, folder, "player_lines", players)
        write_line_table(spark, folder, "title_lines", {"titles/t.csv": titles or []})
        return folder
    return build


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_short_line_never_takes_an_earlier_key(spark, tables):
    folder = tables({"a.csv": [PLAYER_HEADER, player("A"), "x,y"]}, ["A,3"])
    assert rows(roster.players_by_titles_histogram(spark, folder)) == [("3", 1)]
    status = sorted(rows(roster.player_short_record_quarantine(spark, folder)))
    assert [(s[2], s[3]) for s in status] == [(17, "ok"), (2, "short")]


def test_strict_quarantine_fails_on_short_lines(spark, tables, tmp_path):
    folder = tables({"a.csv": [player("A"), "x,y"]}, ["A,3"])
    with pytest.raises(ValueError):
        roster.run_short_record_quarantine(spark, folder, str(tmp_path / "q"), strict=True)
    short = roster.run_short_record_quarantine(spark, folder, str(tmp_path / "q2"))
    assert short == 1
    written = spark.read.parquet(str(tmp_path / "q2"))
    assert sorted(r.status for r in written.collect()) == ["ok", "short"]


def test_last_lookup_line_wins_and_repeats_multiply(spark, tables):
    folder = tables({"a.csv": [player("A")] * 3}, ["A,1", "A,2"])
    assert rows(roster.players_by_titles_histogram(spark, folder)) == [("2", 3)]
    assert sorted(rows(roster.players_per_title_count(spark, folder))) == [(1, 3), (2, 3)]
    assert sorted(rows(roster.title_country_player_counts(spark, folder))) == [
        ("A", 1, 3), ("A", 2, 3)]


def test_dimension_keeps_zero_and_drops_fact_only_keys(spark, tables):
    folder = tables({"a.csv": [player("A"), player("A"), player("C")]}, ["A,1", "B,2"])
    assert sorted(rows(roster.title_country_player_counts(spark, folder))) == [
        ("A", 1, 2), ("B", 2, 0)]
    assert rows(roster.players_by_titles_histogram(spark, folder)) == [("1", 2), ("0", 1)]
    assert rows(roster.players_per_title_count(spark, folder)) == [(1, 2)]
    report = rows(roster.champion_country_report(spark, folder))
    assert [r[3] for r in report] == ["A\twins: 1\tplayers: 2", "B\twins: 2\tplayers: 0"]


def test_no_lookup_puts_everything_in_zero(spark, tables):
    folder = tables({"a.csv": [player("A"), player("B"), player("C")]}, ["A,1"])
    assert rows(roster.players_by_titles_no_lookup(spark, folder)) == [("0", 3)]


def test_histogram_orders_wins_as_text(spark, tables):
    folder = tables({"a.csv": [player("A"), player("B"), player("C"), player("D")]},
                    ["A,2", "B,9", "C,10"])
    assert [r[0] for r in rows(roster.players_by_titles_histogram(spark, folder))] == [
        "9", "2", "10", "0"]
    assert [r[0] for r in rows(roster.players_per_title_count(spark, folder))] == [10, 9, 2]


def test_lookup_matches_exactly_and_reads_spaced_numbers(spark, tables):
    folder = tables({"a.csv": [player("X"), player("x"), player(" X"), player("")]},
                    ["X, 4", "Y ,5"])
    assert sorted(rows(roster.scan_title_lookup(spark, folder))) == [("X", 4), ("Y ", 5)]
    with_wins = sorted((r[2], r[3]) for r in rows(roster.players_with_title_count(spark, folder)))
    assert with_wins == [("", 0), (" X", 0), ("X", 4), ("x", 0)]


def test_unreadable_lookup_number_fails(spark, tables):
    folder = tables({"a.csv": [player("A")]}, ["A,many"])
    with pytest.raises(Exception):
        roster.scan_title_lookup(spark, folder).collect()


def test_header_lines_are_dropped_wherever_they_stand(spark, tables):
    folder = tables({"a.csv": [PLAYER_HEADER, player("A"), PLAYER_HEADER, PLAYER_HEADER + " "]})
    kept = rows(roster.drop_player_header_lines(spark, folder))
    assert [r[2] for r in kept] == [player("A"), PLAYER_HEADER + " "]


def test_line_quality_counts_add_up(spark, tables):
    lines = [PLAYER_HEADER, "", "a,b", player("A"), player("A"), player("B"), ",,,"]
    folder = tables({"a.csv": lines, "b.csv": [player("A")]})
    got = {r[0]: r[1:] for r in rows(roster.player_line_quality_counts(spark, folder))}
    assert got["a.csv"] == (7, 1, 1, 2, 3, 1)
    assert got["b.csv"] == (1, 0, 0, 0, 1, 0)


def test_raw_field_counts(spark, tables):
    folder = tables({"a.csv": ["", ",,", "a,b,,", '"L, F",b']})
    assert sorted(rows(roster.player_raw_field_counts(spark, folder))) == [(0, 1), (1, 1), (2, 1),
                                                                            (3, 1)]


def test_counters(spark, tables):
    folder = tables({"a.csv": [PLAYER_HEADER, "x", player("A"), player("B")]}, ["A,1"])
    got = dict(rows(roster.player_lookup_counters(spark, folder)))
    assert got == {"header_lines": 1, "short_records": 1, "records": 2, "lookup_hits": 1}


def test_histogram_job_writes_lines_and_reports_counters(spark, tables, tmp_path):
    folder = tables({"a.csv": [PLAYER_HEADER, "x", player("A"), player("B")]}, ["A,1"])
    out = str(tmp_path / "hist")
    counters = roster.run_titles_histogram(spark, folder, out)
    assert counters == {"header_lines": 1, "short_records": 1, "records": 2, "lookup_hits": 1}
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines == ["1\t1", "0\t1"]


def test_csv_reads_keep_quoted_names_in_place(spark, tables):
    quoted = player("A").replace("P,", '"Last, First",', 1)
    folder = tables({"a.csv": [PLAYER_HEADER, quoted, player("B"), ""]}, ["A,1", "A,2"])
    per_nat = sorted(rows(roster.players_per_nationality_csv(spark, folder)))
    assert per_nat == [("A", 1), ("B", 1)]
    raw = sorted(rows(roster.players_per_nationality(spark, folder)))
    # The comma inside quotes shifts fields: raw field 12 is the region, "1".
    assert raw == [("1", 1), ("B", 1)]
    joined = sorted(rows(roster.players_join_titles(spark, folder)))
    assert [(r[2], r[4], r[5]) for r in joined] == [("Last, First", "A", "1"),
                                                    ("Last, First", "A", "2")]


def test_positions_within_country_put_titles_first(spark, tables):
    folder = tables({"b.csv": [player("A")], "a.csv": [player("A"), player("Z")]}, ["A,1", "A,2"])
    got = sorted(rows(roster.title_rows_first_per_country(spark, folder)))
    keyed = [(r[0], r[1], r[2], r[4]) for r in got]
    assert keyed == [("A", 1, "0", "titles/t.csv"), ("A", 2, "0", "titles/t.csv"),
                     ("A", 3, "1", "a.csv"), ("A", 4, "1", "b.csv"), ("Z", 1, "1", "a.csv")]


def test_round_trips_through_files(spark, tables, tmp_path):
    folder = tables({"a.csv": [player("A"), player("B")]}, ["A,1"])
    lines = sorted(r.line for r in roster.write_compressed_histogram(
        spark, folder, str(tmp_path / "snappy")).collect())
    assert lines == ["0\t1", "1\t1"]
    assert any(name.endswith(".snappy") for name in os.listdir(tmp_path / "snappy"))
    pairs = sorted(rows(roster.write_block_compressed_histogram(spark, folder,
                                                                str(tmp_path / "pairs"))))
    assert pairs == [("0", 1), ("1", 1)]
