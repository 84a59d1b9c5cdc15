"""Jobs without reference SQL, checked against plain-Python versions on real tables."""

from __future__ import annotations

import collections
import csv
import os

import duckdb
import pytest

from tally.operators.records import PLAYER_HEADER
from tally.plans import messages, roster


def _parse(line: str, n: int):
    cells = [None if c == "" else c for c in next(csv.reader([line]))]
    return (cells + [None] * n)[:n]


def _lines(tables: str, name: str):
    path = os.path.join(tables, f"{name}.parquet")
    return duckdb.sql(f"SELECT path, \"offset\", value FROM '{path}'").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_csv_roster_jobs(spark, tables):
    players = [(p, o, _parse(v, 17)) for p, o, v in _lines(tables, "player_lines")
               if v != "" and v != PLAYER_HEADER]
    titles = [tuple(_parse(v, 2)) for _, _, v in _lines(tables, "title_lines")]

    got = sorted(tuple(r) for r in roster.title_lookup_renamed(spark, tables).collect())
    assert got == sorted(titles, key=lambda t: tuple((x is None, x or "") for x in t))

    per_nat = collections.Counter(r[11] for _, _, r in players)
    got_nat = {r.nationality: r.n for r in roster.players_per_nationality_csv(spark, tables).collect()}
    assert got_nat == dict(per_nat)

    joined = sorted((p, o, r[0], r[11], c, w) for p, o, r in players for c, w in titles
                    if r[11] is not None and r[11] == c)
    got_join = sorted(tuple(x) for x in roster.players_join_titles(spark, tables).collect())
    assert got_join == joined

    per_wins = collections.Counter(w for *_, w in joined)
    ranked = sorted(per_wins.items(), key=lambda kv: (-kv[1], kv[0] or ""))[:20]
    assert [tuple(x) for x in roster.ranked_title_counts(spark, tables).collect()] == ranked


def test_console_and_per_batch_jobs_see_every_arrival(spark, tables):
    path = os.path.join(tables, "messages.parquet")
    total, keyword = duckdb.sql(
        f"SELECT count(*), count(*) FILTER (WHERE contains(text, 'storm')) FROM '{path}'"
    ).fetchall()[0]
    printed = messages.message_stream_console(spark, tables).collect()
    assert sum(r.input_rows for r in printed) == total
    summaries = messages.message_stream_foreach_batch(spark, tables).collect()
    assert sum(r.rows for r in summaries) == total
    assert messages.message_keyword_stream(spark, tables).count() == keyword
