"""Squad changes, column profile, value estimates and area groups against plain-Python versions."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tables import write_line_table
from tally.operators.records import PLAYER_COLUMNS, PLAYER_HEADER
from tally.plans import squads, survey
from tally.sources.lines import load_lines

# Roster lines made up for the test.
PLAYER = "{},{},{},CB,3,{},{},12.0,0.9%,219,1,Land,0,1,9,0,0"
NUMBER = re.compile(r"-?\d+(\.\d+)?", re.ASCII)


def _fields(spark, tables):
    """Path, offset and fields of every line that is neither blank nor a header."""
    return [(path, offset, next(csv.reader([value])))
            for path, offset, value in load_lines(spark, tables, "player_lines").collect() if value not in ("", PLAYER_HEADER)]


def _changes(spark, tables) -> list[tuple]:
    names = defaultdict(set)
    for path, _, fields in _fields(spark, tables):
        season = re.search(r"season=(\d{4})", path)
        if season and len(fields) >= 17 and fields[0] and fields[1]:
            names[int(season.group(1)), fields[1]].add(fields[0])
    return sorted((season, club, name, "joined" if name in now else "left")
                  for (season, club), now in names.items() if (season - 1, club) in names
                  for name in now ^ names[season - 1, club])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_squad_changes_match_sets(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert sorted(map(tuple, squads.player_squad_changes(spark, tables).collect())) == _changes(spark, tables)


def test_squad_changes_skip_a_missing_season(spark, scratch):
    def squad(club, *names):
        return [PLAYER.format(name, club, 20, 8.3, 1) for name in names]

    write_line_table(spark, scratch, "player_lines", {
        "season=2019/a": [PLAYER_HEADER, *squad("x", "A", "B", "B"), *squad("y", "C"), *squad("x", "")],
        "season=2020/a": [*squad("x", "B", "D"), "", "short,x"], "season=2020/b": squad("x", "B", '"E, e"'),
        "season=2021/a": squad("y", "C"), "other": squad("x", "F")})
    found = sorted(map(tuple, squads.player_squad_changes(spark, scratch).collect()))
    assert found == [(2020, "x", "A", "left"), (2020, "x", "D", "joined"), (2020, "x", "E, e", "joined")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "empty"])
def test_column_profile_matches_counters(spark, data_root, scratch, folder):
    tables = scratch if folder == "empty" else os.path.join(data_root, folder)
    if folder == "empty":
        write_line_table(spark, scratch, "player_lines", {"a": [PLAYER_HEADER, ""]})
    rows, expected = [fields for _, _, fields in _fields(spark, tables)], {}
    for i, name in enumerate(PLAYER_COLUMNS):
        values = Counter(fields[i] for fields in rows if len(fields) > i and fields[i])
        numbers = [float(x) for x in values if NUMBER.fullmatch(x)]
        top = min(values.items(), key=lambda x: (-x[1], x[0].encode()), default=(None, 0))
        expected[name] = (values.total(), len(rows) - values.total(), len(values),
                          sum(n for x, n in values.items() if NUMBER.fullmatch(x)),
                          min(numbers, default=None), max(numbers, default=None), *top)
    found = squads.player_column_profile(spark, tables).collect()
    assert len(found) == 17 and {r[0]: tuple(r[1:]) for r in found} == expected


def test_value_estimates_are_close_to_a_direct_fit(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    fields = {(path, offset): f for path, offset, f in _fields(spark, tables)}
    used, estimates = [], []
    for r in squads.player_value_estimates(spark, tables).collect():
        f = fields.pop((r.path, r.offset))
        assert r.market_value == float(f[5]) and r.estimate > 0
        try:
            used.append([1, float(f[2]), *(float(f[i].removesuffix("%")) for i in (6, 7, 8, 9)), np.log(r.market_value)])
            estimates.append(np.log(r.estimate))
        except ValueError:
            pass
    assert all(len(f) < 17 or not NUMBER.fullmatch(f[5]) or float(f[5]) <= 0 for f in fields.values())
    data = np.array(used)
    factors, target = data[:, :-1], data[:, -1]
    direct = ((target - factors @ np.linalg.lstsq(factors, target)[0]) ** 2).mean()
    assert len(data) > 1000 and ((target - estimates) ** 2).mean() <= 1.1 * direct


def test_a_players_own_value_does_not_count(spark, tmp_path):
    found = []
    for value in (2, 50):
        lines = [PLAYER.format(f"p{i}", "x", 20 + i % 9, value if i == 7 else 1 + i % 9, 100 * i) for i in range(200)]
        write_line_table(spark, f"{tmp_path}/{value}", "player_lines", {"a": [*lines, lines[7], PLAYER.format("none", "x", 1, 0, 1)]})
        rows = squads.player_value_estimates(spark, f"{tmp_path}/{value}").collect()
        assert len(rows) == 201
        found.append([r.estimate for r in rows if r.name == "p7"])
    assert len(found[0]) == 2 and found[0] == pytest.approx(found[1], rel=1e-12)
    write_line_table(spark, f"{tmp_path}/one", "player_lines", {"a": [PLAYER.format("only", "x", 20, 5, 1)]})
    assert [r.estimate for r in squads.player_value_estimates(spark, f"{tmp_path}/one").collect()] == [1.0]


def _cost(points: np.ndarray, group: np.ndarray) -> float:
    return sum(((points[group == g] - points[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_area_groups_cost_little_more_than_the_best_known(spark, data_root, folder):
    tables, files, rows = os.path.join(data_root, folder), defaultdict(list), {}
    for path, offset, value in load_lines(spark, tables, "survey_lines").collect():
        files[path].append((offset, value))
    for path, lines in files.items():
        seen = set()
        for offset, value in sorted(lines)[1:]:
            cells = next(csv.reader([value])) if value else []
            try:
                factors = [float(cells[i]) for i in range(5, 11)]
            except (ValueError, IndexError):
                continue
            if value not in seen:
                seen.add(value)
                rows[path, offset] = factors
    found = survey.survey_area_groups(spark, tables).collect()
    assert {(r.path, r.offset) for r in found} == set(rows) and len(found) == len(rows)
    points = np.array([rows[r.path, r.offset] for r in found])
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    chance, best = np.random.default_rng(0), np.inf
    for _ in range(100):
        centres = points[chance.choice(len(points), min(5, len(points)), replace=False)]
        for _ in range(30):
            group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[group == g].mean(axis=0) if (group == g).any() else c for g, c in enumerate(centres)])
        best = min(best, _cost(points, group))
    assert {r.area_group for r in found} <= set(range(1, 6))
    assert _cost(points, np.array([r.area_group for r in found])) * 0.95 <= best


def test_area_groups_of_nothing(spark, scratch):
    write_line_table(spark, scratch, "survey_lines", {"a": ["header", '"a",1']})
    assert survey.survey_area_groups(spark, scratch).collect() == []
