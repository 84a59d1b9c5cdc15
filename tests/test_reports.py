"""Roster import, season report, survey fit and message delays against plain-Python versions."""

from __future__ import annotations

import csv
import datetime
import math
import os
import re
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tables import write_line_table
from tally.operators.records import PLAYER_COLUMNS, PLAYER_HEADER
from tally.plans import messages, squads, survey
from tally.sources.lines import load_lines

PLAIN = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)", re.ASCII)
DATA = "Name,club_a,20,CB,3,8.3,2163,12.0,0.9%,219,1,Land,0,1,9,0,0"
# Lines made up for the test: short, quoted, empty and unreadable fields, extra fields, large numbers.
ODD_LINES = ["", PLAYER_HEADER, DATA, DATA, DATA + ",,", DATA + ",more", DATA.rsplit(",", 1)[0], '"Last, First",' + DATA[5:],
             '"say ""x""",' + DATA[5:], "," * 16, "," * 15, DATA.replace("20", ""), DATA.replace("20", "twenty"),
             DATA.replace("20", "20.5"), DATA.replace("20", "99999999999"), DATA.replace("2163", "99999999999"),
             DATA.replace("8.3", "NaN"), DATA.replace("8.3", "1e3"), DATA.replace("8.3", ".5"), DATA.replace("0.9%", "7"),
             DATA.replace("Land", " land "), DATA.replace("club_a", ""), DATA.replace("8.3", "x"), "x"]


def _import(lines) -> tuple[list, list, int]:
    """Imported rows, rejected lines and the number of skipped ones."""
    rows, rejected, skipped = [], [], 0
    for path, offset, value in lines:
        if value in ("", PLAYER_HEADER):
            skipped += 1
            continue
        fields, typed = next(csv.reader([value])), [path, offset]
        for name, text in zip(PLAYER_COLUMNS, fields):
            kind = squads.NUMBER_TYPES.get(name)
            text = text.removesuffix("%") if name == "fpl_sel" else text
            if kind is None or not text:
                typed.append(text or None)
            elif kind == "double":
                typed.append(float(text) if PLAIN.fullmatch(text) else math.nan)
            else:
                size = 2 ** (63 if kind == "bigint" else 31)
                typed.append(int(text) if re.fullmatch(r"[+-]?\d+", text) and -size <= int(text) < size else math.nan)
        if len(fields) < 17 or any(isinstance(x, float) and math.isnan(x) for x in typed):
            rejected.append((path, offset, value))
        else:
            rows.append(tuple(typed))
    return rows, rejected, skipped


@pytest.fixture(params=["sf0.001", "odd", "made up"])
def tables(request, spark, scratch, data_root):
    if request.param != "made up":
        return os.path.join(data_root, request.param)
    files = {f"season={year}/{name}": [x.replace("8.3", f"{year}.25") if year == 2020 else x for x in ODD_LINES]
             for year in (2019, 2020, 2022) for name in "ab"}
    write_line_table(spark, scratch, "player_lines", {**files, "other": ODD_LINES})
    return scratch


def test_player_import_keeps_rejects_and_skips_every_line(spark, tables, tmp_path):
    lines = [tuple(r) for r in load_lines(spark, tables, "player_lines").collect()]
    rows, rejected, skipped = _import(lines)
    for _ in range(2):  # the second run replaces the first one's output
        counts = squads.run_player_table_import(spark, tables, f"{tmp_path}/out")
    assert counts == {"skipped": skipped, "rejected": len(rejected), "imported": len(rows)}
    found = squads.read_imported(spark, f"{tmp_path}/out")
    assert found.columns == ["path", "offset", *PLAYER_COLUMNS]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
    assert sorted(map(tuple, squads.read_rejected(spark, f"{tmp_path}/out").collect())) == sorted(rejected)


def test_club_season_report(spark, tables):
    seen, clubs = set(), defaultdict(list)
    for path, _, value in load_lines(spark, tables, "player_lines").collect():
        season = re.search(r"season=(\d{4})", path)
        if season and value not in ("", PLAYER_HEADER) and (season.group(1), value) not in seen:
            seen.add((season.group(1), value))
            fields = next(csv.reader([value]))
            if len(fields) >= 17 and fields[1]:
                clubs[int(season.group(1)), fields[1]].append(fields)
    values = {key: sum((Decimal(f[5]) for f in rows if PLAIN.fullmatch(f[5])), Decimal(0)) for key, rows in clubs.items()}
    expected = []
    for (season, club), rows in clubs.items():
        ages = [int(f[2]) for f in rows if re.fullmatch(r"\d{1,9}", f[2])]
        expected.append((season, club, len(rows), round(sum(ages) / len(ages), 9) if ages else None, values[season, club],
                         1 + sum(v > values[season, club] for (s, _), v in values.items() if s == season),
                         values[season, club] - values[season - 1, club] if (season - 1, club) in values else None))
    found = [(*r[:3], r[3] if r[3] is None else round(r[3], 9), *r[4:]) for r in squads.club_season_report(spark, tables).collect()]
    assert expected and sorted(found) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survey_fit_equals_a_direct_solution(spark, data_root, folder):
    files, rows = defaultdict(list), set()
    for path, offset, value in load_lines(spark, os.path.join(data_root, folder), "survey_lines").collect():
        files[path].append((offset, value))
    for path, lines in files.items():
        for _, value in sorted(lines)[1:]:
            cells = next(csv.reader([value])) if value else []
            try:
                rows.add((path, value, tuple(float(cells[i]) for i in (2, *range(5, 11)))))
            except (ValueError, IndexError):
                pass
    data = np.array([x for _, _, x in rows])
    factors, score = np.column_stack([np.ones(len(data)), data[:, 1:]]), data[:, 0]
    solution = np.linalg.lstsq(factors, score)[0]
    left = ((score - factors @ solution) ** 2).sum()
    errors = np.sqrt(left / (len(data) - 7) * np.linalg.inv(factors.T @ factors).diagonal())
    found = survey.survey_score_drivers(spark, os.path.join(data_root, folder)).collect()
    assert [r.term for r in found] == ["intercept", *survey.FACTORS] and {r.n for r in found} == {len(data)}
    assert np.allclose([r.coefficient for r in found], solution, rtol=1e-6)
    assert np.allclose([r.std_error for r in found], errors, rtol=1e-6)
    assert np.allclose([r.r2 for r in found], 1 - left / ((score - score.mean()) ** 2).sum())


@pytest.mark.parametrize("rows, same", [(7, False), (30, True)])
def test_survey_without_a_unique_fit_gives_nulls(spark, scratch, rows, same):
    # Figures made up for the test; with ``same`` one factor is twice another.
    lines = ["header"] + [f'"a{i}",1,{i % 7}.5,1,1,{i},{2 * i if same else i ** 2},{i % 3},{i % 5},{i * 7 % 11},{i * i % 13},1'
                          for i in range(rows)]
    write_line_table(spark, scratch, "survey_lines", {"f": lines + lines[-1:]})
    found = survey.survey_score_drivers(spark, scratch).collect()
    assert len(found) == 7 and {(r.coefficient, r.std_error, r.n, r.r2) for r in found} == {(None, None, rows, None)}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_delays_hold_their_ranks(spark, data_root, folder):
    rows = spark.read.parquet(os.path.join(data_root, folder, "messages.parquet")).collect()
    days = defaultdict(list)
    for r in {r.message_id: r for r in rows}.values():
        days[r.created_at.astimezone(datetime.timezone.utc).date()].append((r.received_at - r.created_at).total_seconds())
    found = messages.message_delay_by_day(spark, os.path.join(data_root, folder)).collect()
    assert {r.day: (r.n, r.max_delay) for r in found} == {day: (len(x), max(x)) for day, x in days.items()}
    for r in found:
        delays = np.sort(days[r.day])
        for share, delay in ((0.5, r.median_delay), (0.99, r.p99_delay)):
            first, last = np.searchsorted(delays, delay) + 1, np.searchsorted(delays, delay, "right")
            assert first <= last and first - 0.001 * r.n - 1 <= share * r.n <= last + 0.001 * r.n + 1
