"""Exact positions at scale and the caller-function runners, against brute force."""

from __future__ import annotations

import csv
import operator
import os
import random

from pyspark.sql import functions as F

from tally.functions.custom import filter_rows, flat_map_rows, fold_by_key, map_values, reduce_groups
from tally.operators.ordering import top_k, with_global_position, with_position_within
from tally.plans import survey
from tables import write_line_table


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about a third of the rows; some keys are null.
        key = "hot" if rng.random() < 0.35 else (None if rng.random() < 0.05 else f"k{rng.randrange(40)}")
        rows.append((key, rng.randrange(100), i))
    return rows


def test_global_position_matches_sorted_order(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "key string, v int, id int")
    got = with_global_position(df, [F.col("v").asc(), F.col("id").asc()], partitions=7).collect()
    expected = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[2])))}
    assert {r.id: r.position for r in got} == expected


def test_position_within_groups_spans_tasks(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "key string, v int, id int")
    got = with_position_within(df, ["key"], [F.col("v").asc(), F.col("id").asc()],
                               partitions=9).collect()
    expected = {}
    groups: dict = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        groups.setdefault(r[0], []).append(r[2])
    for ids in groups.values():
        for pos, i in enumerate(ids, start=1):
            expected[i] = pos
    assert {r.id: r.position for r in got} == expected
    assert len(got) == len(rows)


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 5), ("d", 1)], "w string, n long")
    got = [tuple(r) for r in top_k(df, [F.col("n").desc(), F.col("w").asc()], 3).collect()]
    assert got == [("c", 5, 1), ("a", 3, 2), ("b", 3, 3)]


def test_map_values_and_filter_rows(spark):
    df = spark.createDataFrame([("a\U0001F600",), ("",), (None,)], "v string")
    got = [r.result for r in map_values(df, "v", lambda s: len(s.encode("utf-16-le")) // 2,
                                        "int").collect()]
    assert got == [3, 0, None]
    kept = filter_rows(df, lambda r: r["v"] is not None and r["v"] != "").collect()
    assert [r.v for r in kept] == ["a\U0001F600"]


def test_fold_by_key_with_hot_key(spark):
    rows = [(k or "none", v) for k, v, _ in _skewed_rows()]
    df = spark.createDataFrame(rows, "key string, v long").repartition(6)
    got = {r.key: r.total for r in fold_by_key(df, "key", "v", operator.add, "bigint").collect()}
    expected: dict = {}
    for k, v in rows:
        expected[k] = expected.get(k, 0) + v
    assert got == expected
    maxima = {r.key: r.total for r in fold_by_key(df, "key", "v", max, "bigint").collect()}
    assert maxima["hot"] == max(v for k, v in rows if k == "hot")


def test_reduce_groups_with_and_without_combiner(spark):
    rows = [(k or "none", 1) for k, _, _ in _skewed_rows()]
    df = spark.createDataFrame(rows, "key string, one long").repartition(5)
    expected: dict = {}
    for k, _ in rows:
        expected[k] = expected.get(k, 0) + 1

    def reducer(key, values):
        yield key, sum(values)

    for combiner in (None, lambda key, values: sum(values)):
        got = reduce_groups(df, "key", "one", reducer, "key string, n bigint", combiner=combiner)
        assert {r.key: r.n for r in got.collect()} == expected


def test_flat_map_rows_runs_setup_per_task(spark):
    df = spark.createDataFrame([(i, f"w{i % 3}") for i in range(30)], "id int, w string")

    def setup():
        return {"w0": 2, "w1": 0}

    def emit(table, row):
        for j in range(table.get(row["w"], 1)):
            yield row["id"], j

    got = flat_map_rows(df.repartition(4), setup, emit, "id int, j int").collect()
    assert len(got) == 10 * 2 + 10 * 1


def test_survey_jobs_match_python_csv(spark, tmp_path):
    header = ('"Area","Wellbeing.Rank","Wellbeing.Score","Bound.high","Bound.low",'
              '"Income..Per.Head.","Support","Health..Life.Years.","Liberty","Giving",'
              '"Trust..Public.Office.","Residual"')
    # Made-up survey rows: a comma and doubled quotes inside quotes, empty and NA cells.
    body = ['"Alpha, North",1,7.5,7.6,7.4,1.1,1.2,0.5,0.1,0.2,0.3,0.4',
            '"Say ""B""",2,,NA,7.0,1,1,1,1,1,1,1',
            '"Say ""B""",2,,NA,7.0,1,1,1,1,1,1,1']
    files = {"s/b.csv": [header] + body[:2], "s/a.csv": [header, body[2]]}
    write_line_table(spark, str(tmp_path), "survey_lines", files)
    folder = str(tmp_path)

    def parse(line):
        cells = [None if c == "" else c for c in next(csv.reader([line]))]
        return tuple((cells + [None] * 12)[:12])

    all_rows = sorted((parse(v) for lines in files.values() for v in lines), key=str)
    got = sorted((tuple(r) for r in survey.scan_survey_csv_sql(
        spark, folder, os.path.join(folder, "csv")).collect()), key=str)
    assert got == all_rows
    first = [tuple(r) for r in survey.survey_first_row(spark, folder).collect()]
    assert first == [parse(header)]
    dropped = sorted((tuple(r) for r in survey.survey_drop_header_row(spark, folder).collect()),
                     key=str)
    assert dropped == sorted((parse(v) for v in body), key=str)
