"""Writers produce the exact bytes a reader of the output expects."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tally.sinks.text import (
    read_pairs,
    tuple_line,
    write_lines,
    write_pairs,
    write_routed,
    write_tsv,
)
from tally.sources.lines import read_line_files, scan_text, write_line_files


def _text_of(folder: str) -> str:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


def test_tsv_is_unquoted_and_nulls_are_empty(spark, tmp_path):
    df = spark.createDataFrame([('"q', 1, None), ("a\tb", None, "x")], "k string, n long, v string")
    out = str(tmp_path / "tsv")
    write_tsv(df.orderBy("k"), ["k", "n", "v"], out)
    assert _text_of(out) == '"q\t1\t\na\tb\t\tx\n'


def test_tuple_lines_and_order(spark, tmp_path):
    df = spark.createDataFrame([(5, 12), (10, 3), (1, 53)], "wins int, n long")
    out = str(tmp_path / "tuples")
    write_lines(df.orderBy(F.col("wins").desc()), tuple_line("wins", "n"), out)
    assert _text_of(out) == "(10,3)\n(5,12)\n(1,53)\n"


def test_overwrite_replaces_earlier_output(spark, tmp_path):
    out = str(tmp_path / "again")
    write_lines(spark.createDataFrame([("old",)], "l string"), "l", out)
    write_lines(spark.createDataFrame([("new",)], "l string"), "l", out)
    assert _text_of(out) == "new\n"


def test_routed_folders_and_pairs(spark, tmp_path):
    df = spark.createDataFrame([("apple", 2, 0), ("zebra", 1, 1)], "w string, n long, b int")
    out = str(tmp_path / "routed")
    write_routed(df, "b", ["w", "n"], out)
    assert _text_of(os.path.join(out, "b=0")) == "apple\t2\n"
    assert _text_of(os.path.join(out, "b=1")) == "zebra\t1\n"
    pairs = str(tmp_path / "pairs")
    write_pairs(df, "w", "n", pairs)
    assert sorted(tuple(r) for r in read_pairs(spark, pairs).collect()) == [("apple", 2),
                                                                            ("zebra", 1)]


def test_line_files_round_trip_exactly(spark, tmp_path):
    # Made-up lines with tabs, a vertical tab, a form feed, emoji and an empty line.
    rows = [("dir/a b.txt", 0, "x\ty"), ("dir/a b.txt", 4, ""), ("dir/a b.txt", 5, "\x0b\x0c"),
            ("c=d.txt", 0, "\U0001F600 é"), ("c=d.txt", 9, "x" * 30000)]
    lines = spark.createDataFrame(rows, "path string, offset long, value string")
    folder = str(tmp_path / "files")
    write_line_files(lines, folder)
    got = sorted(tuple(r) for r in read_line_files(spark, folder).collect())
    assert got == sorted((p, v) for p, _, v in rows)
    scanned = scan_text(spark, folder).collect()
    assert sorted(r.value for r in scanned) == sorted(v for _, _, v in rows)


def test_line_files_one_file_per_path_and_chunks_for_large_ones(spark, tmp_path):
    rows = [(f"p{i % 5}.txt", (i // 5) * 10, f"line {i}") for i in range(200)]
    lines = spark.createDataFrame(rows, "path string, offset long, value string")
    whole = str(tmp_path / "whole")
    write_line_files(lines, whole)
    for i in range(5):
        parts = glob.glob(os.path.join(whole, f"path=p{i}.txt", "part-*"))
        assert len(parts) == 1
        expected = "".join(f"line {j}\n" for j in range(i, 200, 5))
        assert open(parts[0], encoding="utf-8").read() == expected
    chunked = str(tmp_path / "chunked")
    # With coalescing on, AQE would merge the tiny chunk partitions into one task.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_line_files(lines, chunked, chunk_bytes=100)
    finally:
        spark.conf.set(key, before)
    parts = glob.glob(os.path.join(chunked, "path=p0.txt", "part-*"))
    assert len(parts) > 1
    assert sorted(tuple(r) for r in read_line_files(spark, chunked).collect()) == sorted(
        (p, v) for p, _, v in rows)


def test_text_lines_from_disk_keep_file_order_across_splits(spark, tmp_path):
    from tally.sources.headed import file_headers
    from tally.sources.lines import scan_text_lines

    folder = tmp_path / "disk"
    (folder / "sub").mkdir(parents=True)
    files = {"a.txt": [f"a line {i}" for i in range(60)],
             "sub/b.txt": ["x,y"] + [f"b {i}" for i in range(25)] + ["", "end"]}
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64")  # many small splits per file
    try:
        rows = scan_text_lines(spark, str(folder)).collect()
        headers = {r.path.split("/disk/")[1]: r.header
                   for r in file_headers(scan_text_lines(spark, str(folder))).collect()}
    finally:
        spark.conf.set(key, before)
    for name, lines in files.items():
        mine = sorted((r.offset, r.value) for r in rows if r.path.endswith("/disk/" + name))
        assert [v for _, v in mine] == lines
        assert len({o for o, _ in mine}) == len(lines)
        # Later splits start deeper in the file, so the keys jump past the count.
        assert mine[-1][0] >= len(lines)
    assert headers == {"a.txt": "a line 0", "sub/b.txt": "x,y"}
