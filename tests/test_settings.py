"""Settings cut at any place, against a plain-Python reading of whole files."""

from __future__ import annotations

import random
import re

import pytest

from tables import write_line_table
from tally.plans.settings import config_settings, with_conflicts


def _expected(files: dict[str, list[str]]) -> list[tuple]:
    found = []
    for path, lines in files.items():
        text = re.sub(r"(?s)<!--.*?(-->|\Z)", "", "\n".join(lines))
        position = 0
        for body in re.findall(r"(?s)<property>(.*?)</property>", text):
            name, value = (re.search(rf"(?s)<{x}>(.*?)</{x}>", body) for x in ("name", "value"))
            if name:
                read = [x.group(1).strip() if x else "" for x in (name, value)]
                for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
                    read = [x.replace(entity, character) for x in read]
                found.append((path, position, *read))
                position += 1
    return sorted((p, i, n, v, any(n == m and p != q and v != w for q, _, m, w in found)) for p, i, n, v in found)


@pytest.mark.parametrize("chunk_bytes", [1, 37, 300, 10 ** 9])
def test_settings_over_many_lines_and_chunks(spark, scratch, chunk_bytes):
    # Files made up for the test, line breaks and comments at random places.
    chance, files = random.Random(chunk_bytes), {}
    parts = ["<property>", "</property>", "<name>", "a", "</name>", "<value>", " x &amp;lt; ", "</value>", "<!--", "-->",
             "<property> <name>b</name>", "<value>1</value></property>", "<property><value>2</value></property>",
             "<property><name> a\t</name><value>&lt;1&gt;</value></property>", "é\x0b", ""]
    for i in range(12):
        text = "".join(chance.choice(parts) + chance.choice(["", "", "\n"]) for _ in range(120))
        files[f"f{i}"] = text.split("\n")
    files["open"] = ["<property><name>c</name>", "</property>", "<property>", "<name>never closed</name>"]
    files["none"] = ["no settings", ""]
    write_line_table(spark, scratch, "corpus_lines", files)
    found = config_settings(spark, scratch, chunk_bytes)
    assert found.columns == ["path", "position", "name", "value", "conflict"]
    assert sorted(map(tuple, found.collect())) == _expected(files)


def test_settings_of_no_files(spark, scratch):
    write_line_table(spark, scratch, "corpus_lines", {})
    assert config_settings(spark, scratch).collect() == []


def test_conflicts_in_every_small_case(spark):
    # A name for each way in which three files can give it any of three values.
    pairs = [(path, value) for path in "pqr" for value in ("", "1", "2")]
    rows = [(f"name{case}", path, value) for case in range(2 ** len(pairs))
            for i, (path, value) in enumerate(pairs) if case >> i & 1]
    values = {}
    for name, path, value in rows:
        values.setdefault(name, []).append((path, value))
    settings = spark.createDataFrame(rows + rows[::7], "name string, path string, value string")
    found = with_conflicts(settings, settings).select("name", "path", "value", "conflict").collect()
    assert sorted(map(tuple, found)) == sorted(
        (n, p, v, any(p != q and v != w for q, w in values[n])) for n, p, v in rows + rows[::7])


def test_lines_without_a_file_give_no_settings(spark, scratch):
    line = "<property><name>a</name><value>{}</value></property>"
    rows = [("f", 0, line.format(1)), ("f", 60, line.format(2)), (None, 0, line.format(3))]
    spark.createDataFrame(rows, "path string, offset bigint, value string").write.parquet(f"{scratch}/corpus_lines.parquet")
    assert sorted(map(tuple, config_settings(spark, scratch).collect())) == [("f", 0, "a", "1", False), ("f", 1, "a", "2", False)]


def test_files_are_read_for_settings_once(spark, scratch):
    write_line_table(spark, scratch, "corpus_lines", {"f": ["<property><name>a</name></property>"]})
    found = config_settings(spark, scratch)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("FlatMapCoGroupsInArrow") == 1
