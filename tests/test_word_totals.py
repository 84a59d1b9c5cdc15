"""Saved word totals over several deliveries, and texts that start with U+FEFF."""

from __future__ import annotations

import os
import re
from collections import Counter

from tally.plans.word_totals import counted_files, update_word_totals, word_totals
from tally.sinks.text import read_routed, read_text_lines, write_routed, write_tsv
from tally.sources.csv import register_csv_folder
from tally.sources.lines import read_line_files, scan_text, scan_text_lines, write_line_files

MARK = "﻿"
# Texts made up for the test: a mark before a word, alone on a line, before a space and inside a text.
TEXTS = {"a b.txt": f"{MARK}one two\none", "b%20c.txt": f"{MARK}\ntwo\n", "é.txt": f"{MARK} x{MARK} {MARK}\x0b",
         "d/e.txt": "one\r\n\n tab\ttab", "empty.txt": "", "[p]{l}ain*.txt": "one"}


def _land(folder: str, names) -> None:
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(TEXTS[name])


def _counts(names) -> list[tuple]:
    words = [re.findall(r"[^ \t\n\r\f]+", TEXTS[name]) for name in names]
    n, files = Counter(w for found in words for w in found), Counter(w for found in words for w in {*found})
    return sorted((w, n[w], files[w]) for w in n)


def test_totals_of_two_deliveries_equal_one_count(spark, scratch):
    landing, store, names = f"{scratch}/landing", f"{scratch}/store", list(TEXTS)
    assert word_totals(spark, store).collect() == []
    _land(landing, names[:3])
    assert update_word_totals(spark, landing, store) == 3
    assert sorted(map(tuple, word_totals(spark, store).collect())) == _counts(names[:3])
    # A call that failed while it wrote leaves a state without a success marker.
    os.makedirs(f"{store}/state-0000000001-broken")
    _land(landing, names[3:])
    assert [update_word_totals(spark, landing, store) for _ in range(2)] == [3, 0]
    assert sorted(map(tuple, word_totals(spark, store).collect())) == _counts(names)
    assert counted_files(spark, store).count() == len(names)


def test_a_leading_mark_survives_every_reader(spark, scratch):
    _land(f"{scratch}/in", TEXTS)
    lines = sorted(x for text in TEXTS.values() for x in text.replace("\r\n", "\n").removesuffix("\n").split("\n") if text)
    assert sorted(r.value for r in scan_text(spark, f"{scratch}/in").collect()) == lines
    numbered = scan_text_lines(spark, f"{scratch}/in").orderBy("path", "offset").collect()
    assert [r.value for r in numbered if r.path.endswith("b.txt")] == [f"{MARK}one two", "one"]

    table = spark.createDataFrame([("p", 0, f"{MARK}a"), ("p", 9, "b"), ("q", 0, "c")], "path STRING, offset BIGINT, value STRING")
    write_line_files(table, f"{scratch}/files")
    assert sorted(map(tuple, read_line_files(spark, f"{scratch}/files").collect())) == [("p", "b"), ("p", f"{MARK}a"), ("q", "c")]
    words = spark.createDataFrame([(f"{MARK}w", 1, 0), ("v", 2, 1)], "word STRING, n INT, bucket INT").coalesce(1)
    write_tsv(words, ["word", "n"], f"{scratch}/tsv")
    assert sorted(r.line for r in read_text_lines(spark, f"{scratch}/tsv").collect()) == ["v\t2", f"{MARK}w\t1"]
    write_routed(words, "bucket", ["word", "n"], f"{scratch}/routed")
    assert sorted(map(tuple, read_routed(spark, f"{scratch}/routed").collect())) == [("v\t2", 1), (f"{MARK}w\t1", 0)]
    view = register_csv_folder(spark, f"{scratch}/files", "marked", 1)
    assert sorted(r[0] for r in spark.sql(f"SELECT _c0 FROM {view}").collect()) == ["b", "c", f"{MARK}a"]
