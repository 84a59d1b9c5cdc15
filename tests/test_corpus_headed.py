"""Corpus and vocabulary-headed jobs on small hand-built files."""

from __future__ import annotations

import math
import os

import pytest

from tables import write_line_table
from tally.plans import corpus, headed


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def corpus_tables(spark, tmp_path):
    files = {
        "c/a.xml": ["<property>The the the,</property>", "", "a\tb  A b.", 'say "q" \x0b x'],
        "c/b.txt": ["propprop Prop PROP", "emoji \U0001F600 é", "the"],
    }
    write_line_table(spark, str(tmp_path), "corpus_lines", files)
    return str(tmp_path)


def test_word_count_keeps_case_and_byte_order(spark, corpus_tables):
    got = rows(corpus.corpus_word_count(spark, corpus_tables))
    words = [w for w, _ in got]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    counts = dict(got)
    assert counts["the"] == 2 and counts["<property>The"] == 1 and counts["the,</property>"] == 1
    assert counts['"q"'] == 1 and counts["\x0b"] == 1


def test_grep_counts_matches_not_lines(spark, corpus_tables):
    assert rows(corpus.corpus_grep_count(spark, corpus_tables)) == [(4, "prop")]


def test_keywords_count_files_not_lines_and_read_the_corpus_once(spark, tmp_path):
    lines = [("f", 0, "Rare rare common <b>common</b>"), ("f", 40, "rare"), ("g", 0, "common, shared"), ("g", 9, None),
             ("h", 0, "SHARED <shared> common"), ("h", 30, ""), ("h", 31, "7")]
    spark.createDataFrame(lines, "path string, offset bigint, value string").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    found = corpus.corpus_file_keywords(spark, str(tmp_path))
    shared = round(math.log(3 / 2), 6)
    assert sorted(rows(found)) == [("f", 1, "rare", 3, round(3 * math.log(3), 6)),
                                   ("g", 1, "shared", 1, shared), ("h", 1, "shared", 1, shared)]
    plan = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Generate explode") == 1


def test_tags_and_regex_matches(spark, corpus_tables):
    assert rows(corpus.corpus_tag_counts(spark, corpus_tables)) == [(1, "</property>"),
                                                                   (1, "<property>")]
    matches = rows(corpus.corpus_regex_matches(spark, corpus_tables))
    assert sorted((m[2], m[3]) for m in matches) == [(0, "<property>"), (1, "</property>")]


def test_lengths_count_utf16_units(spark, corpus_tables):
    total = rows(corpus.corpus_total_length(spark, corpus_tables))[0][0]
    lengths = rows(corpus.corpus_line_lengths(spark, corpus_tables))
    assert total == sum(n for *_, n in lengths)
    assert dict(((p, o), n) for p, o, n in lengths)[("c/b.txt", 19)] == len("emoji  é") + 2


def test_top_tokens_and_positions(spark, corpus_tables):
    top = rows(corpus.top_tokens(spark, corpus_tables, k=2))
    # Ties go by bytes: a vertical tab (0x0B) sorts before a quote (0x22).
    assert top == [(1, "the", 2), (2, "\x0b", 1)]
    ordered = rows(corpus.words_by_length_then_key(spark, corpus_tables))
    assert [p for p, _, _ in sorted(ordered)] == list(range(1, len(ordered) + 1))
    by_pos = [w for _, w, _ in sorted(ordered)]
    assert by_pos == sorted(by_pos, key=lambda w: (len(w.encode("utf-16-le")), w.encode()))


def test_routing_and_round_trips(spark, corpus_tables, tmp_path):
    counts = dict(rows(corpus.corpus_word_count(spark, corpus_tables)))
    routed = rows(corpus.route_words_by_initial(spark, corpus_tables, str(tmp_path / "r")))
    assert {w: n for w, n, _ in routed} == counts
    assert {w: b for w, _, b in routed}["A"] == 0 and {w: b for w, _, b in routed}['"q"'] == 1
    assert {"bucket=0", "bucket=1"} <= set(os.listdir(tmp_path / "r"))
    lines = rows(corpus.write_tsv_lines(spark, corpus_tables, str(tmp_path / "w")))
    assert sorted(line for (line,) in lines) == sorted(f"{w}\t{n}" for w, n in counts.items())


def test_rerun_replaces_earlier_output(spark, corpus_tables, tmp_path):
    out = tmp_path / "out"
    out.mkdir()
    (out / "stale.txt").write_text("left over\n")
    lines = rows(corpus.rerun_overwrite_output(spark, corpus_tables, str(out)))
    counts = rows(corpus.corpus_word_count(spark, corpus_tables))
    assert sorted(line for (line,) in lines) == sorted(f"{w}\t{n}" for w, n in counts)


def test_scan_text_round_trip(spark, corpus_tables, tmp_path):
    got = sorted(rows(corpus.scan_corpus_text(spark, corpus_tables, str(tmp_path / "t"))))
    expected = sorted((p, v) for p, _, v in spark.read.parquet(
        os.path.join(corpus_tables, "corpus_lines.parquet")).collect())
    assert got == expected


@pytest.fixture
def headed_tables(spark, tmp_path):
    files = {
        "v/1.txt": ["x,y", "x z x"],
        "v/2.txt": ["z,z", "x z\tz"],
        "v/3.txt": ["cat, dog,Cat,\textra", "cat cat. Cat  dog ", " dog cat"],
        "v/4.txt": ["only,header"],
        "v/5.txt": ["solo", "solo"],
    }
    write_line_table(spark, str(tmp_path), "headed_lines", files)
    return str(tmp_path)


def test_vocabulary_is_per_file(spark, headed_tables):
    got = rows(headed.headed_vocabulary_count(spark, headed_tables))
    assert got == [("Cat", 1), ("cat", 2), ("solo", 1), ("x", 2), ("z", 1)]


def test_vocabulary_tokens_and_headers(spark, headed_tables):
    words = sorted(rows(headed.file_header_words(spark, headed_tables)))
    assert ("v/3.txt", " dog") in words and ("v/2.txt", "z") in words
    assert len([w for w in words if w[0] == "v/2.txt"]) == 1
    kept = sorted(rows(headed.headed_tokens_in_vocabulary(spark, headed_tables)))
    assert ("v/3.txt", 20, 2, "Cat") in kept
    body = rows(headed.file_body_lines(spark, headed_tables))
    assert len(body) == 5 and not any(p == "v/4.txt" for p, _, _ in body)


def test_space_tokens_positions(spark, headed_tables):
    got = [r for r in rows(headed.headed_space_tokens(spark, headed_tables)) if r[0] == "v/3.txt"]
    assert sorted(got)[:4] == [("v/3.txt", 20, 0, "cat"), ("v/3.txt", 20, 1, "cat."),
                               ("v/3.txt", 20, 2, "Cat"), ("v/3.txt", 20, 3, "dog")]


def test_split_key_value(spark, headed_tables):
    got = {(p, o): (k, v) for p, o, k, v in rows(headed.split_key_value(spark, headed_tables))}
    assert got[("v/2.txt", 4)] == ("x z", "z") and got[("v/1.txt", 0)] == ("x,y", "")


def test_empty_header_line_fails(spark, tmp_path):
    write_line_table(spark, str(tmp_path), "headed_lines", {"v/e.txt": ["", "a b"]})
    with pytest.raises(Exception):
        headed.headed_vocabulary_count(spark, str(tmp_path)).collect()


def test_headers_without_broadcast_give_the_same_result(spark, headed_tables):
    from tally.sources.headed import body_lines, file_headers
    from tally.sources.lines import load_lines

    lines = load_lines(spark, headed_tables, "headed_lines")
    assert sorted(rows(file_headers(lines, 0))) == sorted(rows(file_headers(lines)))
    assert sorted(rows(body_lines(lines, 0))) == sorted(rows(body_lines(lines)))
