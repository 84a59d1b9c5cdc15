"""Column expressions agree with plain-Python definitions on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.text import (
    after_first,
    before_first,
    java_split,
    raw_field,
    raw_field_count,
    space_tokens,
    tokens,
    utf16_length,
)

# Characters that matter to the expressions: delimiters, commas, tabs, a
# vertical tab, quotes, accents, CJK and characters above U+FFFF.
ALPHABET = st.sampled_from(list(" ,\t\n\r\f\x0b\"'#ab.Zé中") + ["\U0001F600", "\U00010348"])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=40)


def split_like_java(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _evaluate(spark, values, **exprs):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return df.select(*[e.alias(k) for k, e in exprs.items()]).collect()


@settings(max_examples=15, deadline=None, derandomize=True)
@given(LINES)
def test_splits_and_fields(spark, values):
    rows = _evaluate(spark, values, comma=java_split("v", ","), space=java_split("v", " "),
                     nfields=raw_field_count("v"), third=raw_field("v", 3))
    for v, r in zip(values, rows):
        fields = split_like_java(v, ",")
        assert r.comma == fields
        assert r.space == split_like_java(v, " ")
        assert r.nfields == len(fields)
        if len(fields) >= 3:
            assert r.third == fields[2]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(LINES)
def test_tokens_and_lengths(spark, values):
    rows = _evaluate(spark, values, tok=tokens("v"), sp=space_tokens("v"), u16=utf16_length("v"),
                     head=before_first("v", "\t"), rest=after_first("v", "\t", F.lit("")))
    for v, r in zip(values, rows):
        assert r.tok == re.findall(r"[^ \t\n\r\f]+", v)
        assert r.sp == [t for t in v.split(" ") if t]
        assert r.u16 == len(v.encode("utf-16-le")) // 2
        head, _, rest = v.partition("\t")
        assert (r.head, r.rest) == (head, rest)


WORDS = st.sampled_from(["cat", "Cat", "dog", "cat.", " cat", "", "x"])


@st.composite
def headed_files(draw):
    files = {}
    for i in range(draw(st.integers(1, 4))):
        header = ",".join(draw(st.lists(WORDS, min_size=1, max_size=4)))
        if header == "":
            header = "cat"
        if draw(st.booleans()):
            header += "\textra,dog"
        body = []
        for _ in range(draw(st.integers(0, 4))):
            line = " ".join(draw(st.lists(WORDS, max_size=6)))
            if draw(st.booleans()):
                line += "\tdog cat"
            body.append(line)
        files[f"v/{i}.txt"] = [header] + body
    return files


def vocabulary_count_by_hand(files):
    counts: dict = {}
    for lines in files.values():
        vocabulary = {w for w in lines[0].split("\t")[0].split(",") if w}
        for line in lines[1:]:
            for token in line.split("\t")[0].split(" "):
                if token and token in vocabulary:
                    counts[token] = counts.get(token, 0) + 1
    return sorted(counts.items(), key=lambda kv: kv[0].encode())


@settings(max_examples=6, deadline=None, derandomize=True)
@given(headed_files())
def test_vocabulary_count_matches_a_direct_count(spark, tmp_path_factory, files):
    from tables import write_line_table
    from tally.plans import headed

    folder = str(tmp_path_factory.mktemp("headed"))
    write_line_table(spark, folder, "headed_lines", files)
    got = [tuple(r) for r in headed.headed_vocabulary_count(spark, folder).collect()]
    assert got == vocabulary_count_by_hand(files)
    kept = headed.headed_tokens_in_vocabulary(spark, folder).count()
    assert kept == sum(n for _, n in got)
