"""Column expressions on small rows built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from tally.functions.text import (
    after_first,
    before_first,
    csv_fields,
    java_split,
    raw_fields,
    regex_matches,
    space_tokens,
    tokens,
    utf16_length,
)


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_java_split_drops_trailing_empties_only(spark):
    got = _one(spark, java_split("v", ","), ["", ",,,", "a,b,,", ",a", "a", None, "a,,b"])
    assert got == [[""], [], ["a", "b"], ["", "a"], ["a"], None, ["a", "", "b"]]


def test_java_split_on_space_and_meta_characters(spark):
    assert _one(spark, java_split("v", " "), ["  ", " a  b "]) == [[], ["", "a", "", "b"]]
    assert _one(spark, java_split("v", "|"), ["a|b||"]) == [["a", "b"]]


def test_raw_field_count_of_quoted_name(spark):
    # A quoted name holding a comma adds one raw field.
    got = _one(spark, F.size(raw_fields("v")), ['"Last, First",club,x'])
    assert got == [4]


def test_tokens_keep_vertical_tab_and_punctuation(spark):
    got = _one(spark, tokens("v"), ["a\tb  A b.", "c\x0bd", "", " \t\f\r ", "<x>'q'"])
    assert got == [["a", "b", "A", "b."], ["c\x0bd"], [], [], ["<x>'q'"]]


def test_space_tokens_split_only_at_spaces(spark):
    assert _one(spark, space_tokens("v"), ["a  b\tc ", ""]) == [["a", "b\tc"], []]


def test_utf16_length_counts_supplementary_twice(spark):
    got = _one(spark, utf16_length("v"), ["a\U0001F600", "", "é中", None])
    assert got == [3, 0, 2, None]


def test_before_and_after_first(spark):
    rows = _one(spark, F.struct(before_first("v", "\t").alias("k"),
                                after_first("v", "\t", F.lit("")).alias("r")),
                ["k\tv\tw", "plain", "\t"])
    assert [tuple(r) for r in rows] == [("k", "v\tw"), ("plain", ""), ("", "")]


def test_regex_matches_are_non_overlapping(spark):
    got = _one(spark, regex_matches("v", "prop"), ["<property>propprop", "Prop", ""])
    assert got == [["prop", "prop", "prop"], [], []]


def test_csv_fields_quotes_and_nulls(spark):
    rows = _one(spark, csv_fields("v", ["a", "b", "c"]),
                ['"Last, First",,x', '"say ""hi""",NA', "1,2,3,4"])
    assert [tuple(r) for r in rows] == [("Last, First", None, "x"), ('say "hi"', "NA", None),
                                        ("1", "2", "3")]


def test_field_count_and_pick_agree_with_the_split(spark):
    from tally.functions.text import raw_field, raw_field_count

    values = ["", ",,,", "a,b,,", ",a", "a", "a,,b", "x,y,z,,", '"L, F",b,c']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(F.size(raw_fields("v")).alias("n"), raw_field_count("v").alias("m"),
                     raw_fields("v").alias("arr"), raw_field("v", 2).alias("second")).collect()
    for r in rows:
        assert r.n == r.m
        if r.n >= 2:
            assert r.second == r.arr[1]
