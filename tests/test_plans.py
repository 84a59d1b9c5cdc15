"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tally.plans import corpus, headed, roster, survey


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_lookup_join_broadcasts_and_scan_is_pruned(spark, tables):
    plan = plan_of(roster.players_by_titles_histogram(spark, tables))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "PushedFilters: [IsNotNull(value), Not(EqualTo(value,name,club" in plan
    # Records are counted per nationality before they meet the lookup.
    assert plan.index("partial_count") > plan.index("BroadcastHashJoin")


def test_word_count_combines_before_its_one_shuffle(spark, tables):
    plan = plan_of(corpus.corpus_word_count(spark, tables))
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "rangepartitioning" in plan


def test_csv_join_broadcasts_the_titles(spark, tables):
    plan = plan_of(roster.players_join_titles(spark, tables))
    assert "BroadcastHashJoin" in plan and "from_csv" in plan


def test_first_survey_row_needs_no_sort(spark, tables):
    plan = plan_of(survey.survey_drop_header_row(spark, tables))
    assert "rangepartitioning" not in plan
    assert "partial_min" in plan


def test_body_lines_use_a_broadcast_anti_join(spark, tables):
    plan = plan_of(headed.file_body_lines(spark, tables))
    assert "LeftAnti" in plan and "BroadcastHashJoin" in plan
    assert "SortAggregate" not in plan


@pytest.mark.parametrize("job", [
    roster.players_by_titles_histogram, roster.champion_country_report,
    roster.players_join_titles, corpus.corpus_word_count, corpus.corpus_tokens,
    headed.headed_vocabulary_count, survey.survey_drop_header_row,
])
def test_built_in_jobs_run_no_python(spark, tables, job):
    plan = plan_of(job(spark, tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsIn"):
        assert python_node not in plan


@pytest.mark.parametrize("job", [roster.title_rows_first_per_country,
                                 corpus.words_by_length_then_key])
def test_positions_use_no_row_number_over_the_rows(spark, tables, job):
    plan = plan_of(job(spark, tables))
    assert "row_number" not in plan
    assert "BroadcastHashJoin" in plan
