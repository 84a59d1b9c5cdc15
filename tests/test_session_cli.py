"""Session sizing and the command line."""

from __future__ import annotations

import os

from tally.__main__ import list_jobs, main
from tally.session import conf_for_input, work_path


def test_conf_for_input_gives_every_task_the_same_share():
    small = conf_for_input(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "1"
    large = conf_for_input(100 * 1024 ** 4)
    assert large["spark.sql.shuffle.partitions"] == "409600"
    mid = conf_for_input(1024 ** 4)
    assert mid["spark.sql.shuffle.partitions"] == "4096"


def test_work_paths_are_fresh(spark):
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and "/tally-work/x-" in a


def test_jobs_are_listed_with_summaries():
    jobs = dict(list_jobs())
    assert "roster.players_by_titles_histogram" in jobs
    assert "corpus.corpus_word_count" in jobs
    assert all(summary for summary in jobs.values())


def test_write_command(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["write", "roster.players_per_title_count", "--tables",
          os.path.join(data_root, "sf0.01"), "--out", out])
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and all(len(line.split("\t")) == 2 for line in lines)


def test_job_parameters_from_the_command_line(spark, data_root, tmp_path):
    from tally.__main__ import job_arguments

    assert job_arguments(["pattern=th[a-z]", "k=5"]) == {"pattern": "th[a-z]", "k": 5}
    out = str(tmp_path / "top")
    main(["write", "corpus.top_tokens", "--tables", os.path.join(data_root, "sf0.01"),
          "--out", out, "--set", "k=3"])
    assert len(spark.read.text(out).collect()) == 3
