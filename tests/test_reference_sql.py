"""Every job with reference SQL agrees with it on the sf0.01 and odd tables."""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same

MODULES = ["roster", "corpus", "headed", "messages", "hashtags", "custom"]


def _pairs():
    out = []
    for mod in MODULES:
        sql_module = importlib.import_module(f"tally.plans.{mod}_sql")
        for const in sorted(dir(sql_module)):
            if const.endswith("_SQL"):
                out.append((mod, const[:-4].lower(), getattr(sql_module, const)))
    return out


PAIRS = _pairs()


def test_every_constant_names_a_job():
    for mod, job, _ in PAIRS:
        plans = importlib.import_module(f"tally.plans.{mod}")
        assert hasattr(plans, job), job


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, folder, mod, job, sql):
    import os

    tables = os.path.join(data_root, folder)
    plans = importlib.import_module(f"tally.plans.{mod}")
    assert_same(getattr(plans, job)(spark, tables), tables, sql)
