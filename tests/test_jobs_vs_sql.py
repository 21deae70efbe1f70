"""Every job with expected-result SQL returns the same rows as that SQL.

Jobs are found by name: a function ``job`` in a plans module is compared
with the module constant ``JOB_SQL``.  Both run over the sf0.01 tables and
over the ``odd`` tables, which add NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect
import os

import pytest

from eventweave.plans import audit, cleaning, counts, enrichment, layout, maintenance, revenue, timelines, usage
from tests.conftest import assert_matches_sql, data_root, duck

MODULES = (audit, cleaning, counts, enrichment, layout, maintenance, revenue, timelines, usage)


def jobs_with_sql():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None:
                found.append(pytest.param(fn, sql, id=name))
    return found


JOBS = jobs_with_sql()


def test_every_plan_job_has_a_check():
    assert len(JOBS) >= 50


def _dirs():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    return out


@pytest.fixture(scope="module", params=_dirs(), ids=os.path.basename)
def tables(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("job, sql", JOBS)
def test_job_matches_sql(spark, tables, job, sql):
    data_dir, con = tables
    assert_matches_sql(job(spark, data_dir), con, sql)
