"""Each job with SQL beside it returns exactly the rows that SQL states (DuckDB, same files)."""

import importlib
import os
from importlib.resources import files

import pytest

from tests.compare import data_dir, diff_rows, duck

PACKAGES = {
    "tablewright.plans.rentals": "tablewright.plans.rentals.jobs",
    "tablewright.plans.workforce": "tablewright.plans.workforce.jobs",
    "tablewright.plans.layoffs": "tablewright.plans.layoffs.jobs",
    "tablewright.plans.heart": "tablewright.plans.heart.jobs",
    "tablewright.streaming": "tablewright.streaming.runners",
}
SCALES = os.environ.get("ORACLE_SCALES", "sf0.001,odd").split(",")


def _cases():
    for pkg, jobs in PACKAGES.items():
        for entry in files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                yield pkg, jobs, entry.name[:-4]


CASES = sorted(_cases())


def test_every_sql_has_a_job():
    for _, jobs, name in CASES:
        assert hasattr(importlib.import_module(jobs), name), name


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("pkg,jobs,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, pkg, jobs, name, scale):
    base = data_dir(scale)
    job = getattr(importlib.import_module(jobs), name)
    sql = files(pkg).joinpath(f"{name}.sql").read_text()
    df = job(spark, base)
    got = [tuple(r) for r in df.collect()]
    con = duck(base)
    want = con.execute(sql).fetchall()
    assert df.columns == [d[0] for d in con.description]
    problem = diff_rows(got, want)
    assert problem is None, problem
