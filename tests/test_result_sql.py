"""Every job with a SQL statement of its result returns exactly what the SQL returns in DuckDB."""

import pytest

from hangar.plans import jobs
from hangar.plans.result_sql import result_sql
from tests.compare import diff, duck

NAMES = sorted(result_sql())


@pytest.fixture(scope="module")
def duckdbs(data_dir):
    return {folder: duck(f"{data_dir}/{folder}") for folder in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_result_sql(spark, data_dir, duckdbs, name, folder):
    root = f"{data_dir}/{folder}"
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdbs[folder].execute(result_sql()[name]).fetchall()
    extra, missing = diff(got, want)
    assert not extra and not missing, (name, extra[:3], missing[:3])
