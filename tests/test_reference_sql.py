"""Each job with a plain-SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from jobmart import jobs
from jobmart.reference_sql import BY_JOB
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    got = getattr(jobs, name)(spark, tables)
    expected = duck(tables).execute(BY_JOB[name]).fetchall()
    assert_same_rows(got.collect(), expected, f"{name}@{folder}")
