"""Every job with reference SQL returns the same rows as that SQL, on real and odd tables."""

from __future__ import annotations

import pytest

from tenderclock import jobs
from tenderclock.reference_sql import reference_sql, reference_sql_names
from tests.conftest import data_dir
from tests.support import assert_same_rows, duckdb_over

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, duckdb_over(path), reference_sql(name))
