"""Every job with reference SQL returns exactly what the SQL returns, on the
regular lake and on the lake with nulls, repeated rows and repeated keys."""

import os

import pytest

from tests.compare import canonical, duckdb_rows, spark_rows
from tests.conftest import data_dir
from tillroll import jobs
from tillroll.sql import reference_sql

CASES = sorted(reference_sql().items())


LAKES = os.environ.get("TEST_LAKES", "sf0.001,odd").split(",")


@pytest.mark.parametrize("lake", LAKES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, lake, name, sql):
    folder = f"{data_dir()}/{lake}"
    got = canonical(spark_rows(getattr(jobs, name)(spark, folder)))
    want = canonical(duckdb_rows(folder, sql))
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{name}: {g} != {w}"
