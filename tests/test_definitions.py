"""Check each job's output against its reference SQL definition, where one exists."""

from importlib.resources import files

import pytest

from tests.support import assert_matches_sql, run_checks_concurrently
from waylake.cli import all_jobs
from waylake.definitions import load_sql_definition

JOB_PACKAGES = {
    entry.name.removesuffix(".sql"): package
    for package in (
        "waylake.plans",
        "waylake.streaming",
        "waylake.quality",
        "waylake.analytics",
    )
    for entry in sorted(files(package).joinpath("sql").iterdir())
}
# Ties may round either way when coordinates are rounded to six decimal places.
TOLERANCES = dict.fromkeys(["track_build", "track_plain_export"], 1.01e-6)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check_job(name):
        result_df = all_jobs()[name](spark, data_dir)
        query = load_sql_definition(JOB_PACKAGES[name], name)
        assert_matches_sql(result_df, data_dir, query, TOLERANCES.get(name, 1e-7))

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", JOB_PACKAGES)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
