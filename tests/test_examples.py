"""Check job output against the hand-computed expected rows in ``tests/examples``."""

import pytest

from tests.examples import audits, reports, stages
from tests.support import assert_same_rows, run_checks_concurrently, write_tables
from waylake.cli import all_jobs

EXAMPLES = stages.EXAMPLES | audits.EXAMPLES | reports.EXAMPLES


@pytest.fixture(scope="module")
def worked(request, spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("examples")

    def check_job(name):
        example = EXAMPLES[name]
        result_df = all_jobs()[name](
            spark, write_tables(tmp_dir / name, **example.tables)
        )
        assert_same_rows(
            result_df.select(example.columns.split()), example.rows, tolerance=1e-6
        )

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_example_output(worked, name):
    worked[name].result()
