"""Check that each job with an exact expected result returns the same rows as its reference SQL statement."""

import pytest

from spendstrata.jobs import jobs
from spendstrata.statements import load_sql_statements
from tests.compare import assert_same_rows, run_sql

STATEMENTS = load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(STATEMENTS[name], data_dir)
    assert expected.num_rows
    assert_same_rows(jobs()[name](spark, data_dir), expected)
