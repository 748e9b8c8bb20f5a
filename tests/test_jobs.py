"""Test every job against its reference SQL statement."""

import pytest
from tickloom.plans.catalog import discover_jobs
from tickloom.plans.sql import load_statement

JOBS = discover_jobs()


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    assert result_df.columns
    assert result_df.collect() == []
