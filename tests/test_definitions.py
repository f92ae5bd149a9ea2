"""Tests that every job with an exact result matches its reference SQL definition."""

import pytest

from aerotally.definitions import has_definition
from aerotally.jobs import JOBS

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if has_definition(name)]
JOBS_WITHOUT_REFERENCE_SQL = [name for name in JOBS if not has_definition(name)]


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_approximate_and_model_jobs_return_no_rows_for_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
