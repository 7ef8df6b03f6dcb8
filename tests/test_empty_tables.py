"""Tests that every query handles empty input tables."""

import pytest

from cohortwise.queries.catalog import named_queries
from tests.builders import write_tables
from tests.comparison import assert_same_rows

EXPECTED_ON_EMPTY_INPUT = {
    "cohort_overview": [(None, 0, 0, 0)],
    "approx_distinct_counts": [(None, 0, 0, 0, 0)],
    "run_model_tests": [
        ("staged", "gene_id", "not_null", 0, True),
        ("staged", "sample_id", "not_null", 0, True),
        ("staged", "response_label", "accepted_values", 0, True),
        ("log", "log2_expression", "not_null", 0, True),
        ("mart", "gene_id", "not_null", 0, True),
        ("mart", "abs_mean_diff", "not_null", 0, True),
    ],
}


@pytest.fixture(scope="module")
def results(run_ahead, tmp_path_factory):
    return run_ahead(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_empty_input(results, name):
    assert_same_rows(results[name].result(), EXPECTED_ON_EMPTY_INPUT.get(name, []))
