"""Approximate results must stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from cohortwise.queries import profiles
from cohortwise.queries.statements import build_statement
from tests import awkward
from tests.builders import cohort_row, write_tables
from tests.comparison import as_tuples, connect_duckdb


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory):
    """Write test tables, including a sample and a gene large enough to force sketch compression."""
    values = np.random.default_rng(1).lognormal(size=60_000)
    wide_rows = [
        cohort_row("WIDE", "W", f"G{i}", value) for i, value in enumerate(values)
    ]
    tall_rows = [
        cohort_row("TALL", f"S{i}", "G", value) for i, value in enumerate(values)
    ]
    rows_by_table = {
        "stored_cohort": awkward.tables()["stored_cohort"] + wide_rows + tall_rows
    }
    return write_tables(
        tmp_path_factory.mktemp("estimates"), rows_by_table, data_dir / "sf0.01"
    )


def query_exact_results(tables_dir: str, query: str, n_keys: int) -> dict:
    with connect_duckdb(tables_dir) as conn:
        return {row[:n_keys]: row[n_keys:] for row in conn.sql(query).fetchall()}


def pair_with_exact_results(estimates_df, exact_results: dict, n_keys: int) -> list:
    rows = as_tuples(estimates_df)
    assert len(rows) == len(exact_results)
    return [(row[n_keys:], exact_results[row[:n_keys]]) for row in rows]


def is_near_count(estimate: int, true: int) -> bool:
    return abs(estimate - true) <= max(2, 0.05 * true)


def is_near_quantile(
    estimate: float, sorted_values: list[float], probability: float
) -> bool:
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    target_rank = probability * len(sorted_values)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def test_approx_sample_summary_is_within_tolerance(spark, folder):
    query = """
        SELECT dataset_accession, sample_id, response_label, count(DISTINCT gene_id),
               list(expression ORDER BY expression) FILTER (isfinite(expression))
        FROM stored_cohort WHERE sample_id IS NOT NULL AND response_label IS NOT NULL
        GROUP BY ALL"""
    result_pairs = pair_with_exact_results(
        profiles.approx_sample_summary(spark, folder),
        query_exact_results(folder, query, 3),
        3,
    )
    for (n, mean, median, approx_gene_count), (
        exact_gene_count,
        values,
    ) in result_pairs:
        assert is_near_count(approx_gene_count, exact_gene_count)
        if values:
            assert (n, mean) == (len(values), pytest.approx(np.mean(values)))
            assert is_near_quantile(median, values, 0.5)
        else:
            assert (n, mean, median) == (0, None, None)


def test_approx_gene_quartiles_are_within_tolerance(spark, folder):
    query = f"""
        SELECT gene_id, response_label, list(log2_expression ORDER BY log2_expression)
        FROM ({build_statement("curated_scan")}) GROUP BY ALL"""
    result_pairs = pair_with_exact_results(
        profiles.approx_gene_quartiles(spark, folder),
        query_exact_results(folder, query, 2),
        2,
    )
    for (n, min_value, *quartiles, max_value), (log_values,) in result_pairs:
        assert (n, min_value, max_value) == pytest.approx(
            (len(log_values), log_values[0], log_values[-1])
        )
        assert quartiles == sorted(quartiles)
        assert all(
            is_near_quantile(q, log_values, p)
            for q, p in zip(quartiles, (0.25, 0.5, 0.75))
        )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    query = """
        SELECT dataset_accession, count(*), count(DISTINCT sample_id), count(DISTINCT gene_id),
               count(DISTINCT sample_id || chr(1) || gene_id)
        FROM stored_cohort GROUP BY ROLLUP (dataset_accession)"""
    result_pairs = pair_with_exact_results(
        profiles.approx_distinct_counts(spark, folder),
        query_exact_results(folder, query, 1),
        1,
    )
    for (row_count, *approx_counts), (exact_row_count, *exact_counts) in result_pairs:
        assert row_count == exact_row_count
        assert all(map(is_near_count, approx_counts, exact_counts))
