"""Code paths for very large groups, forced here by low thresholds, must give the same results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from cohortwise.operators import pca
from cohortwise.operators.clustering import cluster_samples
from cohortwise.operators.coexpression import gene_modules
from cohortwise.operators.components import connected_components
from cohortwise.operators.differential import leave_one_out
from cohortwise.operators.layers import curated_logs
from cohortwise.operators.neighbors import (
    partition_samples,
    find_nearest_neighbors,
    find_local_neighbors,
    route_to_candidate_tiles,
)
from cohortwise.operators.ordering import number_rows
from cohortwise.operators.profiles import summarize_samples
from cohortwise.operators.quantiles import box_stats, exact_quantiles
from cohortwise.queries.statements import build_statement
from cohortwise.sources.tables import Tables
from tests.brute_force import Pca, check_clusters
from tests.builders import make_standardized
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def matrices():
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, 16)) * 3
    return {
        "structured": centroids[rng.integers(12, size=500)]
        + rng.normal(size=(500, 16)),
        "featureless": rng.normal(size=(300, 24)),
        "mostly_copies": np.vstack([np.ones((120, 6)), rng.normal(size=(60, 6))]),
        "all_copies": np.ones((70, 3)),
        "small": rng.normal(size=(9, 5)),
    }


@pytest.fixture(scope="module")
def standardized(spark, matrices):
    return make_standardized(spark, matrices)


@pytest.fixture(scope="module")
def models(matrices):
    return {
        study: Pca.fit(
            pd.DataFrame(matrix, index=[f"s{i:04}" for i in range(len(matrix))])
        )
        for study, matrix in matrices.items()
    }


def test_pca_with_multilevel_merge_matches_reference(standardized, models):
    actual = pca.fit(standardized, block_rows=10).select(
        "dataset_accession", "ratios", "axes"
    )
    expected = [
        (study, m.ratios.tolist(), m.axes.tolist()) for study, m in models.items()
    ]
    assert_same_rows(actual, expected)


def test_gene_modules_are_independent_of_block_size(standardized):
    expected = gene_modules(standardized, min_correlation=0.4)
    assert not expected.where(col("module_size") > 2).isEmpty()
    assert_same_rows(
        gene_modules(standardized, min_correlation=0.4, block_rows=32), expected
    )


def test_clusters_are_independent_of_block_size(standardized, models):
    actual = cluster_samples(standardized, block_rows=128).toArrow()
    assert_same_rows(actual, cluster_samples(standardized))
    assert set(actual["dataset_accession"].to_pylist()) == set(models)
    for study, study_pdf in actual.to_pandas().groupby("dataset_accession"):
        check_clusters(models[study], study_pdf)


@pytest.mark.parametrize("block_rows", [4, 32, 4096])
def test_nearest_neighbors_are_exact_at_any_block_size(
    standardized, models, block_rows
):
    expected = []
    for study, model in models.items():
        z_scores = model.z(model.matrix)
        for sample, vector in zip(z_scores.index, z_scores.to_numpy()):
            distances = (
                np.linalg.norm(z_scores.to_numpy() - vector, axis=1).round(9).tolist()
            )
            neighbors = sorted(
                pair for pair in zip(distances, z_scores.index) if pair[1] != sample
            )
            expected += [
                (study, sample, rank, s, d)
                for rank, (d, s) in enumerate(neighbors[:5], 1)
            ]
    assert_same_rows(
        find_nearest_neighbors(standardized, block_rows=block_rows), expected, 1e-8
    )


def test_neighbor_search_prunes_most_tiles_for_clustered_data(standardized):
    structured = standardized.where(col("dataset_accession") == "structured")
    samples_df, regions_df = partition_samples(structured.vectors, block_rows=32)
    candidates_df = route_to_candidate_tiles(
        samples_df, regions_df, find_local_neighbors(samples_df, 5), k=5, block_rows=32
    )
    n_tiles = regions_df.agg(F.sum("tiles")).first()[0]
    assert candidates_df.count() < 0.25 * n_tiles * samples_df.count()


def test_box_stats_with_distributed_ranking(spark, tables_dir, sql):
    log_expression_df = curated_logs(Tables(spark, tables_dir).cohort)
    group_keys = ["dataset_accession", "gene_id", "response_label"]
    actual = box_stats(
        log_expression_df, group_keys, col("log2_expression"), max_gathered=3
    )
    assert_same_rows(actual, sql.sql(build_statement("gene_box_stats")).fetchall())


def test_sample_summaries_with_distributed_ranking(spark, tables_dir, sql):
    actual = summarize_samples(Tables(spark, tables_dir).cohort, max_gathered=0)
    assert_same_rows(actual, sql.sql(build_statement("sample_summary")).fetchall())


def test_leave_one_out_without_collecting_gene_values(spark, tables_dir, sql):
    actual = leave_one_out(
        curated_logs(Tables(spark, tables_dir).cohort), max_gathered=5
    )
    assert_same_rows(actual, sql.sql(build_statement("leave_one_out_gaps")).fetchall())


def test_exact_quantiles_for_hot_key_across_partitions(spark, uncoalesced):
    rng = np.random.default_rng(3)
    values = np.concatenate([np.zeros(40_000), rng.lognormal(size=60_002)])
    df = spark.createDataFrame(pa.table({"key": ["hot"] * len(values), "x": values}))
    probabilities = {"low": 0.0, "zero": 0.25, "between": 0.61803, "high": 1.0}
    actual = exact_quantiles(df, ["key"], col("x"), probabilities, max_gathered=100)
    assert_same_rows(
        actual, [("hot", *np.quantile(values, list(probabilities.values())).tolist())]
    )


def test_row_numbers_are_consecutive_across_partitions(spark, uncoalesced):
    df = spark.range(3000).select(least(col("id") % 7, lit(2)).alias("key"), "id")
    expected = [
        (key, value, row_no)
        for key in range(3)
        for row_no, value in enumerate(
            reversed([n for n in range(3000) if min(n % 7, 2) == key]), 1
        )
    ]
    assert_same_rows(number_rows(df, ["key"], [col("id").desc()], "no"), expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain_nodes = np.random.default_rng(5).permutation(200).tolist()
    star_edges = [(1999, node) for node in range(1000, 1300)]
    cycle_edges = [(5001, 5002), (5002, 5003), (5003, 5001)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *cycle_edges,
        (7, 7),
        (9000, None),
    ]
    edge_table = pa.table(dict(zip("ab", zip(*edges))))
    expected = [
        *((node, 0) for node in chain_nodes),
        *((node, 1000) for node in [1999, *range(1000, 1300)]),
        *((node, 5001) for node in (5001, 5002, 5003)),
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edge_table)), expected)
