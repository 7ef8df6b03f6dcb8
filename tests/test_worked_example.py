"""Tests on the EDGE study against hand-computed results rather than a reference implementation."""

import pytest
from pyspark.sql.functions import col, when

from cohortwise.operators import layers, matrices, pca, scaling
from cohortwise.operators.differential import top_differential
from cohortwise.operators.profiles import summarize_samples
from cohortwise.operators.quantiles import box_stats
from cohortwise.sources.tables import Tables
from cohortwise.sources.wide import expression_from_wide, records_from_wide
from tests.awkward import NAN
from tests.comparison import assert_same_rows


def filter_edge_study(df):
    return df.where(col("dataset_accession") == "EDGE")


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


@pytest.fixture(scope="module")
def logs(tables):
    return layers.curated_logs(filter_edge_study(tables.cohort))


def test_wide_format_supports_mixed_types_and_duplicate_columns(spark):
    wide_df = spark.createDataFrame([(7, 1.5, "2", NAN)], ["Gene", "a.b", "a.b", "age"])
    assert_same_rows(
        expression_from_wide(wide_df, "S"),
        [("7", "a.b", 1.5, "S"), ("7", "a.b", 2.0, "S"), ("7", "age", None, "S")],
    )
    assert records_from_wide(wide_df, "S").first().attributes[3] == ("age", None)


def test_top_genes_break_ties_by_id_and_require_both_labels(logs):
    assert_same_rows(
        top_differential(layers.differential_mart(logs)).drop("dataset_accession"),
        [
            (1, "B", 0.5, 5.0, 4.5),
            (2, "A", 4.0, 1.0, 3.0),
            (3, "D", 1.0, 4.0, 3.0),
            (4, "C", 2.0, 2.0, 0.0),
        ],
    )


def test_swapping_labels_preserves_ranking(logs):
    swapped_label = when(
        col("response_label") == "responder", "non_responder"
    ).otherwise("responder")
    ranking_cols = ("gene_rank", "gene_id", "abs_mean_diff")
    original_df, swapped_df = (
        top_differential(layers.differential_mart(df)).select(*ranking_cols)
        for df in (logs, logs.withColumn("response_label", swapped_label))
    )
    assert_same_rows(original_df, swapped_df)


def test_variance_treats_missing_cells_as_zero(logs):
    variances_df = matrices.gene_moments(matrices.mean_log_cells(logs)).select(
        "gene_id", "variance"
    )
    assert_same_rows(variances_df, zip("ABCDE", [13 / 3, 91 / 12, 0.0, 59 / 12, 2.0]))


def test_pivot_creates_one_column_per_selected_gene(logs):
    wide_df = matrices.pivot_genes(
        matrices.mean_log_cells(logs), ["E", "never.measured"]
    )
    assert wide_df.columns == ["dataset_accession", "sample_id", "E", "never.measured"]
    expected_values = {"X1": 1.0, "X2": 3.0, "X3": 0.0, "X4": 0.0}
    assert_same_rows(
        wide_df,
        [("EDGE", sample, value, 0.0) for sample, value in expected_values.items()],
    )


def test_sample_summaries(tables):
    summaries_df = summarize_samples(filter_edge_study(tables.cohort))
    assert_same_rows(
        summaries_df.drop("dataset_accession", "response_label"),
        [
            ("X1", 5, 2.4, 1.0, 0.2),
            ("X2", 4, 10.5, 5.0, 0.0),
            ("X3", 4, 6.25, 5.0, 0.25),
            ("X4", 4, 25.0, 17.0, 0.0),
        ],
    )


def test_pca(logs):
    standardized = scaling.standardize(matrices.mean_log_cells(logs)).stored()
    models_df = pca.fit(standardized)
    assert_same_rows(models_df.select("ratios"), [([0.836048, 0.134065],)], 1e-6)
    assert_same_rows(
        pca.project(standardized.vectors, models_df).select("sample_id", "pc1", "pc2"),
        [
            ("X1", -1.030320, -0.759348),
            ("X2", -2.470046, 0.577787),
            ("X3", 1.540663, -0.689638),
            ("X4", 1.959703, 0.871198),
        ],
        1e-6,
    )


@pytest.mark.parametrize("max_gathered", [100, 1])
def test_whiskers_never_end_inside_iqr(spark, max_gathered):
    rows = [("a", x) for x in (1, 2, 3, 4, 5, 100)] + [("b", x) for x in (0, 0, 0, 100)]
    df = spark.createDataFrame(rows, ["key", "x"])
    actual = box_stats(df, ["key"], col("x").cast("double"), max_gathered)
    assert_same_rows(
        actual,
        [
            ("a", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
            ("b", 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1),
        ],
    )
