"""Tests for PCA, similarity and clustering against dense NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest

from cohortwise.queries import multivariate
from cohortwise.queries.statements import build_statement
from tests.brute_force import (
    check_clusters,
    fit_each_study,
    mean_matrix,
    neighbor_recall,
    pca_points,
)
from tests.comparison import assert_same_rows

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def logs(sql):
    return sql.sql(build_statement("curated_scan")).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def usable_rows(sql):
    query = f"{build_statement('stage_expression')} WHERE isfinite(expression) AND expression > -1"
    return sql.sql(query).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def models(logs):
    return fit_each_study(logs, "log2_expression")


def test_coordinates(spark, tables_dir, logs, models):
    actual = multivariate.variable_gene_pca(spark, tables_dir)
    assert_same_rows(actual, pca_points(models, logs), TOLERANCE)


def test_explained_variance(spark, tables_dir, models):
    expected = [
        (study, component_no, ratio, *model.matrix.shape)
        for study, model in models.items()
        for component_no, ratio in enumerate(model.ratios.tolist(), start=1)
    ]
    assert_same_rows(
        multivariate.pca_explained_variance(spark, tables_dir), expected, TOLERANCE
    )


def test_loadings(spark, tables_dir, models):
    expected = [
        (study, *gene_row)
        for study, model in models.items()
        for gene_row in zip(
            model.mean.index, model.mean, model.std, *model.axes.tolist()
        )
    ]
    assert_same_rows(
        multivariate.pca_gene_loadings(spark, tables_dir), expected, TOLERANCE
    )


def test_label_separation(spark, tables_dir, logs, models):
    scores_pdf = pd.DataFrame(
        pca_points(models, logs), columns=["study", "sample", "label", "x", "y"]
    )
    expected = []
    for study, study_pdf in scores_pdf.groupby("study"):
        coords = study_pdf[["x", "y"]]
        label_counts = study_pdf["label"].value_counts().to_dict()
        if len(label_counts) == 2:
            label_groups = coords.groupby(study_pdf["label"])
            between_ss = float(
                ((label_groups.transform("mean") - coords.mean()) ** 2).to_numpy().sum()
            )
            total_ss = float(((coords - coords.mean()) ** 2).to_numpy().sum())
            centroid_distance = float(
                np.linalg.norm(label_groups.mean().diff().iloc[1])
            )
            variance_ratio = between_ss / total_ss if total_ss >= 1e-9 else 0.0
            expected.append(
                (
                    study,
                    label_counts["responder"],
                    label_counts["non_responder"],
                    centroid_distance,
                    variance_ratio,
                )
            )
    assert_same_rows(
        multivariate.pca_label_separation(spark, tables_dir), expected, TOLERANCE
    )


def test_pooled_coordinates(spark, tables_dir, logs):
    pooled_pdf = logs.assign(dataset_accession="all")
    expected = [
        row[1:]
        for row in pca_points(fit_each_study(pooled_pdf, "log2_expression"), pooled_pdf)
    ]
    assert_same_rows(multivariate.pooled_pca(spark, tables_dir), expected, TOLERANCE)


def test_exploratory_pca_averages_before_log1p(spark, tables_dir, usable_rows):
    expected = pca_points(
        fit_each_study(usable_rows, "expression", np.log1p), usable_rows
    )
    assert_same_rows(
        multivariate.exploratory_pca(spark, tables_dir), expected, TOLERANCE
    )


def test_on_treatment_samples_use_the_baseline_model(
    spark, tables_dir, usable_rows, models
):
    treated_pdf = usable_rows[usable_rows["timepoint"] == "on-treatment"]
    treated_pdf = treated_pdf.assign(log=np.log2(treated_pdf["expression"] + 1))
    expected = []
    for study, study_pdf in treated_pdf.groupby("dataset_accession"):
        if model := models.get(study):
            matrix = mean_matrix(study_pdf, "log").reindex(columns=model.mean.index)
            coords = model.scores(matrix).to_numpy().tolist()
            projections = zip(matrix.index, matrix.count(axis=1), coords)
            expected += [
                (study, sample, n_measured, *scores)
                for sample, n_measured, scores in projections
            ]
    assert any(n_measured == 0 for _, _, n_measured, *_ in expected)
    actual = multivariate.project_on_treatment_samples(spark, tables_dir)
    assert_same_rows(actual, expected, TOLERANCE)


def test_approx_neighbors_have_full_recall_on_typical_studies(
    spark, tables_dir, models
):
    neighbors_pdf = multivariate.approx_similar_samples(spark, tables_dir).toPandas()
    recalls = {
        study: neighbor_recall(models[study].z(models[study].matrix), study_pdf)
        for study, study_pdf in neighbors_pdf.groupby("dataset_accession")
    }
    assert recalls == dict.fromkeys(models, 1.0)


def test_clustering_converges(spark, tables_dir, models):
    clusters_pdf = multivariate.sample_clusters(spark, tables_dir).toPandas()
    assert set(clusters_pdf["dataset_accession"]) == set(models)
    for study, study_pdf in clusters_pdf.groupby("dataset_accession"):
        check_clusters(models[study], study_pdf)
