"""Analysis jobs. Each writes the source tables for its figure as CSV and returns the main table."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit

from cohortwise.functions.numeric import has_finite_log
from cohortwise.operators import classifier, counts, layers, matrices, pca
from cohortwise.operators.differential import distributions, top_differential
from cohortwise.operators.heatmaps import heatmap_cells, heatmap_lines
from cohortwise.operators.profiles import labeled_sample_rows, summarize_samples
from cohortwise.operators.sample_blocks import SampleBlocks
from cohortwise.operators.scaling import Standardized, standardize, compute_z_vectors
from cohortwise.operators.skew import join_summary
from cohortwise.plans.warehouse import Warehouse
from cohortwise.runtime.actions import run_concurrently
from cohortwise.runtime.scratch import materialize, materialize_together
from cohortwise.sinks.reports import write_matrices, write_report, write_study_report
from cohortwise.vocabulary import (
    CANDIDATE_GENES,
    GENE,
    HEATMAP_GENES,
    LABEL,
    ON_TREATMENT,
    PCA_GENES,
    SAMPLE,
    STUDY,
)

log = logging.getLogger(__name__)

_PCA_MODELS = "pca_models"


def fit_baseline_pca(
    log_df: DataFrame, n_genes: int = PCA_GENES, pooled: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Fit a per-study or pooled PCA and return the labeled coordinates and explained variance."""
    log_df = layers.pool_studies(log_df) if pooled else log_df
    labels, blocks = run_concurrently(
        log_df.sparkSession,
        partial(materialize, counts.sample_labels(log_df)),
        partial(SampleBlocks.of, log_df),
    )
    cells = matrices.mean_log_cells(log_df, blocks)
    return _fit_labeled_pca(
        standardize(cells, n_genes, pooled, labels, blocks).stored(), labels
    )


def export_pca(
    warehouse: Warehouse, output_dir: str, n_genes: int = PCA_GENES
) -> DataFrame:
    """Export PC1 and PC2 for each study's baseline samples, fitted on its most variable genes."""
    coordinates, variance = fit_baseline_pca(warehouse.curated(), n_genes)
    _write_pca(coordinates, variance, output_dir)
    return coordinates


def export_pooled_pca(
    warehouse: Warehouse, output_dir: str, n_genes: int = PCA_GENES
) -> DataFrame:
    """Export a pooled PCA of all baseline samples, deduplicating samples shared across studies."""
    coordinates, variance = fit_baseline_pca(warehouse.curated(), n_genes, pooled=True)
    run_concurrently(
        coordinates.sparkSession,
        partial(
            write_report,
            coordinates.drop(STUDY),
            f"{output_dir}/pooled_pca_coordinates",
        ),
        partial(
            write_report,
            variance.drop(STUDY),
            f"{output_dir}/pooled_pca_explained_variance",
        ),
    )
    return coordinates.drop(STUDY)


def export_heatmaps(
    warehouse: Warehouse, output_dir: str, n_genes: int = HEATMAP_GENES
) -> DataFrame:
    """Write each study's heatmap matrix of top differential genes and return the cells."""
    genes = top_differential(warehouse.mart(), n_genes)
    lines = materialize(heatmap_lines(warehouse.curated(), genes))
    write_matrices(lines, f"{output_dir}/heatmaps")
    return heatmap_cells(lines)


def export_candidates(
    warehouse: Warehouse, output_dir: str, n_genes: int = CANDIDATE_GENES
) -> DataFrame:
    """Write each study's top-ranked genes from the mart and their box plot data points."""
    log_df = warehouse.curated()
    genes = materialize(top_differential(warehouse.mart(), n_genes))
    points, _ = run_concurrently(
        log_df.sparkSession,
        partial(distributions, log_df, genes),
        partial(
            write_study_report, genes, f"{output_dir}/candidate_genes", "gene_rank"
        ),
    )
    write_report(points, f"{output_dir}/candidate_points")
    return points


def export_dense_matrices(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write each study's dense matrix to `matrix` and its column order to `matrix_genes`."""
    log_df = warehouse.curated()
    gene_index, blocks = run_concurrently(
        log_df.sparkSession,
        partial(
            _write_and_reload,
            matrices.index_genes(log_df),
            f"{output_dir}/matrix_genes",
        ),
        partial(SampleBlocks.of, log_df),
    )
    dense_df = matrices.dense_matrix(
        matrices.mean_log_cells(log_df, blocks), gene_index, blocks
    )
    return _write_and_reload(
        dense_df.withColumnRenamed("values", "log2_values"), f"{output_dir}/matrix"
    )


def explore(cohort: DataFrame, output_dir: str, n_genes: int = PCA_GENES) -> DataFrame:
    """Run exploratory analysis on a stored cohort: counts, sample summaries, variable genes and PCA.

    Unlike the model layers, it keeps every label and timepoint and uses the natural logarithm.
    The cohort is scanned three times: for all counts, for the sample summaries and for the matrix.
    """
    is_usable = (
        col(GENE).isNotNull()
        & col(SAMPLE).isNotNull()
        & has_finite_log(col("expression"))
    )
    flagged_df = cohort.withColumn("usable", is_usable)
    any_usable = bool_or("usable")
    totals = materialize(
        counts.marginal_counts(flagged_df, [SAMPLE, LABEL], any_usable.alias("usable"))
    )
    samples = totals.where("is_sample")

    def export_report(
        name: str, compute: Callable[[], DataFrame], *order_by: str | Column
    ) -> None:
        write_report(compute(), f"{output_dir}/{name}", STUDY, *order_by)

    labels = samples.where("usable").select(STUDY, SAMPLE, LABEL)
    blocks = SampleBlocks.of(samples, col("row_count"))
    compute_summaries = partial(
        summarize_samples, cohort, sizes=labeled_sample_rows(samples)
    )
    coordinates, *_ = run_concurrently(
        cohort.sparkSession,
        partial(_explore_genes, cohort, labels, blocks, output_dir, n_genes),
        partial(
            export_report,
            "cohort_overview",
            partial(counts.overview_of_margins, totals),
        ),
        partial(
            export_report,
            "class_balance",
            partial(counts.samples_per_label, samples),
            LABEL,
        ),
        partial(
            export_report, "sample_summary", compute_summaries, *counts.report_order()
        ),
    )
    return coordinates


def store_pca_models(
    warehouse: Warehouse, models_dir: str, n_genes: int = PCA_GENES
) -> None:
    """Fit each study's baseline PCA and save the models as Parquet, one row per model."""
    log_df = warehouse.curated()
    blocks = SampleBlocks.of(log_df)
    cells = matrices.mean_log_cells(log_df, blocks)
    standardized = standardize(cells, n_genes, samples=log_df, blocks=blocks)
    _write_and_reload(pca.fit(standardized.stored()), f"{models_dir}/{_PCA_MODELS}")


def score_timepoint(
    cohort: DataFrame, models_dir: str, timepoint: str = ON_TREATMENT
) -> DataFrame:
    """Project the samples at `timepoint` using their study's saved PCA model."""
    reader = cohort.sparkSession.read.schema(pca.MODEL_SCHEMA)
    models = reader.parquet(f"{models_dir}/{_PCA_MODELS}")
    timepoint_df = layers.filter_finite_log(layers.stage_cohort(cohort)).where(
        col("timepoint") == timepoint
    )
    vectors = compute_z_vectors(
        matrices.mean_log_cells(layers.with_log(timepoint_df)),
        models,
        samples=timepoint_df,
    )
    return pca.project(vectors, models).select(
        STUDY, SAMPLE, "n_measured", "pc1", "pc2"
    )


def evaluate_classifier(
    cohort: DataFrame,
    output_dir: str,
    hold_out_from: datetime = classifier.HOLD_OUT_FROM,
) -> DataFrame:
    """Train on earlier studies, predict on later ones, and report the marker genes and AUC."""
    log_df = layers.curated_logs_with_load_time(cohort)
    samples = materialize(classifier.split_by_load_time(log_df, hold_out_from))
    train_df = join_summary(
        log_df, samples.where(~col("held_out")), [STUDY, SAMPLE], "left_semi"
    )
    markers = materialize(classifier.select_markers(train_df))
    features_df = materialize(classifier.with_features(samples, log_df, markers))
    predictions = materialize(classifier.predict_held_out(features_df))

    auc = classifier.area_under_roc(predictions)
    log.info("Held-out area under the ROC curve: %s", auc)
    metrics = predictions.agg(
        count("*").alias("held_out_samples"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
    run_concurrently(
        cohort.sparkSession,
        partial(write_report, metrics, f"{output_dir}/classifier_accuracy"),
        partial(write_report, markers, f"{output_dir}/classifier_markers", "gene_rank"),
    )
    return predictions


def _explore_genes(
    cohort: DataFrame,
    labels: DataFrame,
    blocks: SampleBlocks,
    output_dir: str,
    n_genes: int,
) -> DataFrame:
    cells = matrices.log_mean_cells(
        layers.filter_finite_log(layers.stage_cohort(cohort)), blocks
    )
    standardized = standardize(cells, n_genes, samples=labels, blocks=blocks)
    panels, vectors, variable_genes = materialize_together(
        standardized.panels,
        standardized.vectors,
        matrices.most_variable(cells, samples=labels),
    )
    coordinates, variance = _fit_labeled_pca(Standardized(panels, vectors), labels)
    _write_pca(coordinates, variance, output_dir)
    ranked_genes = variable_genes.select(*matrices.VARIABLE_GENE_COLUMNS)
    write_study_report(ranked_genes, f"{output_dir}/variable_genes", "gene_rank")
    return coordinates


def _fit_labeled_pca(
    standardized: Standardized, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fit PCA and return the labeled coordinates and explained variance."""
    models = materialize(pca.fit(standardized))
    coordinates = materialize(pca.coordinates(standardized.vectors, models, labels))
    return coordinates, pca.explained_variance(models)


def _write_pca(coordinates: DataFrame, variance: DataFrame, output_dir: str) -> None:
    run_concurrently(
        coordinates.sparkSession,
        partial(
            write_report,
            coordinates,
            f"{output_dir}/pca_coordinates",
            STUDY,
            SAMPLE,
            LABEL,
        ),
        partial(
            write_study_report,
            variance,
            f"{output_dir}/pca_explained_variance",
            "component",
        ),
    )


def _write_and_reload(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
