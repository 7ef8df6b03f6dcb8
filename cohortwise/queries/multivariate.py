"""Multivariate analyses of sample-by-gene matrices: variance, PCA, similarity and prediction."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import layers, matrices, pca
from cohortwise.operators.clustering import cluster_samples
from cohortwise.operators.coexpression import gene_modules
from cohortwise.operators.neighbors import find_nearest_neighbors
from cohortwise.operators.sample_blocks import SampleBlocks
from cohortwise.operators.scaling import Standardized, standardize, standardize_logs
from cohortwise.plans import analysis
from cohortwise.plans.warehouse import Warehouse
from cohortwise.queries.models import curated_scan, stage_expression
from cohortwise.runtime.scratch import scratch_dir
from cohortwise.sources.tables import Tables
from cohortwise.vocabulary import GENE, STUDY


def gene_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each gene's log expression variance across all baseline samples in its study."""
    log_expr = curated_scan(spark, tables_dir)
    moments = matrices.gene_moments(matrices.mean_log_cells(log_expr), samples=log_expr)
    return moments.select(STUDY, GENE, "n_samples", "n_filled", "variance")


def top_variable_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each study's 20 most variable genes across all samples, on the natural log scale."""
    valid_rows = layers.filter_finite_log(stage_expression(spark, tables_dir))
    cells = matrices.log_mean_cells(valid_rows)
    return matrices.most_variable(cells, samples=valid_rows).select(
        *matrices.VARIABLE_GENE_COLUMNS
    )


def sample_gene_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export a dense log expression array per baseline sample, with its study's gene order."""
    return analysis.export_dense_matrices(
        _views(spark, tables_dir), scratch_dir(spark, "analysis")
    )


def standardized_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute z-scores for each study's 500 most variable genes."""
    return standardize_logs(curated_scan(spark, tables_dir)).as_rows()


def variable_gene_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each baseline sample onto its study's first two principal components."""
    return analysis.export_pca(
        _views(spark, tables_dir), scratch_dir(spark, "analysis")
    )


def pooled_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each baseline sample's scores from a single PCA fitted on all studies."""
    return analysis.export_pooled_pca(
        _views(spark, tables_dir), scratch_dir(spark, "analysis")
    )


def exploratory_pca(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the exploratory analysis directly on the stored cohort, and return its PCA scores."""
    return analysis.explore(
        Tables(spark, tables_dir).cohort, scratch_dir(spark, "analysis")
    )


def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the explained variance ratio of each study's first two principal components."""
    return pca.explained_variance(
        pca.fit(_load_standardized(spark, tables_dir).stored())
    )


def pca_gene_loadings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the genes, scaling parameters and loadings of each study's PCA model."""
    return pca.loadings(pca.fit(_load_standardized(spark, tables_dir).stored()))


def pca_label_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the separation between responders and non-responders in each study's PCA space."""
    scores, _ = analysis.fit_baseline_pca(curated_scan(spark, tables_dir))
    return pca.label_separation(scores)


def project_on_treatment_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the baseline PCA models, then place the on-treatment samples by them."""
    models_dir = scratch_dir(spark, "models")
    analysis.store_pca_models(_views(spark, tables_dir), models_dir)
    return analysis.score_timepoint(Tables(spark, tables_dir).cohort, models_dir)


def approx_similar_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each sample's five nearest neighbors in its study to detect swaps and duplicates."""
    return find_nearest_neighbors(_load_standardized(spark, tables_dir).stored())


def sample_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster each study's baseline samples into two groups using expression only."""
    return cluster_samples(_load_standardized(spark, tables_dir).stored())


def coexpression_modules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group each study's variable genes into coexpression modules."""
    return gene_modules(_load_standardized(spark, tables_dir).stored())


def response_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on earlier studies and predict the response of samples in later ones."""
    cohort = Tables(spark, tables_dir).cohort
    return analysis.evaluate_classifier(cohort, scratch_dir(spark, "analysis"))


def _load_standardized(spark: SparkSession, tables_dir: str) -> Standardized:
    log_expr = curated_scan(spark, tables_dir)
    blocks = SampleBlocks.of(log_expr)
    return standardize(
        matrices.mean_log_cells(log_expr, blocks), samples=log_expr, blocks=blocks
    )


def _views(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    return warehouse.publish_views(Tables(spark, tables_dir).cohort_path)
