"""Differential expression between responders and non-responders, within and across studies."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import cross_study, differential, layers
from cohortwise.operators.coexpression import gene_correlations
from cohortwise.operators.heatmaps import heatmap_cells, heatmap_lines
from cohortwise.operators.matrices import mean_log_cells
from cohortwise.operators.sheets import melt, filter_numeric_cells
from cohortwise.plans.analysis import export_candidates, export_heatmaps
from cohortwise.plans.ingestion import Ingestion
from cohortwise.plans.submissions import Submissions
from cohortwise.plans.warehouse import Warehouse
from cohortwise.queries.models import curated_scan, stage_expression
from cohortwise.runtime.scratch import materialize, scratch_dir
from cohortwise.sources.tables import Tables
from cohortwise.vocabulary import CANDIDATE_GENES, SAMPLE_KEY, STUDY


def top_differential_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each study's top 30 genes by difference in mean log expression between groups."""
    return differential.top_differential(
        layers.differential_mart(curated_scan(spark, tables_dir))
    )


def heatmap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each study's heatmap of its top 30 genes, with samples ordered by response."""
    return export_heatmaps(
        _build_warehouse(spark, tables_dir), scratch_dir(spark, "analysis")
    )


def candidate_gene_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the box plot points for each study's top five differential genes."""
    return export_candidates(
        _build_warehouse(spark, tables_dir), scratch_dir(spark, "analysis")
    )


def top_gene_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute pairwise correlations among each study's top 30 differential genes."""
    top_genes = materialize(top_differential_genes(spark, tables_dir))
    log_expr = differential.restrict_to_genes(
        curated_scan(spark, tables_dir), top_genes
    )
    return gene_correlations(materialize(mean_log_cells(log_expr)))


def leave_one_out_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how sensitive each gene's group difference is to leaving out a single sample."""
    return differential.leave_one_out(curated_scan(spark, tables_dir))


def paired_timepoint_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each gene's mean within-patient change on treatment, for accepted studies."""
    ingestion = Ingestion.validate(Submissions.from_tables(Tables(spark, tables_dir)))
    visits = differential.paired_visits(ingestion.metadata)
    segments = ingestion.segments.join(visits, [STUDY, SAMPLE_KEY])
    return differential.paired_change(
        filter_numeric_cells(melt(segments, ingestion.submissions.rows))
    )


def reingestion_rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each study's top 30 gene ranks between its stored and new releases."""
    ingestion = Ingestion.validate(Submissions.from_tables(Tables(spark, tables_dir)))
    new_mart = layers.differential_mart(layers.curated_logs(ingestion.cohort))
    return differential.rank_changes(
        top_differential_genes(spark, tables_dir),
        differential.top_differential(new_mart),
    )


def pooled_differential_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all genes by differential expression with all studies pooled."""
    return cross_study.pooled_ranking(curated_scan(spark, tables_dir))


def pooled_heatmap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a heatmap of the top 30 pooled genes, with all samples ordered by response."""
    log_expr = layers.pool_studies(curated_scan(spark, tables_dir))
    top_genes = differential.top_differential(layers.differential_mart(log_expr))
    return heatmap_cells(heatmap_lines(log_expr, top_genes)).drop(STUDY)


def pooled_candidate_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact box plot statistics for the top five pooled genes, per response group."""
    log_expr = layers.pool_studies(curated_scan(spark, tables_dir))
    top_genes = differential.top_differential(
        layers.differential_mart(log_expr), CANDIDATE_GENES
    )
    return differential.ranked_box_stats(log_expr, materialize(top_genes)).drop(STUDY)


def cross_study_gene_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report cross-study agreement on each gene's direction and how often it is a top gene."""
    return cross_study.gene_consensus(curated_scan(spark, tables_dir))


def study_replication_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score how well each study's gene differences agree with those of all other studies."""
    return cross_study.replication_scores(curated_scan(spark, tables_dir))


def gene_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each gene's measurement and detection coverage across studies."""
    return cross_study.coverage(stage_expression(spark, tables_dir))


def linked_study_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group studies that share samples and are therefore not independent evidence."""
    return cross_study.group_linked_studies(Tables(spark, tables_dir).cohort)


def _build_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    return warehouse.build(Tables(spark, tables_dir).cohort_path)
