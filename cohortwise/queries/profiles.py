"""Data profiling of the stored cohort: exact and approximate counts and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortwise.operators import counts, profiles, sketches
from cohortwise.operators.quantiles import box_stats
from cohortwise.queries.models import curated_scan
from cohortwise.sources.tables import Tables
from cohortwise.vocabulary import GENE, LABEL, LOG, STUDY


def cohort_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows, samples and genes per study. A null study marks the grand total."""
    return counts.summarize_cohort(Tables(spark, tables_dir).cohort)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count samples per study and response label."""
    return counts.samples_per_label(Tables(spark, tables_dir).cohort)


def sample_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each study's samples in report order, flagging those with conflicting labels."""
    return counts.build_manifest(Tables(spark, tables_dir).cohort)


def sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sample's gene count, mean, median and zero fraction from raw values."""
    return profiles.summarize_samples(Tables(spark, tables_dir).cohort)


def outlier_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag samples whose zero fraction or median is an outlier within their study."""
    return profiles.flag_outlier_samples(sample_summary(spark, tables_dir))


def repeated_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate gene-sample pairs, which are overweighted in group means."""
    return profiles.find_duplicate_cells(Tables(spark, tables_dir).cohort)


def gene_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute box plot statistics of log expression per study, gene and response group."""
    return box_stats(curated_scan(spark, tables_dir), [STUDY, GENE, LABEL], col(LOG))


def approx_sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each sample's mean and its approximate median and gene count in a single pass."""
    return sketches.estimate_sample_summary(Tables(spark, tables_dir).cohort)


def approx_gene_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate log expression quartiles per gene and response group across all studies."""
    return sketches.estimate_gene_quartiles(curated_scan(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct samples, genes and cells per study. A null study marks the grand total."""
    return sketches.estimate_sizes(Tables(spark, tables_dir).cohort)
