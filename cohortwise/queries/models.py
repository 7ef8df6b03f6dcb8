"""Model layers built on the stored cohort, and their data tests."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import layers
from cohortwise.operators.data_tests import AcceptedValues, failing_values
from cohortwise.plans.running_stats import RunningStats
from cohortwise.plans.warehouse import Warehouse
from cohortwise.runtime.scratch import scratch_dir
from cohortwise.sources.tables import Tables
from cohortwise.vocabulary import LABEL, LABELS


def stage_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the cohort with a fixed schema, dropping rows missing a gene, sample or value."""
    return layers.stage_cohort(Tables(spark, tables_dir).cohort)


def log_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the labeled baseline rows with log2(expression + 1)."""
    return layers.log_layer(stage_expression(spark, tables_dir))


def curated_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the five analysis columns from the log layer, keeping rows with a log value."""
    return layers.curate(log_expression(spark, tables_dir))


def gene_group_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute sample count, mean and stddev of log expression per study, gene and response."""
    return layers.group_stats(log_expression(spark, tables_dir))


def build_model_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three views, then write and return the differential expression mart."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    return warehouse.build(Tables(spark, tables_dir).cohort_path).mart()


def run_model_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the layers and report the failing rows for each of their six data tests."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    return warehouse.build(Tables(spark, tables_dir).cohort_path).test()


def unexpected_label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the response labels that fail the accepted-values test, by study."""
    return failing_values(
        stage_expression(spark, tables_dir), AcceptedValues(LABEL, LABELS)
    )


def merge_new_loads_into_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally merge the cohort by quarter into stored pooled gene stats, and return them."""
    stats = RunningStats(spark, scratch_dir(spark, "gene_stats"))
    stats.merge_quarters(Tables(spark, tables_dir).cohort)
    return stats.read()
