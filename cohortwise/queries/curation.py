"""Audits of submitted metadata and matrices for registry maintainers."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import matrix_audits, metadata_audits
from cohortwise.operators.metadata import apply_rules, parse_metadata
from cohortwise.operators.registry_drafts import draft_entries
from cohortwise.operators.sheets import melt
from cohortwise.plans.ingestion import Ingestion
from cohortwise.plans.submissions import Submissions, sheet_segments
from cohortwise.sources.tables import Tables


def registry_rule_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each study's active rules, flagging unknown studies, shadowed entries and unused fields."""
    tables = Tables(spark, tables_dir)
    return metadata_audits.rule_lookup(tables.phenotypes, tables.registry)


def phenotype_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile how each metadata field is populated in each study."""
    return metadata_audits.field_profile(Tables(spark, tables_dir).phenotypes)


def characteristic_position_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find characteristics that span multiple positional fields, with the field fallback order."""
    return metadata_audits.position_drift(Tables(spark, tables_dir).phenotypes)


def response_mapping_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each study's raw response values and the label each maps to, if any."""
    tables = Tables(spark, tables_dir)
    return metadata_audits.response_wordings(
        parse_metadata(tables.phenotypes, tables.registry)
    )


def timepoint_fallback_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which configured field supplies each study's timepoints and how they are normalized."""
    tables = Tables(spark, tables_dir)
    return metadata_audits.timepoint_sources(
        apply_rules(tables.phenotypes, tables.registry)
    )


def suggest_registry_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft a registry entry for each unregistered study, with its dry-run results."""
    tables = Tables(spark, tables_dir)
    return draft_entries(tables.phenotypes, tables.registry)


def orphan_matrix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find matrix columns that match no metadata record and are therefore excluded from cohorts."""
    submissions = Submissions.from_tables(Tables(spark, tables_dir))
    return matrix_audits.orphan_columns(
        submissions.segments, submissions.rows, submissions.metadata
    )


def join_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report join keys shared by multiple records and the expression rows they would duplicate."""
    submissions = Submissions.from_tables(Tables(spark, tables_dir))
    return matrix_audits.join_fanout(submissions.segments, submissions.metadata)


def unparseable_cell_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each study's cell values that fail numeric parsing and where they first occur."""
    tables = Tables(spark, tables_dir)
    return matrix_audits.unparseable_cells(
        melt(sheet_segments(tables), tables.matrix_rows)
    )


def sample_exclusion_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each submitted record's cohort row count or the reason it was excluded."""
    ingestion = Ingestion.validate(Submissions.from_tables(Tables(spark, tables_dir)))
    submissions = ingestion.submissions
    return matrix_audits.exclusion_reasons(
        submissions.parsed, ingestion.outcomes, ingestion.segments, submissions.rows
    )
