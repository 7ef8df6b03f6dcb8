"""Queries that validate submitted files or extracted rows and ingest them as cohorts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import admission, qc
from cohortwise.operators.cohort import ANNOTATIONS, annotate
from cohortwise.operators.metadata import parse_metadata
from cohortwise.operators.sheets import melt
from cohortwise.plans import resumable
from cohortwise.plans.end_to_end import run_all
from cohortwise.plans.ingestion import (
    COHORT,
    Ingestion,
    ingest,
    ingest_folder,
    read_output,
    stored_sizes,
)
from cohortwise.plans.reingestion import replace_studies
from cohortwise.plans.submissions import (
    Submissions,
    report_file_problems,
    scan_series,
    scan_workbooks,
    sheet_segments,
    workbook_segments,
)
from cohortwise.runtime.actions import run_concurrently
from cohortwise.runtime.scratch import scratch_dir
from cohortwise.sinks.cohort_store import CohortStore
from cohortwise.sinks.reports import write_study_report
from cohortwise.sources.study_files import SERIES, WORKBOOK, unpack_archive
from cohortwise.sources.tables import Tables
from cohortwise.vocabulary import GENE, SAMPLE_KEY, STUDY

_POSITION = (STUDY, "sheet_id", "row_no", "column_no")
_VALUE = (GENE, SAMPLE_KEY, "expression")


def series_sample_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all sample attributes from the series files and report unreadable files."""
    series_dir = scratch_dir(spark, "series")
    unpack_archive(Tables(spark, tables_dir).series_archive, series_dir, SERIES)
    series = scan_series(spark, series_dir)
    report_file_problems(series.files, scratch_dir(spark, "scan"))
    return series.fields


def workbook_matrix_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all cells from each workbook's expression sheet and report invalid workbooks."""
    workbooks_dir = scratch_dir(spark, "workbooks")
    unpack_archive(Tables(spark, tables_dir).workbook_archive, workbooks_dir, WORKBOOK)
    workbooks = scan_workbooks(spark, workbooks_dir)
    report_file_problems(workbooks.files, scratch_dir(spark, "scan"))
    cells = melt(workbook_segments(workbooks), workbooks.rows)
    return cells.select(STUDY, "row_no", "column_no", *_VALUE)


def parse_sample_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each sample record's ID, response, timepoint and join key using its study's rules."""
    tables = Tables(spark, tables_dir)
    return parse_metadata(tables.phenotypes, tables.registry)


def unpivot_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the wide sheets to one row per cell, with cleaned IDs and a numeric or null value."""
    tables = Tables(spark, tables_dir)
    return melt(sheet_segments(tables), tables.matrix_rows).select(*_POSITION, *_VALUE)


def annotate_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate each cell with its column's sample, patient, response and timepoint, if any."""
    submissions = _load_submissions(spark, tables_dir)
    segments = annotate(submissions.segments, submissions.metadata)
    return melt(segments, submissions.rows).select(
        *_POSITION, "record_id", *_VALUE, *ANNOTATIONS
    )


def unmatched_join_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return samples with no matching matrix column. Each one blocks its study's ingestion."""
    return admission.unmatched_records(_load_submissions(spark, tables_dir).checked)


def join_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each study's samples with missing, present and unmatched join keys."""
    return admission.key_report(_load_submissions(spark, tables_dir).checked)


def study_admission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each study's validation outcome, with the first error for rejected studies."""
    return _load_submissions(spark, tables_dir).outcomes


def qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 14 quality control counts for each accepted study and write them as CSV."""
    metrics = qc.metric_rows(
        Ingestion.validate(_load_submissions(spark, tables_dir)).counts
    )
    write_study_report(metrics, scratch_dir(spark, "qc_summary"), "metric_no")
    return metrics


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry-run the ingestion and return each study's outcome and expected output counts."""
    return Ingestion.validate(_load_submissions(spark, tables_dir)).summary()


def build_baseline_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the extracted records and sheets, and return the stored cohort."""
    output_dir = scratch_dir(spark, "ingested")
    ingest(_load_submissions(spark, tables_dir), output_dir)
    return read_output(spark, output_dir, COHORT)


def ingest_study_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the series files and workbooks, and return each study's outcome and output counts."""
    tables = Tables(spark, tables_dir)
    output_dir = scratch_dir(spark, "ingested")
    return ingest_folder(
        tables.registry, _unpack_study_files(tables), output_dir
    ).summary()


def study_files_to_top_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full pipeline on the study files, and return each study's top differential genes."""
    tables = Tables(spark, tables_dir)
    return run_all(
        tables.registry, _unpack_study_files(tables), scratch_dir(spark, "results")
    )


def replace_reingested_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the accepted studies into a copy of the stored cohort, and report the changes."""
    tables = Tables(spark, tables_dir)
    store = CohortStore(spark, scratch_dir(spark, "store"))
    _, ingestion = run_concurrently(
        spark,
        partial(store.create, tables.cohort),
        lambda: Ingestion.validate(Submissions.from_tables(tables)),
    )
    return replace_studies(store, ingestion)


def resume_stopped_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate an ingestion failure with the last batch partially written, then resume it.

    Returns each study's counts, computed from the stored outputs after recovery.
    """
    output_dir = scratch_dir(spark, "ingested")
    submissions = _load_submissions(spark, tables_dir)
    steps = resumable.remaining_steps(
        Ingestion.validate(submissions), output_dir, n_waves=2
    )
    for step in steps[:-1]:
        step()
    resumable.resume(submissions, output_dir, n_waves=2)
    return stored_sizes(spark, output_dir)


def _load_submissions(spark: SparkSession, tables_dir: str) -> Submissions:
    return Submissions.from_tables(Tables(spark, tables_dir))


def _unpack_study_files(tables: Tables) -> str:
    files_dir = scratch_dir(tables.spark, "study_files")
    run_concurrently(
        tables.spark,
        partial(unpack_archive, tables.series_archive, files_dir, SERIES),
        partial(unpack_archive, tables.workbook_archive, files_dir, WORKBOOK),
    )
    return files_dir
