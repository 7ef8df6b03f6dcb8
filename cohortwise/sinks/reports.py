"""CSV reports. Each report is a directory of part files that is overwritten on rerun."""

import logging

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    floor,
    inline,
    lit,
    struct,
    transform,
    when,
)

from cohortwise.functions.text import csv_field
from cohortwise.runtime.paths import SharedPath
from cohortwise.runtime.session import shuffle_partitions
from cohortwise.sinks.study_folders import append_pages, save_studies
from cohortwise.vocabulary import SAMPLE, STUDY

log = logging.getLogger(__name__)

# Use RFC 4180 quoting and preserve whitespace around IDs; Spark's defaults do neither.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PAGE_ROWS = 1_000_000


def write_report(report: DataFrame, path: str, *order: str | Column) -> None:
    """Write a CSV report, globally sorted by `order` when part files are read in name order.

    The sort uses range partitioning, so a large study can span several part files.
    """
    ordered = report.orderBy(*order) if order else report
    ordered.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_study_report(report: DataFrame, path: str, *order: str | Column) -> None:
    """Write a report with a few rows per study, keeping each study's rows together and sorted."""
    write_report(report.repartition(STUDY).sortWithinPartitions(STUDY, *order), path)


def read_report(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV report with the given schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, multiLine=True)


def report_findings(findings: DataFrame, path: str, description: str) -> None:
    """Write findings as CSV and, if there are any, log a warning with the count."""
    write_report(findings, path)
    if count := read_report(
        findings.sparkSession, path, findings.schema.toDDL()
    ).count():
        log.warning("%d %s; see %s", count, description, path)


def write_matrices(
    matrix_rows: DataFrame, path: str, page_rows: int = PAGE_ROWS
) -> None:
    """Write one CSV per study, with a header of `sample_id` and that study's gene IDs.

    `matrix_rows` has dataset_accession, row_no, sample_id and the arrays gene_ids and values. A
    study with more than `page_rows` rows is split into pages, each with the header. Header content
    and length vary by study, so the lines are formatted here and written as text.
    """

    def build_line(position: Column, first: Column, rest: Column) -> Column:
        return struct(
            position.alias("position"), concat_ws(",", first, rest).alias("line")
        )

    def build_writer(pages: DataFrame) -> DataFrameWriter:
        return pages.write.format("text").mode("overwrite").partitionBy(STUDY, "page")

    index = col("row_no").cast("bigint") - 1
    header = build_line(
        lit(-1), lit(SAMPLE), transform("gene_ids", lambda gene: csv_field(gene))
    )
    record = build_line(
        index, csv_field(col(SAMPLE)), col("values").cast("array<string>")
    )
    lines = when(index % page_rows == 0, array(header, record)).otherwise(array(record))
    pages = (
        matrix_rows.select(
            STUDY, (floor(index / page_rows) + 1).alias("page"), inline(lines)
        )
        .repartition(shuffle_partitions(matrix_rows.sparkSession), STUDY, "page")
        .sortWithinPartitions(STUDY, "page", "position")
        .drop("position")
    )
    save_studies(pages, path, build_writer, append_pages)
    SharedPath(matrix_rows.sparkSession, path).change_endings(".txt", ".csv", depth=2)
