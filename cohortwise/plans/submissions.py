"""A common representation of study submissions, built from raw files or extracted rows."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortwise.operators.admission import validate_studies, check_keys
from cohortwise.operators.metadata import apply_rules
from cohortwise.operators.sheets import (
    build_column_segments,
    select_expression_sheets,
    extract_sample_columns,
)
from cohortwise.operators.skew import join_summary, prefilter
from cohortwise.sinks.reports import report_findings
from cohortwise.sources.series import SeriesScan
from cohortwise.sources.study_files import SERIES, WORKBOOK, read_files
from cohortwise.sources.tables import Tables
from cohortwise.sources.workbooks import WorkbookScan
from cohortwise.vocabulary import STUDY


@dataclass(frozen=True)
class Submissions:
    """The lazily evaluated inputs of an ingestion.

    `studies` is the input to `validate_studies`, `parsed` is the output of `apply_rules`, and
    `segments` holds the sample columns of the expression `sheets`, split into ranges of `rows`.
    """

    registry: DataFrame
    studies: DataFrame
    parsed: DataFrame
    sheets: DataFrame
    segments: DataFrame
    rows: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> "Submissions":
        """Build submissions from a directory of extracted tables."""
        return cls.from_rows(
            tables.registry, tables.phenotypes, tables.sheets, tables.matrix_rows
        )

    @classmethod
    def from_rows(
        cls, registry: DataFrame, records: DataFrame, sheets: DataFrame, rows: DataFrame
    ) -> "Submissions":
        """Build submissions from previously extracted records and sheets."""
        studies = records.select(STUDY).union(sheets.select(STUDY))
        expression_sheets = select_expression_sheets(sheets, registry)
        return cls(
            registry=registry,
            studies=studies.withColumn("has_series", lit(True)),
            parsed=apply_rules(records, registry),
            sheets=expression_sheets,
            segments=build_column_segments(
                extract_sample_columns(expression_sheets), rows
            ),
            rows=rows,
        )

    @classmethod
    def from_files(
        cls, registry: DataFrame, series: SeriesScan, workbooks: WorkbookScan
    ) -> "Submissions":
        """Build submissions for studies with a series file, a workbook or both."""
        studies = series.files.select(
            STUDY, col("problem").isNull().alias("has_series")
        )
        return cls(
            registry=registry,
            studies=studies.union(workbooks.files.select(STUDY, lit(False))),
            parsed=apply_rules(series.records, registry),
            sheets=workbooks.sheets,
            segments=workbook_segments(workbooks),
            rows=workbooks.rows,
        )

    def of_studies(self, studies: DataFrame) -> "Submissions":
        """Filter to the given accessions, prefiltering matrix rows to avoid shuffling the rest."""
        filtered_dfs = {
            name: join_summary(getattr(self, name), studies, [STUDY], "left_semi")
            for name in ("studies", "parsed", "sheets", "segments")
        }
        return replace(
            self,
            **filtered_dfs,
            rows=prefilter(self.rows, filtered_dfs["sheets"], ["sheet_id"]),
        )

    @property
    def metadata(self) -> DataFrame:
        """The parsed records of registered studies."""
        return self.parsed.where("registered")

    @property
    def checked(self) -> DataFrame:
        """The `metadata` records with an `unmatched` flag."""
        return check_keys(self.metadata, self.segments)

    @property
    def outcomes(self) -> DataFrame:
        """The validation result for each study: "accepted" or its first validation failure."""
        return validate_studies(self.studies, self.registry, self.checked, self.sheets)


def sheet_segments(tables: Tables) -> DataFrame:
    """Build sample column segments from extracted sheets using the default layout, without rules."""
    return build_column_segments(
        extract_sample_columns(select_expression_sheets(tables.sheets)),
        tables.matrix_rows,
    )


def workbook_segments(workbooks: WorkbookScan) -> DataFrame:
    """Build sample column segments from workbooks, up to the last column with text in any row."""
    return build_column_segments(
        extract_sample_columns(workbooks.sheets), workbooks.rows
    )


def scan_series(spark: SparkSession, input_dir: str) -> SeriesScan:
    """Decode each series file in a directory once."""
    return SeriesScan.decode(read_files(spark, input_dir, SERIES))


def scan_workbooks(
    spark: SparkSession, input_dir: str, registry: DataFrame | None = None
) -> WorkbookScan:
    """Decode each workbook in a directory once, using the default layout if there is no registry."""
    return WorkbookScan(read_files(spark, input_dir, WORKBOOK), registry)


def report_file_problems(files: DataFrame, output_dir: str) -> None:
    """Report the files that produced no data, with the reasons, in `reports/file_problems`."""
    failed_files = files.where(col("problem").isNotNull())
    report_findings(
        failed_files, f"{output_dir}/reports/file_problems", "files gave no data"
    )
