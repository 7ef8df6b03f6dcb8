"""Readers for the input tables, stored as `<name>.parquet` in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas
from cohortwise.runtime.session import limit_listing_parallelism


def read_cohort(spark: SparkSession, path: str) -> DataFrame:
    """Read a long-format cohort from a Parquet file or directory, optionally partitioned by study.

    `loaded_at` is null for cohorts that come straight from ingestion.
    """
    with limit_listing_parallelism(spark):
        return spark.read.schema(schemas.STORED_COHORT).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Lazy, fixed-schema readers for a directory of input tables."""

    spark: SparkSession
    folder: str

    @property
    def registry(self) -> DataFrame:
        """Parsing rules, one row per manually maintained entry."""
        return self._read("study_registry", schemas.STUDY_REGISTRY)

    @property
    def phenotypes(self) -> DataFrame:
        """Raw sample records, as submitted."""
        return self._read("phenotypes", schemas.PHENOTYPES)

    @property
    def sheets(self) -> DataFrame:
        """The header row of every matrix sheet."""
        return self._read("matrix_sheets", schemas.MATRIX_SHEETS)

    @property
    def matrix_rows(self) -> DataFrame:
        """The data rows of every matrix sheet."""
        return self._read("matrix_rows", schemas.MATRIX_ROWS)

    @property
    def series_archive(self) -> DataFrame:
        """Each study's metadata file, as bytes."""
        return self._read("series_files", schemas.FILE_ARCHIVE)

    @property
    def workbook_archive(self) -> DataFrame:
        """Each study's expression workbook, as bytes."""
        return self._read("workbook_files", schemas.FILE_ARCHIVE)

    @property
    def cohort_path(self) -> str:
        return f"{self.folder}/stored_cohort.parquet"

    @property
    def cohort(self) -> DataFrame:
        """The long-format cohort written by previous loads."""
        return read_cohort(self.spark, self.cohort_path)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
