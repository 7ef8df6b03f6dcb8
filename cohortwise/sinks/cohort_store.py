"""Persistent cohort store in which a new release overwrites its study's partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from cohortwise import schemas
from cohortwise.runtime.paths import SharedPath
from cohortwise.sinks.by_study import empty_studies, read_by_study, write_by_study
from cohortwise.vocabulary import STUDY


class CohortStore:
    """A Parquet table of cohort rows, partitioned by study."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Read all stored cohort rows."""
        return read_by_study(self._spark, self.path, schemas.STORED_COHORT)

    def create(self, cohort: DataFrame) -> None:
        """Create a store at a new path, rebalancing to coalesce small studies and split large ones."""
        # Write an empty DataFrame first so that Spark fails if the path already exists.
        cohort.limit(0).write.partitionBy(STUDY).parquet(self.path)
        write_by_study(cohort.hint("rebalance", STUDY), self.path)

    def replace(self, releases: DataFrame, studies_to_clear: DataFrame) -> None:
        """Overwrite the studies in `releases` and truncate those in `studies_to_clear`.

        Other studies are unchanged. Partitions are replaced one at a time at the end of the job,
        so rerun the job if it is interrupted.
        """
        if SharedPath(self._spark, f"{self.path}/part-*").matches_anything():
            raise ValueError(f"The cohort at {self.path} is not divided by study.")
        rows = releases.withColumn("loaded_at", current_timestamp())
        write_by_study(rows, self.path, keep_other_studies=True)
        empty_studies(studies_to_clear, self.path, schemas.STORED_COHORT)
