"""The published model layers: three views over a stored cohort, and the mart as a table."""

import json
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortwise.operators import layers
from cohortwise.operators.data_tests import AcceptedValues, NotNull, run_tests
from cohortwise.runtime.paths import SharedPath
from cohortwise.runtime.scratch import materialize
from cohortwise.sinks.reports import write_report
from cohortwise.sources.tables import read_cohort
from cohortwise.vocabulary import GENE, LABEL, LABELS, LOG, SAMPLE

STAGED_VIEW = "staged_expression"
LOG_VIEW = "log_expression"
STATS_VIEW = "gene_group_stats"
MART_TABLE = "differential_genes"

DATA_TESTS = {
    "staged": (NotNull(GENE), NotNull(SAMPLE), AcceptedValues(LABEL, LABELS)),
    "log": (NotNull(LOG),),
    "mart": (NotNull(GENE), NotNull("abs_mean_diff")),
}

_MART_FOLDERS = (f"{MART_TABLE}_a", f"{MART_TABLE}_b")
_MART_SCHEMA = """
    dataset_accession string, gene_id string,
    responder_mean double, non_responder_mean double, abs_mean_diff double"""

# All warehouses publish the same view and table names, and replacing them is not atomic.
_publish_lock = Lock()


class MissingLayerError(FileNotFoundError):
    """Raised when a job requires a layer that has not been built yet."""


class DataTestFailure(Exception):
    """Raised when at least one data test finds failing rows."""


class Warehouse:
    """The model layers stored under one directory.

    The `published.json` manifest points to the cohort and the mart built from it, so a later
    session can query the same layers without a metastore. Builds alternate between two mart
    directories and write the manifest last, so a failed build leaves the published layers intact.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self._spark = spark
        self._folder = warehouse_dir
        self._pointer = SharedPath(spark, f"{warehouse_dir}/published.json")
        self._report_path = f"{warehouse_dir}/data_tests"

    def build(self, cohort_dir: str) -> "Warehouse":
        """Write the mart, then publish it with the views, replacing any previous versions."""
        cohort = read_cohort(self._spark, cohort_dir)
        log_df = layers.log_layer(layers.stage_cohort(cohort))
        inactive_mart = next(
            name for name in _MART_FOLDERS if name != self._published().get("mart")
        )
        mart_path = SharedPath(self._spark, f"{self._folder}/{inactive_mart}").absolute
        layers.differential_mart(log_df).write.mode("overwrite").parquet(mart_path)
        self._publish(cohort, cohort_dir, mart=inactive_mart)
        with _publish_lock:
            self._spark.sql(f"DROP TABLE IF EXISTS {MART_TABLE}")
            self._spark.catalog.createTable(
                MART_TABLE, mart_path, "parquet", self.mart().schema
            )
        return self

    def publish_views(self, cohort_dir: str) -> "Warehouse":
        """Publish the three views over a cohort, without a mart. Nothing is computed."""
        self._publish(read_cohort(self._spark, cohort_dir), cohort_dir, mart=None)
        return self

    def view(self, name: str) -> DataFrame:
        """Return STAGED_VIEW, LOG_VIEW or STATS_VIEW; raise MissingLayerError if unpublished."""
        return self._views[name]

    def curated(self) -> DataFrame:
        """Return the rows and columns of the log layer used by the analyses."""
        return layers.curate(self.view(LOG_VIEW))

    def mart(self) -> DataFrame:
        """Read the stored mart; raise MissingLayerError if it has not been built."""
        if not (name := self._published().get("mart")):
            raise MissingLayerError(
                f"No mart in {self._folder}; build the models first."
            )
        return self._spark.read.schema(_MART_SCHEMA).parquet(f"{self._folder}/{name}")

    def test(self) -> DataFrame:
        """Run all DATA_TESTS, write the report as CSV, and return it."""
        models = {
            "staged": self.view(STAGED_VIEW),
            "log": self.view(LOG_VIEW),
            "mart": self.mart(),
        }
        results = (
            run_tests(name, models[name], tests) for name, tests in DATA_TESTS.items()
        )
        report = materialize(reduce(DataFrame.unionByName, results))
        write_report(report, self._report_path, "model", "column_name", "test_name")
        return report

    def require_passing_tests(self) -> None:
        """Run `test` and, if any tests fail, raise DataTestFailure listing all of them."""
        failure_messages = [
            f"{result.model}.{result.column_name} {result.test_name}: {result.failures} rows"
            for result in self.test().where(~col("passed")).collect()
        ]
        if failure_messages:
            raise DataTestFailure("; ".join(sorted(failure_messages)))

    @cached_property
    def _views(self) -> dict[str, DataFrame]:
        if not (cohort_dir := self._published().get("cohort")):
            raise MissingLayerError(
                f"No layers in {self._folder}; build the models first."
            )
        return self._register(read_cohort(self._spark, cohort_dir))

    def _published(self) -> dict[str, str | None]:
        return json.loads(self._pointer.read_text()) if self._pointer.exists() else {}

    def _publish(self, cohort: DataFrame, cohort_dir: str, mart: str | None) -> None:
        cohort_path = SharedPath(self._spark, cohort_dir).absolute
        self._pointer.write_text(json.dumps({"cohort": cohort_path, "mart": mart}))
        self._views = self._register(cohort)

    def _register(self, cohort: DataFrame) -> dict[str, DataFrame]:
        read_view = self._spark.table
        with _publish_lock:
            layers.stage_cohort(cohort).createOrReplaceTempView(STAGED_VIEW)
            layers.log_layer(read_view(STAGED_VIEW)).createOrReplaceTempView(LOG_VIEW)
            layers.group_stats(read_view(LOG_VIEW)).createOrReplaceTempView(STATS_VIEW)
            return {
                name: read_view(name) for name in (STAGED_VIEW, LOG_VIEW, STATS_VIEW)
            }
