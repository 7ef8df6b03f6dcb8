"""Tables backed by a streaming aggregation: Spark holds the state and changed rows are upserted."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from cohortwise.functions.dates import utc_date
from cohortwise.functions.numeric import has_finite_log, is_present
from cohortwise.functions.samples import is_labeled
from cohortwise.operators.layers import curated_logs, group_means
from cohortwise.runtime.session import by_default
from cohortwise.sinks.upsert import UpsertTable
from cohortwise.streaming.base import start_batches, upsert_batch
from cohortwise.vocabulary import BASELINE, GENE, SAMPLE, STUDY

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class _LiveAggregate(ABC):
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output_dir: str):
        self._output_dir = output_dir
        self._table = UpsertTable(spark, f"{output_dir}/table", self.schema, self.keys)

    def start(
        self, cohort_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of cohort rows."""
        write_batch = partial(upsert_batch, self._table)
        return start_batches(
            self.aggregate(cohort_rows), write_batch, self._output_dir, interval
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read()

    @staticmethod
    @abstractmethod
    def aggregate(cohort_rows: DataFrame) -> DataFrame:
        """Apply the table's aggregation to a batch or streaming DataFrame."""


class LiveMart(_LiveAggregate):
    """Mean expression differences per study and gene. A gene appears once both labels have rows."""

    schema = """
        dataset_accession string, gene_id string, responder_rows bigint, non_responder_rows bigint,
        responder_mean double, non_responder_mean double, abs_mean_diff double"""
    keys = (STUDY, GENE)

    def start(
        self, cohort_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. State grows with the mart, so it defaults to off-heap RocksDB."""
        with by_default(
            cohort_rows.sparkSession, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER
        ):
            return super().start(cohort_rows, interval)

    @staticmethod
    def aggregate(cohort_rows: DataFrame) -> DataFrame:
        return group_means(curated_logs(cohort_rows))


class DailyQuality(_LiveAggregate):
    """Counts of rows the model layers would drop or fail a test on, per study and UTC load date."""

    schema = """
        dataset_accession string, load_date date, row_count bigint, null_id_rows bigint,
        null_value_rows bigint, bad_log_rows bigint, bad_label_rows bigint,
        not_baseline_rows bigint"""
    keys = (STUDY, "load_date")

    @staticmethod
    def aggregate(cohort_rows: DataFrame) -> DataFrame:
        value = col("expression")
        violations = {
            "null_id_rows": col(GENE).isNull() | col(SAMPLE).isNull(),
            "null_value_rows": ~is_present(value),
            "bad_log_rows": is_present(value) & ~has_finite_log(value),
            "bad_label_rows": ~is_labeled(),
            "not_baseline_rows": ~col("timepoint").eqNullSafe(BASELINE),
        }
        return cohort_rows.groupBy(
            STUDY, utc_date(col("loaded_at")).alias("load_date")
        ).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
