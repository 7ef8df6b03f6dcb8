"""Maintain the latest metadata per sample from a stream of new, duplicate and updated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from cohortwise import schemas
from cohortwise.operators.metadata import apply_rules
from cohortwise.runtime.actions import persisted
from cohortwise.sinks.upsert import UpsertTable
from cohortwise.streaming.base import start_batches
from cohortwise.vocabulary import LABEL, SAMPLE, SAMPLE_KEY, STUDY

_KEYS = [STUDY, SAMPLE]
_SCHEMA = """
    dataset_accession string, sample_id string, record_id bigint, updated_at timestamp,
    response_label string, timepoint string, expression_sample_key string, version_count bigint"""


class LatestSamples:
    """Keeps each sample's most recently updated record, and counts all its versions.

    Records from unregistered studies or without a sample id are quarantined unmodified, so they
    can be replayed once the registry or the record is fixed.
    """

    def __init__(self, spark: SparkSession, output_dir: str, registry: DataFrame):
        self._spark = spark
        self._output_dir = output_dir
        self._registry = registry
        self._table = UpsertTable(spark, f"{output_dir}/samples", _SCHEMA, _KEYS)
        self._quarantine = f"{output_dir}/quarantine"

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on a stream of sample records."""
        reason = when(~col("registered"), "unknown_study").when(
            coalesce(SAMPLE, lit("")) == "", "no_sample_id"
        )
        parsed = apply_rules(
            records.withColumn("submitted", col("attributes")), self._registry
        )
        validated = parsed.withColumn("reason", reason)
        rejected = validated.where(col("reason").isNotNull())
        updates = _get_latest_records(validated.where(col("reason").isNull()))
        combined = updates.unionByName(rejected, allowMissingColumns=True)
        return start_batches(combined, self._apply, self._output_dir, interval)

    def read(self) -> DataFrame:
        """Return the latest record for each study and sample."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the quarantined records, each with its `reason` and `batch`."""
        schema = f"{schemas.PHENOTYPES}, reason string, batch bigint"
        return self._spark.read.schema(schema).parquet(self._quarantine)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_attributes = col("submitted").alias("attributes")
        with persisted(batch_df):
            rejected = batch_df.where(col("reason").isNotNull())
            rejected = rejected.select(
                "record_id", STUDY, raw_attributes, "updated_at", "reason"
            )
            rejected.write.mode("overwrite").parquet(
                f"{self._quarantine}/batch={batch_id}"
            )
            self._table.upsert(
                batch_df.where(col("reason").isNull()), f"batch-{batch_id}"
            )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return each sample's latest record and version count, using constant state per sample."""
    version = struct("updated_at", "record_id", LABEL, "timepoint", SAMPLE_KEY)
    return (
        records.groupBy(*_KEYS)
        .agg(F.max(version).alias("latest"), count("*").alias("version_count"))
        .select(*_KEYS, "latest.*", "version_count")
    )
