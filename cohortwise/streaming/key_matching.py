"""Track which samples have no matrix column yet, as records and sheets arrive independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when
from pyspark.sql.streaming import StreamingQuery

from cohortwise.operators.metadata import apply_rules
from cohortwise.operators.sheets import select_expression_sheets, extract_header_keys
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.actions import persisted
from cohortwise.sinks.upsert import UpsertTable
from cohortwise.streaming.base import start_batches
from cohortwise.vocabulary import SAMPLE_KEY, STUDY

_JOIN_KEYS = [STUDY, SAMPLE_KEY]
_RECORD_COLUMNS = ("record_id", *_JOIN_KEYS, "updated_at")
_SHEET_KEYS_SCHEMA = """
    dataset_accession string, expression_sample_key string, received_at timestamp,
    sheet_id bigint"""
_MATCHES_SCHEMA = """
    record_id bigint, dataset_accession string, expression_sample_key string, updated_at timestamp,
    sheet_id bigint, ready_at timestamp"""


class KeyMatches:
    """Matches each keyed record to the earliest sheet in its study that contains its sample key.

    A stream-stream join would pair each record with every matching sheet, and could not retract a
    match when an earlier sheet arrives late. Instead, both streams are unioned into one query that
    keeps only the earliest sheet per key and rematches records whose keys appear in a batch's
    sheets. Each batch reads only its own studies' buckets from the two stored tables.
    """

    def __init__(self, spark: SparkSession, output_dir: str, registry: DataFrame):
        self._output_dir = output_dir
        self._registry = registry
        self._offers = UpsertTable(
            spark, f"{output_dir}/offers", _SHEET_KEYS_SCHEMA, _JOIN_KEYS
        )
        self._matches = UpsertTable(
            spark, f"{output_dir}/matches", _MATCHES_SCHEMA, [*_JOIN_KEYS, "record_id"]
        )

    def start(
        self, records: DataFrame, sheets: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on streams of sample records and sheet headers."""
        record_keys = (
            apply_rules(records, self._registry)
            .where("registered")
            .select(*_RECORD_COLUMNS)
        )
        headers = extract_header_keys(select_expression_sheets(sheets, self._registry))
        sheet_keys = headers.select(*_JOIN_KEYS, "received_at", "sheet_id")
        events = record_keys.unionByName(sheet_keys, allowMissingColumns=True)
        return start_batches(events, self._apply, self._output_dir, interval)

    def read(self) -> DataFrame:
        """Return one row per record; `sheet_id` and `ready_at` are null until it is matched."""
        return self._matches.read().drop("updated_at")

    def _apply(self, events: DataFrame, batch_id: int) -> None:
        with persisted(events):
            keyed_events = events.where(col(SAMPLE_KEY).isNotNull())
            sheet_keys = keyed_events.where(col("sheet_id").isNotNull()).drop(
                "record_id", "updated_at"
            )
            affected_keys = sheet_keys.select(*_JOIN_KEYS).distinct()
            self._offers.upsert(
                self._best_offers(sheet_keys, affected_keys), f"batch-{batch_id}"
            )
            self._matches.upsert(
                self._rematch(keyed_events, affected_keys), f"batch-{batch_id}"
            )

    def _best_offers(
        self, sheet_keys: DataFrame, affected_keys: DataFrame
    ) -> DataFrame:
        existing = self._offers.read(matching=affected_keys)
        earliest = F.min(struct("received_at", "sheet_id")).alias("earliest")
        return (
            sheet_keys.unionByName(existing)
            .groupBy(*_JOIN_KEYS)
            .agg(earliest)
            .select(*_JOIN_KEYS, "earliest.*")
        )

    def _rematch(self, events: DataFrame, affected_keys: DataFrame) -> DataFrame:
        """Match the batch's records, and rematch stored records whose keys appear in its sheets."""
        new_records = events.where(col("record_id").isNotNull()).select(
            *_RECORD_COLUMNS
        )
        affected_records = self._matches.read(matching=affected_keys).select(
            *_RECORD_COLUMNS
        )
        sheet_keys = self._offers.read(matching=events.select(*_JOIN_KEYS).distinct())
        matched = join_summary(
            new_records.unionByName(affected_records), sheet_keys, _JOIN_KEYS, "left"
        )
        ready_at = when(
            col("sheet_id").isNotNull(), greatest("received_at", "updated_at")
        )
        return matched.withColumn("ready_at", ready_at)
