"""Gene statistics across all studies, updated incrementally without rereading earlier loads."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, sqrt, try_divide, var_pop

from cohortwise.functions.dates import utc_date
from cohortwise.operators.layers import curated_logs_with_load_time
from cohortwise.sinks.upsert import UpsertTable
from cohortwise.vocabulary import GENE, LABEL, LOG

_KEYS = [GENE, LABEL]
_SCHEMA = """
    gene_id string, response_label string,
    row_count bigint, mean double, squared_deviations double, last_loaded_at timestamp"""


@dataclass(frozen=True, order=True)
class Quarter:
    """A UTC calendar quarter."""

    year: int
    number: int

    def __str__(self) -> str:
        return f"{self.year}Q{self.number}"

    def contains(self, timestamp: Column) -> Column:
        """Return a range predicate that Parquet can push down to skip other quarters' row groups."""
        start = datetime(self.year, 3 * self.number - 2, 1, tzinfo=UTC)
        end = datetime(
            self.year + self.number // 4, 3 * (self.number % 4) + 1, 1, tzinfo=UTC
        )
        return (timestamp >= start) & (timestamp < end)


class RunningStats:
    """A stored table of count, mean and standard deviation of log expression per gene and label."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, _KEYS)

    def read(self) -> DataFrame:
        """Return statistics over all merged loads. Standard deviation is null for a single row."""
        stddev = sqrt(try_divide("squared_deviations", col("row_count") - 1))
        return self._table.read().select(
            *_KEYS,
            "row_count",
            col("mean").alias("mean_log2_expression"),
            stddev.alias("std_log2_expression"),
            "last_loaded_at",
        )

    def applied_loads(self) -> list[str]:
        """Return the ids of the merged loads, oldest first."""
        return self._table.applied()

    def merge(self, load_df: DataFrame, load_id: str) -> bool:
        """Upsert statistics for the load's genes. Return False if the load was already merged."""
        load_stats = (
            curated_logs_with_load_time(load_df)
            .groupBy(*_KEYS)
            .agg(
                count("*").alias("new_count"),
                avg(LOG).alias("new_mean"),
                (var_pop(LOG) * count("*")).alias("new_deviations"),
                F.max("loaded_at").alias("new_loaded_at"),
            )
        )
        joined = load_stats.join(self._table.read(), _KEYS, "left")
        joined = joined.fillna(0, ["row_count", "mean", "squared_deviations"])
        # Chan, Golub and LeVeque's pairwise update avoids catastrophic cancellation in sums of squares.
        total_count = col("row_count") + col("new_count")
        delta = col("new_mean") - col("mean")
        weight = col("new_count") / total_count
        squared_deviations = col("squared_deviations") + col("new_deviations")
        merged = joined.select(
            *_KEYS,
            total_count.alias("row_count"),
            (col("mean") + delta * weight).alias("mean"),
            (squared_deviations + delta * delta * weight * col("row_count")).alias(
                "squared_deviations"
            ),
            greatest("last_loaded_at", "new_loaded_at").alias("last_loaded_at"),
        )
        return self._table.upsert(merged, load_id)

    def merge_quarters(self, cohort: DataFrame) -> None:
        """Merge a cohort as one load per quarter of `loaded_at`. Pass only completed quarters."""
        load_date = utc_date(col("loaded_at"))
        quarter_rows = (
            cohort.select(F.year(load_date), F.quarter(load_date))
            .dropna()
            .distinct()
            .collect()
        )
        for quarter in sorted(Quarter(*row) for row in quarter_rows):
            self.merge(cohort.where(quarter.contains(col("loaded_at"))), str(quarter))
