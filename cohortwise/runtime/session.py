"""SparkSession creation and default configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Applied only where neither the cluster nor the caller has set a value. Results never depend
# on these settings, so the library also runs on an externally created session.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Rows can be heavily skewed by study, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregates joined back to rows are small per partition; a shuffled hash join avoids a sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Long-format expression tables compress to a few bytes per row, so even small files are costly.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "32m",
}
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs, ingestion batches and micro-batches repeat the same stages, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 64


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("cohortwise").config(map=_STARTUP_DEFAULTS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size by bytes.

    Uses `spark.sql.shuffle.partitions`. If that is unset in local mode, uses one partition per
    core instead of Spark's default of 200.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery parallelism so each task lists many study directories."""
    return by_default(spark, _LISTING_PARALLELISM_SETTING, shuffle_partitions(spark))


def use_concurrent_writers(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily use concurrent file writers to avoid a sort when writing a few partitions."""
    return by_default(
        spark,
        _CONCURRENT_WRITERS_SETTING,
        min(n_partitions + 1, _MAX_CONCURRENT_WRITERS),
    )


def configure_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use `shuffle_partitions` state store partitions for streams started in this context."""
    return by_default(spark, _SHUFFLE_PARTITIONS_SETTING, shuffle_partitions(spark))


@contextmanager
def by_default(spark: SparkSession, setting: str, value: int | str) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless it is already set."""
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(setting)
