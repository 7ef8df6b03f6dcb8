"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the optimizer accurate
size statistics, so that it only broadcasts a join side that is known to be small.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortwise.runtime.paths import SharedPath
from cohortwise.runtime.session import is_local

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted on application or scratch scope exit."""
    parent = _scoped_scratch_dir.get() or _run_folder(spark, _shared_root(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch data on exit, so a streaming query cannot fill the disk."""
    batch_dir = scratch_dir(spark, "batch")
    with SharedPath(spark, batch_dir).temporary_folder():
        token = _scoped_scratch_dir.set(batch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(frame: DataFrame, *folder_columns: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back to avoid recomputation.

    The output is partitioned by `folder_columns`, so filters on them get partition pruning.
    """
    return _write_and_reload(
        scratch_dir(frame.sparkSession, "table"), frame, *folder_columns
    )


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of `build_result` and delete its intermediate tables."""
    path = scratch_dir(spark, "table")
    with short_lived_scratch(spark):
        return _write_and_reload(path, build_result())


def materialize_together(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one job, so that shared shuffles run only once.

    Columns with the same name must have the same type.
    """
    spark = frames[0].sparkSession
    path = scratch_dir(spark, "tables")
    tagged = (frame.withColumn("frame_no", lit(i)) for i, frame in enumerate(frames))
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    combined.write.partitionBy("frame_no").parquet(path)
    materialized = []
    for i, frame in enumerate(frames):
        partition_dir = f"{path}/frame_no={i}"
        SharedPath(spark, partition_dir).make_folder()
        materialized.append(spark.read.schema(frame.schema).parquet(partition_dir))
    return materialized


def _write_and_reload(path: str, frame: DataFrame, *folder_columns: str) -> DataFrame:
    frame.write.parquet(path, partitionBy=list(folder_columns) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file:{Path(tempfile.gettempdir()).resolve()}"


@cache
def _run_folder(spark: SparkSession, root: str) -> str:
    run_dir = f"{root}/cohortwise-{uuid.uuid4().hex}"
    if not is_local(spark) and SharedPath(spark, root).absolute.startswith("file:"):
        log.warning("%s is a local path; every executor must have it mounted.", root)
    SharedPath(spark, run_dir).make_folder_until_exit()
    return run_dir
