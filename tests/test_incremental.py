"""Streams and merges must process rows exactly once, regardless of where they are interrupted."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from cohortwise.plans.running_stats import Quarter, RunningStats
from cohortwise.queries.statements import build_statement
from cohortwise.runtime.paths import SharedPath
from cohortwise.sources.tables import Tables
from tests.builders import utc_timestamp
from tests.comparison import assert_same_rows


@pytest.fixture
def tables(spark, tables_dir):
    return Tables(spark, tables_dir)


@pytest.fixture
def crash(monkeypatch):
    """Return a function that injects one failure just before or after a given change commits."""

    def inject_failure(table: str, change_id: str, after_commit: bool) -> None:
        original_make_marker = SharedPath.make_marker

        def failing_make_marker(marker: SharedPath, note: str) -> None:
            is_target = (
                f"/{table}/applied/" in marker.absolute
                and marker.absolute.endswith(change_id)
            )
            if after_commit or not is_target:
                original_make_marker(marker, note)
            if is_target:
                monkeypatch.setattr(SharedPath, "make_marker", original_make_marker)
                raise OSError("made-up crash")

        monkeypatch.setattr(SharedPath, "make_marker", failing_make_marker)

    return inject_failure


def test_loads_are_merged_exactly_once_in_any_order(
    spark, tables, sql, tmp_path, crash
):
    stats = RunningStats(spark, str(tmp_path))
    q4_df = tables.cohort.where(Quarter(2025, 4).contains(col("loaded_at")))
    assert stats.merge(q4_df, "2025Q4")
    assert not stats.merge(q4_df, "2025Q4")
    crash(tmp_path.name, "2025Q2", after_commit=False)
    with pytest.raises(OSError, match="made-up crash"):
        stats.merge_quarters(tables.cohort)
    RunningStats(spark, str(tmp_path)).merge_quarters(tables.cohort)
    assert stats.applied_loads() == ["2025Q4", "2025Q1", "2025Q2", "2025Q3"]
    assert_same_rows(
        stats.read(), sql.sql(build_statement("merge_new_loads_into_stats")).fetchall()
    )
