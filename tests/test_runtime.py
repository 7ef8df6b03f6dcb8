"""Tests for scratch space, concurrent actions and the CSV writers."""

from types import SimpleNamespace

import pytest

from cohortwise.runtime.actions import run_concurrently
from cohortwise.runtime.paths import SharedPath
from cohortwise.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_dir,
    short_lived_scratch,
)
from cohortwise.runtime.session import (
    limit_listing_parallelism,
    configure_state_partitions,
)
from cohortwise.sinks.reports import write_matrices, write_report
from tests.builders import read_csv


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_dir(SimpleNamespace(conf={}, sparkContext=mock_context), "table")


def test_short_lived_scratch_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert scoped_df.count() == 3
    assert not any(SharedPath(spark, path).exists() for path in scoped_df.inputFiles())
    assert outer_df.count() == materialize(spark.range(3)).count() == 3


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), SharedPath(
        spark, str(tmp_path)
    ).temporary_folder():
        pass
    assert tmp_path.exists()


def test_spark_conf_is_restored_after_temporary_overrides(spark):
    original_conf = spark.conf.getAll
    with limit_listing_parallelism(spark), configure_state_partitions(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


def test_run_concurrently_raises_after_remaining_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_write_report_preserves_special_characters_in_ids(spark, tmp_path):
    ids = [" padded ", '"quoted"', "a,b", "back\\slash", "two\nlines"]
    write_report(
        spark.createDataFrame(zip(ids), ["id"]), str(tmp_path / "report"), "id"
    )
    assert [row["id"] for row in read_csv(tmp_path / "report")] == ids


def test_write_matrices_paginates_and_repeats_header(spark, tmp_path):
    rows = [
        ("S", row_no, f'"{row_no}', ["a,b", "c"], [row_no / 2, 0.0])
        for row_no in (3, 1, 2)
    ]
    columns = ["dataset_accession", "row_no", "sample_id", "gene_ids", "values"]
    write_matrices(
        spark.createDataFrame(rows, columns), str(tmp_path / "out"), page_rows=2
    )
    first_page, second_page = map(
        read_csv, sorted(tmp_path.glob("out/dataset_accession=S/page=*"))
    )
    assert [row["sample_id"] for row in first_page] == ['"1', '"2']
    assert second_page == [{"sample_id": '"3', "a,b": "1.5", "c": "0.0"}]
