"""Tests for per-study job overhead, excluding the cost of processing rows."""

import pytest
from pyspark.errors import AnalysisException

from cohortwise.plans import end_to_end
from cohortwise.runtime.paths import SharedPath
from cohortwise.sinks.cohort_store import CohortStore
from cohortwise.sources.study_files import SERIES, WORKBOOK, read_files, unpack_archive
from cohortwise.sources.tables import Tables
from tests.comparison import assert_same_rows


@pytest.fixture
def jvm_calls(spark, monkeypatch):
    """Return a function that counts an action's Py4J calls, excluding object cleanup commands."""

    def count_calls(action) -> int:
        client = spark.sparkContext._gateway._gateway_client
        commands = []
        original_send = client.send_command
        with monkeypatch.context() as patch:
            patch.setattr(
                client,
                "send_command",
                lambda command: commands.append(command) or original_send(command),
            )
            action()
        return sum(not command.startswith("m\n") for command in commands)

    return count_calls


def test_directory_listing_avoids_per_entry_jvm_calls(spark, tmp_path, jvm_calls):
    names = [f"study {i:03}%" for i in range(200)]
    for name in names:
        (tmp_path / name).mkdir()
    directory = SharedPath(spark, str(tmp_path))
    assert directory.names() == names
    assert jvm_calls(directory.names) < 50


def test_file_listing_avoids_per_file_jvm_calls(spark, tmp_path, jvm_calls):
    baseline_calls = jvm_calls(lambda: read_files(spark, str(tmp_path), SERIES))
    for i in range(200):
        (tmp_path / f"{i}_family.soft").touch()
    assert (
        jvm_calls(lambda: read_files(spark, str(tmp_path), SERIES))
        < baseline_calls + 50
    )
    assert read_files(spark, str(tmp_path), SERIES).count() == 200


def test_study_filter_avoids_per_study_jvm_calls(spark, tmp_path, jvm_calls):
    def read_study_files(*studies):
        return read_files(spark, str(tmp_path), SERIES, studies)

    for stem in ("it%27s %C3%A9", "other"):
        (tmp_path / f"{stem}_family.soft").write_text("^SAMPLE = made up")
    baseline_calls = jvm_calls(lambda: read_study_files("one"))
    assert (
        jvm_calls(lambda: read_study_files(*map(str, range(200)))) < baseline_calls + 50
    )
    assert [
        row.dataset_accession for row in read_study_files("it's \xe9", "").collect()
    ] == ["it's \xe9"]
    assert read_study_files().isEmpty()


def test_analyses_use_cache_instead_of_rereading_study_files(
    spark, small_dir, tmp_path, monkeypatch, capsys
):
    tables = Tables(spark, small_dir)
    input_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    unpack_archive(tables.series_archive, input_dir, SERIES)
    unpack_archive(tables.workbook_archive, input_dir, WORKBOOK)
    for analysis in ("export_pca", "export_candidates"):
        monkeypatch.setattr(
            end_to_end, analysis, lambda layers, _: layers.curated().explain()
        )
    end_to_end.run_all(tables.registry, input_dir, str(output_dir))
    assert capsys.readouterr().out.count("InMemoryTableScan") == 2
    assert {file.suffix for file in output_dir.glob("analysis/heatmaps/*/*/*")} == {
        ".csv"
    }


def test_store_create_writes_only_data_files_and_never_overwrites(
    spark, small_dir, tmp_path
):
    cohort_df = Tables(spark, small_dir).cohort
    store = CohortStore(spark, str(tmp_path / "store"))
    store.create(cohort_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.create(cohort_df.limit(1))
    assert_same_rows(store.read(), cohort_df)
    assert {file.suffix for file in tmp_path.glob("store/*/*")} == {".parquet"}
