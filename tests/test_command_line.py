"""CLI tests that run each pipeline stage against the persisted output of the previous stage."""

import json

import pytest

from cohortwise.cli import main
from cohortwise.plans.warehouse import (
    LOG_VIEW,
    MART_TABLE,
    STAGED_VIEW,
    STATS_VIEW,
    Warehouse,
)
from cohortwise.queries import models
from cohortwise.sources.registry import read_registry
from tests.awkward import EDGE_SHEET
from tests.builders import read_csv, soft_text, make_workbook
from tests.comparison import as_tuples, assert_same_rows

REGISTRY = """
datasets:
  - accession: S1
    source_type: archive
    sample_id_column: geo_accession
    response_label_fields:
      - characteristics_ch1.0.benefit
    timepoint_fields: [characteristics_ch1.1.week]
    response_mapping:
      yes: responder
      no: non_responder
    baseline_values: [0]
  - accession: S2
    sample_id_column: title
    timepoint_fields:
"""


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Return a working directory with one study ingested and its models built."""
    work_dir = tmp_path_factory.mktemp("stages")
    benefits = {"Pt1": "yes", "Pt2": "yes", "Pt3": "no", "Pt4A": "no"}
    samples = {
        patient: [
            ("title", patient),
            ("geo_accession", f"X{i}"),
            ("characteristics_ch1", f"benefit: {benefit}"),
            ("characteristics_ch1", "week: 0"),
        ]
        for i, (patient, benefit) in enumerate(benefits.items(), start=1)
    }
    (work_dir / "in").mkdir()
    (work_dir / "in" / "S1_family.soft").write_bytes(soft_text(samples))
    (work_dir / "in" / "S1_matrix.xlsx").write_bytes(
        make_workbook({"FPKM": EDGE_SHEET})
    )
    (work_dir / "registry.yml").write_text(REGISTRY)
    assert (
        run(
            "ingest-files",
            work_dir / "registry.yml",
            work_dir / "in",
            work_dir / "ingested",
        )
        == 0
    )
    assert (
        run(
            "build-models",
            work_dir / "ingested" / "baseline_long",
            work_dir / "warehouse",
        )
        == 0
    )
    return work_dir


def test_yaml_and_json_registries_preserve_values_as_strings(spark, home):
    entries = sorted(as_tuples(read_registry(spark, str(home / "registry.yml"))))
    assert entries[0][5:7] == (
        [
            {"name": "yes", "value": "responder"},
            {"name": "no", "value": "non_responder"},
        ],
        ["0"],
    )
    assert entries[1] == (2, "S2", "title", *[None] * 5)
    (home / "registry.json").write_text(
        json.dumps({"datasets": [{"accession": "S3"}]}, indent=2)
    )
    assert as_tuples(read_registry(spark, str(home / "registry.json"))) == [
        (1, "S3", *[None] * 6)
    ]


def test_data_tests_pass_on_clean_cohort(home):
    assert run("test-models", home / "warehouse") == 0
    assert [row["passed"] for row in read_csv(home / "warehouse" / "data_tests")] == [
        "true"
    ] * 6


def test_rebuild_replaces_layers_and_failed_data_tests_exit_nonzero(
    spark, home, small_dir, tmp_path
):
    assert run("build-models", home / "ingested" / "baseline_long", tmp_path) == 0
    assert run("build-models", f"{small_dir}/stored_cohort.parquet", tmp_path) == 0
    assert_same_rows(
        spark.table(STAGED_VIEW), models.stage_expression(spark, small_dir)
    )
    assert_same_rows(spark.table(LOG_VIEW), models.log_expression(spark, small_dir))
    assert_same_rows(spark.table(STATS_VIEW), models.gene_group_stats(spark, small_dir))
    assert {row[0] for row in spark.table(MART_TABLE).collect()} == {
        "EDGE",
        "DIRTY",
        "ONE_GENE",
    }
    assert run("test-models", tmp_path) == 1
    assert len(read_csv(tmp_path / "data_tests")) == 6


@pytest.mark.parametrize("analysis", ["pca", "heatmaps", "candidates"])
def test_analyses_fail_when_models_are_not_built(spark, tmp_path, analysis, caplog):
    assert run(analysis, tmp_path / "never built", tmp_path / "out") == 1
    assert "build the models first" in caplog.text
    assert not (tmp_path / "out").exists()


def test_heatmap_lists_non_responders_first_with_gene_id_columns(home, tmp_path):
    assert run("heatmaps", home / "warehouse", tmp_path, "--genes", 3) == 0
    rows = read_csv(tmp_path / "heatmaps" / "dataset_accession=S1")
    assert {part.suffix for part in tmp_path.rglob("part-*")} == {".csv"}
    assert [row["sample_id"] for row in rows] == ["X3", "X4", "X1", "X2"]
    assert list(rows[3].items()) == [
        ("sample_id", "X2"),
        ("A", "5.0"),
        ("B", "1.0"),
        ("D", "0.0"),
    ]


def test_candidates_are_written_in_rank_order(home, tmp_path):
    assert run("candidates", home / "warehouse", tmp_path) == 0
    assert [row["gene_id"] for row in read_csv(tmp_path / "candidate_genes")] == list(
        "BADC"
    )


def test_pca_and_explore_agree_without_duplicate_measurements(home, tmp_path):
    assert run("pca", home / "warehouse", tmp_path / "modeled") == 0
    assert (
        run("explore", home / "ingested" / "baseline_long", tmp_path / "explored") == 0
    )
    for output_dir in (tmp_path / "modeled", tmp_path / "explored"):
        scores = [float(row["pc1"]) for row in read_csv(output_dir / "pca_coordinates")]
        assert scores == pytest.approx(
            [-1.030320, -2.470046, 1.540663, 1.959703], abs=1e-6
        )
        ratios = [
            float(row["ratio"])
            for row in read_csv(output_dir / "pca_explained_variance")
        ]
        assert ratios == pytest.approx([0.836048, 0.134065], abs=1e-6)
    reports = {path.name: read_csv(path) for path in (tmp_path / "explored").iterdir()}
    assert [row["gene_id"] for row in reports["variable_genes"]] == list("BDAEC")
    assert [row["sample_id"] for row in reports["sample_summary"]] == [
        "X3",
        "X4",
        "X1",
        "X2",
    ]
    assert [row["sample_count"] for row in reports["class_balance"]] == ["2", "2"]
    assert [row["baseline_rows"] for row in reports["cohort_overview"]] == ["17", "17"]


def test_dense_matrix_output_includes_gene_order(spark, home, tmp_path):
    assert run("matrices", home / "warehouse", tmp_path) == 0
    genes = spark.read.parquet(str(tmp_path / "matrix_genes"))
    assert_same_rows(
        genes, [("S1", i, gene) for i, gene in enumerate("ABCDE", start=1)]
    )


def test_saves_named_query_result(spark, small_dir, tmp_path):
    assert (
        run("query", "stage_expression", small_dir, "--save-to", tmp_path / "saved")
        == 0
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_same_rows(saved_df, models.stage_expression(spark, small_dir))


def test_ingests_study_with_custom_layout(spark, home, tmp_path):
    characteristics = [
        ("characteristics_ch1", value) for value in ("benefit: yes", "week: 0")
    ]
    series = soft_text(
        {"X1": [("geo_accession", "X1"), ("donor", "D1"), *characteristics]}
    )
    sheet = [["Symbol", "D1.baseline"], ["A", 2]]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "S1_family.soft").write_bytes(series)
    (tmp_path / "in" / "S1_matrix.xlsx").write_bytes(make_workbook({"TPM": sheet}))
    layout_args = [
        "--sheet",
        "TPM",
        "--gene-header",
        "Symbol",
        "--patient-field",
        "donor",
    ]
    assert (
        run(
            "ingest-files",
            home / "registry.yml",
            tmp_path / "in",
            tmp_path,
            *layout_args,
        )
        == 0
    )
    assert as_tuples(spark.read.parquet(str(tmp_path / "baseline_long"))) == [
        ("A", "D1.baseline", 2.0, "X1", "D1", "responder", "baseline", "S1")
    ]


def test_strict_run_applies_per_study_layouts(spark, tmp_path, caplog):
    custom_layout = dict(
        sheet_name="TPM",
        gene_column="Id",
        patient_field="donor",
        baseline_suffix="_pre",
    )
    rules = {
        "sample_id_column": "title",
        "response_label_fields": ["benefit"],
        "timepoint_fields": ["week"],
        "response_mapping": {"yes": "responder"},
        "baseline_values": ["0"],
    }
    entries = [
        {"accession": "OWN", "layout": custom_layout},
        {"accession": "USUAL"},
        {"accession": "BAD"},
    ]
    (tmp_path / "registry.json").write_text(
        json.dumps({"datasets": [e | rules for e in entries]})
    )
    series = soft_text(
        {"X": [("title", "P"), ("donor", "D"), ("benefit", "yes"), ("week", "0")]}
    )
    sheets = {
        "FPKM": [["Gene", "P.baseline"], ["A", 1]],
        "TPM": [["Id", "D_pre"], ["B", 2]],
    }
    (tmp_path / "in").mkdir()
    for study, study_sheets in {
        "OWN": sheets,
        "USUAL": sheets,
        "BAD": {"TPM": sheets["TPM"]},
    }.items():
        (tmp_path / "in" / f"{study}_family.soft").write_bytes(series)
        (tmp_path / "in" / f"{study}_matrix.xlsx").write_bytes(
            make_workbook(study_sheets)
        )

    assert (
        run("run", tmp_path / "registry.json", tmp_path / "in", tmp_path, "--strict")
        == 1
    )
    assert "Rejected: 1 no_matrix" in caplog.text
    assert sorted(
        as_tuples(spark.read.parquet(str(tmp_path / "ingested" / "baseline_long")))
    ) == [
        ("A", "P.baseline", 1.0, "P", "P", "responder", "baseline", "USUAL"),
        ("B", "D_pre", 2.0, "P", "D", "responder", "baseline", "OWN"),
    ]


def test_failed_rebuild_keeps_views_and_mart_consistent(spark, home, tmp_path):
    # Simulate a corrupt input file.
    (tmp_path / "cohort.parquet").write_bytes(b"not Parquet")
    warehouse_dir = str(tmp_path / "warehouse")
    Warehouse(spark, warehouse_dir).build(str(home / "ingested" / "baseline_long"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Warehouse(spark, warehouse_dir).build(str(tmp_path / "cohort.parquet"))
    assert (spark.table(LOG_VIEW).count(), spark.table(MART_TABLE).count()) == (17, 4)
    reopened = Warehouse(spark, warehouse_dir)
    assert (reopened.curated().count(), reopened.mart().count()) == (17, 4)
