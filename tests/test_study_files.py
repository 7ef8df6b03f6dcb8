"""Tests for reading and ingesting series files and workbooks."""

import gzip
import shutil
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortwise.plans.submissions import scan_series, scan_workbooks
from cohortwise.queries import ingestion
from cohortwise.queries.statements import build_statement
from cohortwise.sources.xlsx import read_sheet_rows
from tests.brute_force import extract_files
from tests.builders import make_workbook, workbook_from_xml, write_tables
from tests.comparison import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def extracted(tables_dir):
    return extract_files(tables_dir)


@pytest.fixture(scope="module")
def extracted_sql(extracted, tables_dir, tmp_path_factory):
    """Yield a DuckDB connection over the extracted tables and the cohort built from them."""
    extracted_dir = write_tables(tmp_path_factory.mktemp("extracted"), extracted.tables)
    shutil.copy(Path(tables_dir, "study_registry.parquet"), extracted_dir)
    with connect_duckdb(extracted_dir) as conn:
        cohort_query = build_statement("build_baseline_cohort")
        conn.execute(f"CREATE OR REPLACE TABLE stored_cohort AS {cohort_query}")
        conn.execute(f"CREATE TABLE cells AS {build_statement('unpivot_expression')}")
        yield conn


@pytest.fixture(scope="module")
def expected_summary(extracted, extracted_sql):
    registry_rows = extracted_sql.sql("SELECT accession FROM study_registry").fetchall()
    registered_studies = {accession for (accession,) in registry_rows}
    cell_counts = dict(
        extracted_sql.sql("SELECT #1, count(*) FROM cells GROUP BY ALL").fetchall()
    )
    summary_by_study = {
        row[0]: row
        for row in extracted_sql.sql(build_statement("run_summary")).fetchall()
    }

    def build_summary_row(study):
        _, outcome, *counts = summary_by_study.get(study, (study, "no_sample_id_field"))
        if study not in extracted.with_series:
            outcome = "no_series"
        if study not in registered_studies:
            outcome = "unknown_study"
        if outcome != "accepted":
            return study, outcome, *[None] * 5
        return study, outcome, counts[0], cell_counts.get(study, 0), *counts[2:]

    return [build_summary_row(study) for study in extracted.studies]


def test_series_scan_matches_reference_parser(spark, tables_dir, extracted):
    assert_same_rows(ingestion.series_sample_scan(spark, tables_dir), extracted.fields)


def test_workbook_scan_matches_reference_parser(spark, tables_dir, extracted_sql):
    expected = extracted_sql.sql("SELECT * EXCLUDE (sheet_id) FROM cells").fetchall()
    assert_same_rows(ingestion.workbook_matrix_scan(spark, tables_dir), expected)


def test_study_files_to_top_genes_end_to_end(spark, tables_dir, extracted_sql):
    expected = extracted_sql.sql(build_statement("top_differential_genes")).fetchall()
    assert_same_rows(ingestion.study_files_to_top_genes(spark, tables_dir), expected)


def test_series_lines_are_split_on_first_delimiter(spark, tmp_path):
    text = (
        "!Sample_title = outside any record\r\n"
        "^SAMPLE = one=1 \r\n"
        "!Sample_note = a = b\r\n"
        "#comment = skipped\r\n"
        "!Sample_characteristics_ch1 = site : node: axillary\r\n"
        "!Sample_no equals sign\r\n"
        "!Sample_note =\r\n"
        "!Sample_characteristics_ch1 = no colon\r\n"
        "!Sample_note= 10^6\rc\r\n"
        "!sample_table_begin = skipped\r\n"
        "^PLATFORM = P\r\n"
        "!Sample_title = after the record\r\n"
        "^SAMPLE=two\n"
        "!Sample_title\t=\N{NO-BREAK SPACE}last line"
    )
    (tmp_path / "S_family.soft.gz").write_bytes(gzip.compress(text.encode()))
    assert_same_rows(
        scan_series(spark, str(tmp_path)).fields,
        [
            ("S", "one=1", "note", "a = b,,10^6\rc"),
            ("S", "one=1", "characteristics_ch1.0.site", "node: axillary"),
            ("S", "one=1", "characteristics_ch1.1.no colon", ""),
            ("S", "two", "title", "last line"),
        ],
    )


_TEXT = st.text(
    st.characters(categories=("L", "N", "P", "S", "Zs")), min_size=1, max_size=6
)
_GRID = st.lists(st.lists(st.none() | _TEXT | st.integers(), max_size=30), max_size=5)


@settings(max_examples=60, deadline=None, database=None)
@given(_GRID, st.booleans(), st.sampled_from(["", "/xl/"]))
def test_sheets_round_trip(grid, use_shared_strings, path_prefix):
    content = make_workbook(
        {"Other": [["x"]], "FPKM": grid}, use_shared_strings, path_prefix
    )
    parsed_cells = {
        (row_no, i): text
        for row_no, row in read_sheet_rows(content, "FPKM")
        for i, text in enumerate(row)
    }
    written_cells = {
        (row_idx + 1, i): value
        for row_idx, row in enumerate(grid)
        for i, value in enumerate(row)
    }
    assert {
        position: text for position, text in parsed_cells.items() if text is not None
    } == {
        position: str(value)
        for position, value in written_cells.items()
        if value is not None
    }


def test_sheet_reader_handles_missing_cell_refs_formulas_errors_and_phonetic_hints():
    rows_xml = (
        '<row><c t="s"><v>0</v></c><c s="1"/><c><f>1+1</f><v>2.50</v></c></row>'
        '<row r="7"><c r="B7" t="e"><v>#DIV/0!</v></c><c t="s"><v>1</v></c></row><row/>'
    )
    shared_strings_xml = "<si><t>Gene</t><rPh><t>hint</t></rPh></si><si><t/></si>"
    assert list(
        read_sheet_rows(
            workbook_from_xml({"FPKM": rows_xml}, shared_strings_xml), "FPKM"
        )
    ) == [
        (1, ["Gene", None, "2.50"]),
        (7, [None, "#DIV/0!"]),
    ]


def test_workbook_scan_tolerates_corrupt_files(spark, tmp_path):
    # Simulate corruption by overwriting a different byte of a valid workbook in each file.
    valid_bytes = make_workbook({"FPKM": [["Gene", "P1.baseline"], ["G1", 1]]})
    for offset in range(len(valid_bytes)):
        corrupt_bytes = (
            valid_bytes[:offset]
            + bytes([offset * 37 % 256])
            + valid_bytes[offset + 1 :]
        )
        (tmp_path / f"S{offset}_matrix.xlsx").write_bytes(corrupt_bytes)
    errors = [
        file.problem for file in scan_workbooks(spark, str(tmp_path)).files.collect()
    ]
    assert len(errors) == len(valid_bytes) and 0 < errors.count(None) < len(valid_bytes)
