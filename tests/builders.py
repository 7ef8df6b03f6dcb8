"""Helpers that build input tables and files."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.scaling import Standardized, standardize

_TEXT = pa.string()
_TEXTS = pa.list_(pa.string())
_TIME = pa.timestamp("us", "UTC")
_NAME_VALUE_LIST = pa.list_(pa.struct({"name": _TEXT, "value": _TEXT}))
_FILE_COLUMNS = {
    "dataset_accession": _TEXT,
    "file_name": _TEXT,
    "file_bytes": pa.binary(),
    "received_at": _TIME,
}
COLUMNS = {
    "study_registry": {
        "entry_no": pa.int64(),
        "accession": _TEXT,
        "sample_id_column": _TEXT,
        "response_label_fields": _TEXTS,
        "timepoint_fields": _TEXTS,
        "response_mapping": _NAME_VALUE_LIST,
        "baseline_values": _TEXTS,
    },
    "phenotypes": {
        "record_id": pa.int64(),
        "dataset_accession": _TEXT,
        "attributes": _NAME_VALUE_LIST,
        "updated_at": _TIME,
    },
    "matrix_sheets": {
        "sheet_id": pa.int64(),
        "dataset_accession": _TEXT,
        "sheet_name": _TEXT,
        "header_cells": _TEXTS,
        "received_at": _TIME,
    },
    "matrix_rows": {"sheet_id": pa.int64(), "row_no": pa.int32(), "cells": _TEXTS},
    "series_files": _FILE_COLUMNS,
    "workbook_files": _FILE_COLUMNS,
    "stored_cohort": {
        "gene_id": _TEXT,
        "expression_sample_key": _TEXT,
        "expression": pa.float64(),
        "sample_id": _TEXT,
        "patient_label": _TEXT,
        "response_label": _TEXT,
        "timepoint": _TEXT,
        "dataset_accession": _TEXT,
        "loaded_at": _TIME,
    },
}

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def utc_timestamp(month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(2025, month, day, hour, tzinfo=UTC)


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[name]))


def write_tables(
    folder: Path, rows_by_table: Mapping[str, list], on_top_of: Path | None = None
) -> str:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` get no new rows."""
    folder.mkdir(exist_ok=True)
    for name in COLUMNS:
        table = arrow_table(name, rows_by_table.get(name, []))
        if on_top_of:
            base = pq.read_table(
                on_top_of / f"{name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base.cast(table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def cohort_row(
    study,
    sample,
    gene,
    value,
    label="responder",
    timepoint="baseline",
    loaded=utc_timestamp(2),
):
    value = None if value is None else float(value)
    return (
        gene,
        f"{sample}.baseline",
        value,
        sample,
        sample,
        label,
        timepoint,
        study,
        loaded,
    )


def make_standardized(
    spark: SparkSession, studies: Mapping[str, np.ndarray]
) -> Standardized:
    """Standardize sample-by-gene matrices, assigning sample IDs s0000, s0001 and so on."""
    records = [
        {
            "dataset_accession": study,
            "sample_id": f"s{i:04}",
            "gene_id": f"g{j:03}",
            "value": value,
        }
        for study, matrix in studies.items()
        for (i, j), value in np.ndenumerate(matrix)
    ]
    return standardize(spark.createDataFrame(pa.Table.from_pylist(records))).stored()


def soft_text(
    samples: Mapping[str, Iterable[tuple[str, str]]], line_end: str = "\n"
) -> bytes:
    lines = [
        "^SERIES = made up for the test",
        "!Series_summary = See the ^SAMPLE = records.",
    ]
    for name, fields in samples.items():
        lines += [
            f"^SAMPLE = {name}",
            *(f"!Sample_{key} = {value}" for key, value in fields),
        ]
    return line_end.join(lines).encode()


def make_workbook(
    sheets: Mapping[str, list[list]], shared: bool = True, root: str = ""
) -> bytes:
    """Build an .xlsx file with numbers as numeric cells, strings as two runs and None omitted."""
    shared_strings: dict[str, int] = {}

    def render_runs(text: str) -> str:
        return "".join(f"<r><t>{escape(part)}</t></r>" for part in (text[:1], text[1:]))

    def render_cell(ref: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if shared:
            return f'<c r="{ref}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is>{render_runs(value)}</is></c>'

    def render_row(row_no: int, values: list) -> str:
        non_null = ((i, value) for i, value in enumerate(values) if value is not None)
        cells = "".join(
            render_cell(f"{_column_letters(i)}{row_no}", value) for i, value in non_null
        )
        return f'<row r="{row_no}">{cells}</row>'

    sheet_xml = {
        name: "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        for name, rows in sheets.items()
    }
    return workbook_from_xml(
        sheet_xml,
        "".join(f"<si>{render_runs(text)}</si>" for text in shared_strings),
        root,
    )


def workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: str = "", root: str = ""
) -> bytes:
    """Build an .xlsx file from each sheet's row XML. Set `root` to "/xl/" for absolute targets."""

    def render_relationships(targets: Iterable[tuple[str, str]]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{i}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{elements}</Relationships>'

    parts = {
        f"worksheets/part{9 - i}.xml": (
            "worksheet",
            "worksheet",
            f"<sheetData>{body}</sheetData>",
        )
        for i, body in enumerate(sheets.values())
    }
    if shared_strings:
        parts["texts.xml"] = ("sharedStrings", "sst", shared_strings)
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="rId{i}"/>' for i, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", render_relationships([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
            f"<sheets>{sheet_elements}</sheets></workbook>",
        )
        targets = ((rel_type, root + name) for name, (rel_type, _, _) in parts.items())
        archive.writestr("xl/_rels/workbook.xml.rels", render_relationships(targets))
        for name, (_, tag, body) in parts.items():
            archive.writestr(
                f"xl/{name}", f'<{tag} xmlns="{_SPREADSHEET_NS}">{body}</{tag}>'
            )
    return buffer.getvalue()


def read_csv(folder: Path | str) -> list[dict[str, str]]:
    """Read the rows of all CSV part files under a directory, in path order."""
    rows = []
    for part in sorted(Path(folder).rglob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each part file under a directory."""
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
