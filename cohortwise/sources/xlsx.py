"""Stream the cells of one .xlsx sheet as strings. Spark has no built-in reader for the format."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, iterparse, parse

_MAX_ROW_NO = 2**31 - 1
_MAX_COLUMN_LETTERS = 3


def read_sheet_rows(
    content: bytes, sheet_name: str
) -> Iterator[tuple[int, list[str | None]]] | None:
    """Iterate over non-empty rows as (row number, cells), or return None if the sheet is missing.

    Numbers are returned as their stored text, and empty or omitted cells as None. A corrupt file
    can raise almost any exception, either immediately or during iteration.
    """
    package = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(package, "")["officeDocument"]
    rels = _read_relationships(package, workbook_path)
    for sheet in parse(package.open(workbook_path)).iterfind("{*}sheets/{*}sheet"):
        if sheet.get("name") == sheet_name:
            rel_id = {_local_name(name): value for name, value in sheet.items()}["id"]
            return _iter_rows(package, rels[rel_id], rels.get("sharedStrings"))
    return None


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in parse(
        package.open(posixpath.join(folder, "_rels", f"{name}.rels"))
    ).getroot():
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _iter_rows(
    package: zipfile.ZipFile, sheet_path: str, strings_path: str | None
) -> Iterator[tuple[int, list[str | None]]]:
    shared_strings = (
        [_join_text_runs(item) for item in _iter_elements(package, strings_path, "si")]
        if strings_path
        else []
    )
    column_indices: dict[str, int] = {}
    row_no = 0
    for row in _iter_elements(package, sheet_path, "row"):
        prev_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        if not prev_row_no < row_no <= _MAX_ROW_NO:
            raise ValueError(f"row {row_no} cannot follow row {prev_row_no}")
        namespace = row.tag.removesuffix("row")
        values: dict[int, str] = {}
        column = -1
        for cell in row:
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in column_indices:
                column_indices[letters] = _column_index(letters)
            column = column_indices.get(letters, column + 1)
            if text := _cell_text(cell, namespace, shared_strings):
                values[column] = text
        if values:
            yield row_no, [values.get(column) for column in range(max(values) + 1)]


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag_name: str
) -> Iterator[Element]:
    """Yield fully parsed elements with the given tag, clearing each after use to free memory."""
    tag_suffix = "}" + tag_name
    for _, element in iterparse(package.open(part)):
        if element.tag.endswith(tag_suffix):
            yield element
            element.clear()


def _cell_text(cell: Element, namespace: str, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        return "".join(
            _join_text_runs(item) for item in cell.iterfind(f"{namespace}is")
        )
    raw_value = cell.findtext(f"{namespace}v")
    return (
        shared_strings[int(raw_value)] if cell_type == "s" and raw_value else raw_value
    )


def _join_text_runs(item: Element) -> str:
    """Concatenate a string's plain and rich text runs, excluding phonetic hints."""
    nodes = (
        node
        for child in item
        if _local_name(child.tag) in ("t", "r")
        for node in child.iter()
    )
    return "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")


def _column_index(letters: str) -> int:
    if len(letters) > _MAX_COLUMN_LETTERS or not letters.isalpha():
        raise ValueError(f"{letters!r} is not a column")
    column_no = 0
    for letter in letters:
        column_no = column_no * 26 + int(letter, 36) - 9
    return column_no - 1


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
