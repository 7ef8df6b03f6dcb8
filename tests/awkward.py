"""Small synthetic studies that each cover an edge case. All corruption is deliberate.

Study EDGE is small enough to compute by hand; see `test_worked_example.py` for expected results.
"""

import gzip
from itertools import count

from tests.builders import (
    utc_timestamp,
    cohort_row,
    soft_text,
    make_workbook,
    workbook_from_xml,
)

NAN, INF = float("nan"), float("inf")
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK = "\N{NO-BREAK SPACE}"
# In UTF-16 order the second would come first.
UNICODE_GENES = ("\N{FULLWIDTH LATIN CAPITAL LETTER A}", "\N{DNA DOUBLE HELIX}")

RESPONSE_FIELD = "characteristics_ch1.1.response"
TIMEPOINT_FIELDS = [
    f"characteristics_ch1.{position}.biopsy time" for position in (12, 13, 11)
]
MAPPING = [
    ("Complete Response", "responder"),
    ("Partial Response", "responder"),
    ("Progressive Disease", "non_responder"),
]

EDGE_FIELDS = ["geo_accession", "title", RESPONSE_FIELD, *TIMEPOINT_FIELDS]
EDGE_RECORDS = [
    ("X1", "Pt1", "Complete Response", "pre-treatment", None, None),
    (" X2 ", " Pt2 ", " Partial Response ", "  ", "pre-treatment", None),
    ("X3", "Pt3", "Progressive Disease", None, None, "pre-treatment"),
    ("X4", "Pt4A", "Progressive Disease", None, "pre-treatment", "on-treatment"),
    ("X5", "Pt5", "Progressive Disease", "on-treatment", None, None),
    ("X6", "Pt6", "complete response", "baseline", None, None),
    ("X7", "Pt7", "Partial Response", None, None, None),
]
EDGE_SHEET = [
    [
        "Gene",
        "Pt1.baseline",
        "Pt2.baseline",
        "Pt3.baseline",
        "Pt4A.baseline",
        "Pt5.OnTx",
        "Pt6.baseline",
        "Pt9.baseline",
    ],
    ["A", "7", "31", "0", "3", "1", "1", "1"],
    ["B", "0", "1", "15", "63", "1", "1", "1"],
    ["C", "3", "3", "3", "3", "1", "1", "1"],
    ["D", "1", "bad", "7", "31", "1", "1", "1"],
    ["E", "1", "7", None, None, "1", "1", "1"],
]
MESSY_SHEET = [
    [
        "Note",
        "Gene",
        f"{WIDE_SPACE}P1.baseline\t",
        "P1.OnTx",
        "P2.baseline",
        None,
        "P2.baseline",
        "Gene",
    ],
    ["text", f" G1{NO_BREAK}", " 1.5e1\t", "+.5", "7.", "9", "-0", "G1"],
    ["", "G1", "-1", "inf", "-Infinity", "9", "1e999"],
    [None, None, "3", "4", "5"],
    [None, "  ", "1d", "0x1p3", "2", "1,5", "NaN", "x", "beyond the header"],
    [],
    ["only a note"],
    [None, 'say "a,b"', "0", f"{NO_BREAK}1", "\N{FULLWIDTH DIGIT ONE}", None, "8"],
]
PLAIN_SHEET = [
    ["Gene", "P1.baseline", "P2.baseline"],
    ["G1", "1", "3"],
    ["G2", "7", "0"],
]
# An accession that must be escaped before use as a file or directory name.
SPECIAL_CHARS_STUDY = "_a/b c+%41:\N{LATIN SMALL LETTER E WITH ACUTE}=*"


def tables() -> dict[str, list[tuple]]:
    rows = (
        _make_extracted_studies()
        | _make_file_studies()
        | {"stored_cohort": _make_stored_cohort()}
    )
    return rows | {"study_registry": _registry()}


def make_record(
    sample, patient, response="Complete Response", time="pre-treatment"
) -> list[tuple]:
    return [
        ("geo_accession", sample),
        ("title", patient),
        (RESPONSE_FIELD, response),
        (TIMEPOINT_FIELDS[0], time),
    ]


def _registry() -> list[tuple]:
    defaults = (
        "geo_accession",
        [RESPONSE_FIELD],
        TIMEPOINT_FIELDS,
        MAPPING,
        ["pre-treatment"],
    )
    file_config = (*defaults[:2], ["characteristics_ch1.2.biopsy time"], *defaults[3:])
    messy_mapping = [
        None,
        (None, "responder"),
        ("Mixed", None),
        ("Mixed", "responder"),
        *MAPPING,
    ]
    extracted = (
        "EDGE",
        "NO_ID",
        "NO_SHEET",
        "NO_GENE",
        "NO_ROWS",
        "NO_TITLE",
        "NO_RECORDS",
    )
    entries = [
        *(
            (study, *defaults)
            for study in (*extracted, "EMPTIED", SPECIAL_CHARS_STUDY, "007", "")
        ),
        (
            "MESSY",
            "geo_accession",
            [None, "absent", RESPONSE_FIELD],
            [None, *TIMEPOINT_FIELDS, TIMEPOINT_FIELDS[0]],
            messy_mapping,
            [None, "pre-treatment"],
        ),
        ("MESSY", "title", [], [], [], []),
        ("NO_LISTS", "geo_accession", None, None, None, None),
        ("NULL_ID", None, *defaults[1:]),
        ("unknown", *defaults),
        *((study, *file_config) for study in _FILE_STUDIES if study != "F_UNKNOWN"),
    ]
    return [(-100 + i, *entry) for i, entry in enumerate(entries)][::-1]


def _make_extracted_studies() -> dict[str, list[tuple]]:
    valid_records = [
        make_record("S1", "P1"),
        make_record("S2", "P2", "Progressive Disease"),
    ]
    records = {
        "EDGE": [list(zip(EDGE_FIELDS, values)) for values in EDGE_RECORDS],
        "MESSY": [
            [
                None,
                (None, "x"),
                *make_record(f"\x1cM1{WIDE_SPACE}", "P1\t"),
                ("title", "second title"),
            ],
            make_record("M1", "P1", "Progressive Disease"),
            make_record("M1T", "P1", time="on-treatment"),
            make_record(None, "P2", "Progressive Disease")
            + [(TIMEPOINT_FIELDS[1], "on-treatment")],
            make_record(" ", "P2", "Mixed"),
            make_record("M2", "P2", "Progressive Disease"),
            make_record("M3", "P2", None),
            make_record("M4", None, time="week 9"),
            [],
        ],
        "NO_ID": [[("title", "P1")]],
        "NO_TITLE": [make_record("S1", None)],
        "EMPTIED": [make_record("S1", "P1", "Stable Disease"), make_record("S2", "P2")],
        **dict.fromkeys(
            ("NO_SHEET", "NO_GENE", "NO_ROWS", "NO_LISTS", "NULL_ID"), valid_records
        ),
        **dict.fromkeys(("UNKNOWN", SPECIAL_CHARS_STUDY, "007", ""), valid_records),
    }
    plain_sheet_studies = (
        "NO_ID",
        "NO_TITLE",
        "NO_RECORDS",
        "NO_LISTS",
        "NULL_ID",
        "UNKNOWN",
        "NO_GENE",
    )
    sheets = [
        ("EDGE", "FPKM", EDGE_SHEET),
        ("MESSY", "FPKM", MESSY_SHEET),
        ("MESSY", "FPKM", PLAIN_SHEET),
        ("MESSY", "FPKM", [["Gene"], ["never melted"]]),
        ("MESSY", "TPM", PLAIN_SHEET),
        ("NO_SHEET", "fpkm", PLAIN_SHEET),
        ("NO_GENE", "FPKM", [[" Gene", None], ["G1", "1"]]),
        ("NO_ROWS", "FPKM", PLAIN_SHEET[:1]),
        ("EMPTIED", "FPKM", [PLAIN_SHEET[0], ["G1", "1", "NA"]]),
        ("NO_HEADER", "FPKM", [[]]),
        *(
            (study, "FPKM", PLAIN_SHEET)
            for study in (*plain_sheet_studies, SPECIAL_CHARS_STUDY, "007", "")
        ),
    ]
    record_ids = count(-1000)
    return {
        "phenotypes": [
            (next(record_ids), study, attributes, utc_timestamp(3, 1 + i // 2))
            for study, study_records in records.items()
            for i, attributes in enumerate(study_records)
        ],
        "matrix_sheets": [
            (-sheet_no, study, name, rows[0], utc_timestamp(2 + sheet_no // 2 % 3))
            for sheet_no, (study, name, rows) in enumerate(sheets, start=1)
        ],
        # Space out the row numbers so that a sheet spans several row buckets.
        "matrix_rows": [
            (-sheet_no, 2 + 1500 * index, cells)
            for sheet_no, (_, _, rows) in enumerate(sheets, start=1)
            for index, cells in enumerate(rows[1:])
        ],
    }


def _make_series_file(
    *samples: tuple[str, str, str, str], line_end: str = "\n"
) -> bytes:
    def make_fields(sample, patient, response, time):
        characteristics = ("no colon", f"response: {response}", f"biopsy time:{time}")
        id_fields = [("title", patient), ("geo_accession", sample)]
        return id_fields + [("characteristics_ch1", value) for value in characteristics]

    return soft_text({sample[0]: make_fields(*sample) for sample in samples}, line_end)


_RESPONDER = ("S1", "P1", "Complete Response", "pre-treatment")
_NON_RESPONDER = ("S2", "P2", "Progressive Disease", "pre-treatment")
_SERIES = _make_series_file(_RESPONDER, _NON_RESPONDER)
_BOOK = make_workbook({"FPKM": PLAIN_SHEET})
_BROKEN_ROWS = (
    '<row r="1"><c r="A1" t="str"><v>Gene</v></c><c r="B1" t="str"><v>P1.baseline</v></c></row>'
    + "".join(
        f'<row r="{row_no}"><c r="B{row_no}"><v>1</v></c></row>'
        for row_no in range(2, 3000)
    )
    + "<row"
)
_FILE_STUDIES = {
    "F_PLAIN": (_SERIES, _BOOK),
    "F_MESSY": (
        gzip.compress(
            _make_series_file(
                _RESPONDER, _NON_RESPONDER, ("S3", "P3", "", "later"), line_end="\r\n"
            )
        ),
        make_workbook(
            {"Notes": PLAIN_SHEET, "FPKM": MESSY_SHEET}, shared=False, root="/xl/"
        ),
    ),
    SPECIAL_CHARS_STUDY
    + "F": (
        _SERIES,
        make_workbook({"FPKM": [*PLAIN_SHEET, ["G3", 1, 2, None, "a note"]]}),
    ),
    "F_UNKNOWN": (_SERIES, _BOOK),
    "F_NO_SERIES": (None, _BOOK),
    "F_CUT_SERIES": (gzip.compress(_SERIES)[:-5], _BOOK),
    "F_NOT_TEXT": (_SERIES + b"\xff", _BOOK),
    "F_EMPTY_SERIES": (b"", _BOOK),
    "F_NO_BOOK": (_SERIES, None),
    "F_CUT_BOOK": (_SERIES, _BOOK[:300]),
    "F_EMPTY_BOOK": (_SERIES, b""),
    "F_BROKEN_SHEET": (_SERIES, workbook_from_xml({"FPKM": _BROKEN_ROWS})),
    "F_OTHER_SHEET": (_SERIES, make_workbook({"TPM": PLAIN_SHEET})),
    "F_NO_GENE": (
        _SERIES,
        make_workbook({"FPKM": [["gene", "P1.baseline"], ["G1", 1]]}),
    ),
    "F_BLANK_SHEET": (_SERIES, make_workbook({"FPKM": []})),
    "F_UNMATCHED": (
        _SERIES,
        make_workbook({"FPKM": [["Gene", "P1.baseline"], ["G1", 1]]}),
    ),
}


def _make_file_studies() -> dict[str, list[tuple]]:
    series_rows, workbook_rows = [], []
    for day, (study, (series, workbook)) in enumerate(_FILE_STUDIES.items(), start=1):
        if series is not None:
            extension = ".soft.gz" if series.startswith(b"\x1f\x8b") else ".soft"
            series_rows.append(
                (study, f"{study}_family{extension}", series, utc_timestamp(1, day))
            )
        if workbook is not None:
            workbook_rows.append(
                (study, f"{study}_matrix.xlsx", workbook, utc_timestamp(2, day))
            )
    return {"series_files": series_rows, "workbook_files": workbook_rows}


def _make_stored_cohort() -> list[tuple]:
    labels = {
        "X1": "responder",
        "X2": "responder",
        "X3": "non_responder",
        "X4": "non_responder",
    }
    rows = [
        cohort_row("EDGE", sample, gene, text, label)
        for gene, *cells in EDGE_SHEET[1:]
        for (sample, label), text in zip(labels.items(), cells)
        if text and text.isdigit()
    ]
    dirty_values = {
        ("D1", "responder"): [1, 1, 0.0, -0.0, NAN, -999, 0.1, 2, 2],
        ("D2", "responder"): [3, 40, -0.5, None, INF, -999, 0.1, 6, 6],
        ("D3", "non_responder"): [9, 5, 2, 6, -1, -999, 0.1, 0, 0],
        ("", "non_responder"): [0, 8, 1e12, 3, -INF, -999, 0.1, 1, 1],
        ("D1", "non_responder"): [2, 2, 7, 7, 1, -999, 0.1, 3, 3],
    }
    genes = ["A", "A", "", "", 'say "a,b"', "SENTINEL", "CONSTANT", *UNICODE_GENES]
    for (sample, label), values in dirty_values.items():
        rows += [
            cohort_row("DIRTY", sample, *cell, label) for cell in zip(genes, values)
        ]
    rows += [
        cohort_row("DIRTY", "D1", "CONSTANT", 0.1),
        cohort_row("DIRTY", "D2", 'say "a,b"', 5, loaded=utc_timestamp(3, 31, 23)),
        cohort_row("DIRTY", "D2", "A", 5, loaded=utc_timestamp(4)),
        cohort_row("DIRTY", None, "A", 1),
        cohort_row("DIRTY", "D4", None, 0),
        cohort_row("DIRTY", "D5", "A", NAN),
        *(
            cohort_row("DIRTY", "D6", "A", 2, bad_label)
            for bad_label in (None, "", "Responder", " responder")
        ),
        *(
            cohort_row("DIRTY", "D7", "A", 4, timepoint=time)
            for time in (None, "Baseline")
        ),
        cohort_row("DIRTY", "T1", "A", 30, None, "on-treatment"),
        cohort_row("DIRTY", "T2", "NOT IN THE MODEL", 3, timepoint="on-treatment"),
        cohort_row("ONE_SAMPLE", "X1", "A", 1, "non_responder"),
        cohort_row("ONE_SAMPLE", "X1", "B", 2, "non_responder"),
        cohort_row("ONE_SAMPLE", "T1", "A", 2, timepoint="on-treatment"),
        cohort_row("ONE_GENE", "O1", "A", 1),
        cohort_row("ONE_GENE", "", "A", 2, "non_responder"),
        *(
            cohort_row("FLAT", sample, gene, 5)
            for sample in ("F1", "F2", "F3")
            for gene in "AB"
        ),
        cohort_row("EMPTIED", "E1", "A", 1, loaded=utc_timestamp(12, 31, 23)),
        cohort_row("NO_SHEET", "K1", "A", 1),
        cohort_row("", "K2", "A", 1),
        cohort_row("ALL_NULL", None, None, None, None, None),
    ]
    return rows
