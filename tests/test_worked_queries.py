"""Tests for queries on small synthetic tables against hand-computed results."""

import math

import pytest

from tests.builders import utc_timestamp, cohort_row, write_tables
from tests.comparison import assert_same_rows

YES, NO = "responder", "non_responder"

# Maps (study, sample, label) to log2(value + 1) per gene. Sample b has two labels in study A and
# is reused in study C, gene Z has only one label, and genes X and Y tie in study B.
LOGS = {
    ("A", "a", YES): {"W": 4, "X": 1, "Y": 2, "Z": 5},
    ("A", "b", YES): {"W": 2, "X": 5},
    ("A", "b", NO): {"W": 0},
    ("A", "c", NO): {"W": 2, "X": 2, "Y": 2},
    ("B", "d", YES): {"W": 0, "X": 3, "Y": 1},
    ("B", "e", NO): {"W": 3, "X": 2, "Y": 0},
    ("C", "b", NO): {"Y": 4},
}
EXPECTED_ANALYSES = {
    # Mean difference for W in A: 2 - 1 without a, 4 - 2 without both rows of b, 3 - 0 without c.
    "leave_one_out_gaps": [
        ("A", "W", 2.0, 3, 1.0, 3.0, True),
        ("A", "X", 1.0, 2, -1.0, 3.0, False),
        ("A", "Y", 0.0, 0, None, None, False),
        ("B", "W", -3.0, 0, None, None, False),
        ("B", "X", 1.0, 0, None, None, False),
        ("B", "Y", 1.0, 0, None, None, False),
    ],
    # In study A, across samples a, b and c: W = (4, 1, 2), X = (1, 5, 2) and Y = (2, 0, 2).
    "top_gene_correlations": [
        ("A", "W", "X", 3, -17 / math.sqrt(14 * 26)),
        ("A", "W", "Y", 3, 8 / math.sqrt(14 * 8)),
        ("A", "X", "Y", 3, -14 / math.sqrt(26 * 8)),
        ("B", "W", "X", 2, -1.0),
        ("B", "W", "Y", 2, -1.0),
        ("B", "X", "Y", 2, 1.0),
    ],
    # The mean differences are (2, 1, 0) in study A and (-3, 1, 1) in study B.
    "study_replication_scores": [
        ("A", 3, -math.sqrt(0.75)),
        ("B", 3, -math.sqrt(0.75)),
    ],
    "cross_study_gene_consensus": [
        ("W", 2, 1, 1, 2, -0.5, -0.5),
        ("X", 2, 2, 0, 2, 1.0, 1.0),
        ("Y", 2, 1, 0, 2, 0.5, 0.5),
    ],
    "gene_coverage": [
        ("W", 2, 5, 4, 0, 5 / 6),
        ("X", 2, 5, 5, 0, 5 / 6),
        ("Y", 3, 5, 4, 1, 5 / 6),
        ("Z", 1, 1, 1, 2, 1 / 6),
    ],
    "sample_manifest": [
        ("A", 1, "b", NO, True),
        ("A", 2, "c", NO, False),
        ("A", 3, "a", YES, False),
        ("A", 4, "b", YES, True),
        ("B", 1, "e", NO, False),
        ("B", 2, "d", YES, False),
        ("C", 1, "b", NO, True),
    ],
    "pooled_differential_genes": [
        ("X", 1, 3, 2, 3.0, 2.0, 1.0),
        ("Y", 2, 2, 3, 1.5, 2.0, 0.5),
        ("W", 3, 3, 3, 2.0, 5 / 3, 1 / 3),
    ],
    "pooled_heatmap_matrix": [
        (row_no, column_no, sample, label, gene, float(value))
        for row_no, sample, label, values in [
            (1, "b", NO, (1, 5, 4)),
            (2, "c", NO, (2, 2, 2)),
            (3, "e", NO, (3, 2, 0)),
            (4, "a", YES, (4, 1, 2)),
            (5, "b", YES, (1, 5, 4)),
            (6, "d", YES, (0, 3, 1)),
        ]
        for column_no, gene, value in zip((1, 2, 3), "WXY", values)
    ],
    "pooled_candidate_box_stats": [
        ("X", 1, YES, 3, 2.0, 3.0, 4.0, 1.0, 5.0, 0),
        ("X", 1, NO, 2, 2.0, 2.0, 2.0, 2.0, 2.0, 0),
        ("Y", 2, YES, 2, 1.25, 1.5, 1.75, 1.0, 2.0, 0),
        ("Y", 2, NO, 3, 1.0, 2.0, 3.0, 0.0, 4.0, 0),
        ("W", 3, YES, 3, 1.0, 2.0, 3.0, 0.0, 4.0, 0),
        ("W", 3, NO, 3, 1.0, 2.0, 2.5, 0.0, 3.0, 0),
    ],
}

# Two raw values per sample. Q1 and Q3 are 2 and 4 for the medians, and both 0 for the zero fractions.
OUTLIER_INPUTS = {
    "a": (0, 2),
    "b": (1, 3),
    "c": (3, 3),
    "d": (4, 4),
    "e": (7, 8),
    "f": (None, None),
}
EXPECTED_OUTLIERS = [
    ("S", "a", YES, 0.5, 1.0, True, False),
    ("S", "b", YES, 0.0, 2.0, False, False),
    ("S", "c", YES, 0.0, 3.0, False, False),
    ("S", "d", YES, 0.0, 4.0, False, False),
    ("S", "e", YES, 0.0, 7.5, False, True),
    ("S", "f", YES, 0.0, None, False, False),
]
# The sum of the duplicate (sample, gene) values overflows, but their mean does not.
EXTREME_VALUE_ROWS = [("a", "G", 1.7e308), ("a", "G", 1.7e308), ("b", "H", 0)]
EXPECTED_WITH_EXTREME_VALUES = {
    "top_variable_genes": [
        ("S", 1, "G", math.log(1.7e308) ** 2 / 2),
        ("S", 2, "H", 0.0),
    ],
    "exploratory_pca": [("S", "a", YES, 1.0, 0.0), ("S", "b", YES, -1.0, 0.0)],
}

EARLY = "characteristics_ch1.1.time"
LATE = "characteristics_ch1.2.time"
FIELDS = ("id", "title", "best", EARLY, LATE)
MAPPING = [("CR", YES), ("PD", NO), ("SD", "stable")]
RECORDS = [
    ("s1", "P1", "CR", "pre", "later"),
    ("s2", "P1", "CR", " ", "on-treatment"),
    ("s3", "P2", "PD", None, "pre"),
    ("s3", "P2", "SD", None, "pre"),
    ("s5", "P3", None, "pre", None),
    ("s6", "P4", "cr", None, None),
    ("s7", "P3", "CR", "pre", None),
]
SHEET = [
    ["Gene", "P1.baseline", "P1.OnTx", "P2.baseline", "P3.baseline", "P1A.OnTx", None],
    ["W", "1", "7", "3", "NA", "1"],
    ["V", "15", "NA", "0", "NA", " ", "2"],
]
RELEASE_TABLES = {
    "study_registry": [
        (1, "A", "id", ["gone", "best"], [EARLY, LATE], MAPPING, ["pre"]),
        (2, "A", "shadowed", None, None, None, None),
    ],
    "phenotypes": [
        *(
            (record_id, "A", list(zip(FIELDS, values)), utc_timestamp(1))
            for record_id, values in enumerate(RECORDS, 1)
        ),
        (8, "a", [("id", None)], utc_timestamp(1)),
    ],
    "matrix_sheets": [(9, "A", "FPKM", SHEET[0], utc_timestamp(1))],
    "matrix_rows": [(9, row_no, cells) for row_no, cells in enumerate(SHEET[1:], 2)],
}
EXPECTED_AUDITS = {
    "paired_timepoint_change": [("A", "W", YES, 1, 2.0)],
    "reingestion_rank_changes": [
        ("A", "V", None, 1, None, 4.0, "entered"),
        ("A", "W", 1, 2, 2.0, 1.0, "stayed"),
        ("A", "X", 2, None, 1.0, None, "left"),
        ("A", "Y", 3, None, 0.0, None, "left"),
    ],
    "registry_rule_lookup": [
        ("A", 2, 1, "id", ["gone", "best"], [EARLY, LATE], ["pre"], ["gone"]),
        ("a", 0, *[None] * 6),
    ],
    "phenotype_field_profile": [
        ("A", "id", 7, 7, 6, "s3", 2),
        ("A", "title", 7, 7, 4, "P1", 2),
        ("A", "best", 7, 6, 4, "CR", 3),
        ("A", EARLY, 7, 3, 1, "pre", 3),
        ("A", LATE, 7, 4, 3, "pre", 2),
        ("a", "id", 1, 0, 0, None, 0),
    ],
    "characteristic_position_drift": [("A", "time", [LATE, EARLY], 6, 1)],
    "response_mapping_audit": [
        ("A", "CR", YES, "usable", 3),
        ("A", "PD", NO, "usable", 1),
        ("A", "SD", "stable", "other_label", 1),
        ("A", "cr", None, "unmapped", 1),
        ("A", None, None, "missing", 1),
    ],
    "timepoint_fallback_audit": [
        ("A", 1, EARLY, "pre", "baseline", 3),
        ("A", 2, LATE, "pre", "baseline", 2),
        ("A", 2, LATE, "on-treatment", "on-treatment", 1),
        ("A", None, None, None, None, 1),
    ],
    "orphan_matrix_columns": [("A", 9, 6, "P1A.OnTx", 2, 1), ("A", 9, 7, None, 2, 1)],
    "join_fanout_report": [
        ("A", "P2.baseline", 2, 1, 2, 2, 2),
        ("A", "P3.baseline", 2, 2, 1, 2, 2),
    ],
    "unparseable_cell_report": [
        ("A", "NA", 3, 2, 9, 2, 5),
        ("A", " ", 1, 1, 9, 3, 6),
        ("A", None, 1, 1, 9, 2, 7),
    ],
    "sample_exclusion_reasons": [
        (1, "A", "s1", "included", 2),
        (2, "A", "s2", "not_baseline", 0),
        (3, "A", "s3", "included", 2),
        (4, "A", "s3", "unusable_response", 0),
        (5, "A", "s5", "no_response", 0),
        (6, "A", "s6", "no_timepoint", 0),
        (7, "A", "s7", "no_values", 0),
        (8, "a", None, "study_rejected", 0),
    ],
}


def _build_cases():
    cohort_rows = [
        cohort_row(study, sample, gene, 2**log_value - 1, label)
        for (study, sample, label), genes in LOGS.items()
        for gene, log_value in genes.items()
    ]
    outlier_rows = [
        cohort_row("S", sample, *cell)
        for sample, values in OUTLIER_INPUTS.items()
        for cell in zip("GH", values)
    ]
    return [
        (
            RELEASE_TABLES | {"stored_cohort": cohort_rows},
            EXPECTED_ANALYSES | EXPECTED_AUDITS,
        ),
        ({"stored_cohort": outlier_rows}, {"outlier_samples": EXPECTED_OUTLIERS}),
        (
            {"stored_cohort": [cohort_row("S", *cell) for cell in EXTREME_VALUE_ROWS]},
            EXPECTED_WITH_EXTREME_VALUES,
        ),
    ]


EXPECTED = {
    name: rows for _, results in _build_cases() for name, rows in results.items()
}


@pytest.fixture(scope="module")
def results(run_ahead, tmp_path_factory):
    futures = {}
    for tables, query_names in _build_cases():
        futures |= run_ahead(
            write_tables(tmp_path_factory.mktemp("worked"), tables), only=query_names
        )
    return futures


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
