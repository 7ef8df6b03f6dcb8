"""Many tiny random studies, drawn from small synthetic value pools so edge cases often combine."""

from random import Random

from tests.awkward import INF, NAN, NO_BREAK
from tests.builders import utc_timestamp, cohort_row

_FIELDS = [
    f"characteristics_ch1.{name}" for name in ("1.r", "2.r", "01.r", "3.t", "4.t", "5.")
]
_NAMES = [None, "", "id", "title", *_FIELDS]
_LABELS = ["responder", "non_responder"] * 5 + [None, "stable"]
_RESPONSES = ["R", "N", " R", "N\t", "r", "", " ", None]
_TIMEPOINTS = [
    "pre",
    "pre",
    "baseline",
    "on-treatment",
    f"pre{NO_BREAK}",
    "later",
    "",
    None,
]
_KEYS = [
    f"{patient}.{suffix}"
    for patient in ("P1", "P2", "")
    for suffix in ("baseline", "OnTx")
]
_CELLS = ["0", "1", "1", "3", "7", " 3", "2.5", "-1", "-0.5", "inf", "NA", "", None]
_VALUES = [0, 0, 0, 1, 1, 3, 7, 0.1, 250, -0.5, -1, NAN, INF, None]


def tables(seed: int, n_studies: int = 40) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_up_to(values: list, max_count: int) -> list:
        return rng.choices(values, k=rng.randint(0, max_count))

    def shuffled(values: list) -> list:
        return rng.sample(values, len(values))

    def maybe_null(value):
        return value if rng.random() < 0.9 else None

    def random_timestamp():
        return utc_timestamp(choice([1, 3, 4, 9, 12]), hour=choice([0, 23]))

    def random_registry_entry() -> tuple:
        mapping = [
            ("R", "responder"),
            ("N", "non_responder"),
            (choice(_RESPONSES), choice(_LABELS)),
        ]
        arrays = [
            _FIELDS[:2] + sample_up_to(_NAMES, 1),
            _FIELDS[3:5] + sample_up_to(_NAMES, 1),
            mapping,
            ["pre"],
        ]
        return maybe_null("id"), *(
            maybe_null(shuffled([*values, None])) for values in arrays
        )

    def random_attributes() -> list:
        ids = [
            ("id", choice(["a", "b", "c ", "", None])),
            ("title", choice(["P1", " P2", " "])),
        ]
        responses = [
            (name, choice(_RESPONSES)) for name in sample_up_to(_FIELDS[:3], 4)
        ]
        timepoints = [
            (name, choice(_TIMEPOINTS)) for name in sample_up_to(_FIELDS[3:], 4)
        ]
        return shuffled([*ids, *responses, *timepoints, None])

    registry = []
    records = []
    sheets = []
    rows = []
    cohort = []
    for study in (f"J{i}" for i in range(n_studies)):
        for _ in range(choice([0, 1, 1, 1, 1, 2])):
            registry.append((-10_000 - len(registry), study, *random_registry_entry()))
        for _ in range(rng.randint(0, 12)):
            records.append(
                (-10_000 - len(records), study, random_attributes(), random_timestamp())
            )
        for _ in range(choice([0, 1, 1, 1, 2, 2])):
            sheet_id = -10_000 - len(sheets)
            header = shuffled(
                [
                    maybe_null("Gene"),
                    *_KEYS,
                    *sample_up_to([*_KEYS, None, "", "Gene"], 2),
                ]
            )
            sheets.append(
                (
                    sheet_id,
                    study,
                    maybe_null("FPKM") or "TPM",
                    header,
                    random_timestamp(),
                )
            )
            for row_no in range(2, rng.randint(2, 9)):
                rows.append(
                    (sheet_id, row_no, rng.choices(_CELLS, k=rng.randint(4, 10)))
                )
        samples = [
            f"s{rng.randrange(8 * n_studies)}" for _ in range(rng.randint(1, 12))
        ]
        genes = ["", "A", "a", "B", "C", None][: rng.randint(1, 6)]
        for sample in [*samples, *sample_up_to(["", None], 1)]:
            label = choice(_LABELS)
            timepoint = maybe_null(maybe_null("baseline") or "on-treatment")
            for gene in sample_up_to(genes, 10):
                cell = study, sample, gene, choice(_VALUES)
                cohort.append(
                    cohort_row(
                        *cell,
                        maybe_null(label) or choice(_LABELS),
                        timepoint,
                        random_timestamp(),
                    )
                )
    return {
        "study_registry": registry,
        "phenotypes": records,
        "matrix_sheets": sheets,
        "matrix_rows": rows,
        "stored_cohort": cohort,
    }
