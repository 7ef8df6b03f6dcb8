"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from cohortwise.llm.identifiers import Identifier, identifier_spans
from cohortwise.llm.pii import RedactionPolicy, sanitize
from tests.llm import corpora
from tests.llm.corpora import documents, random_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def collect_spans(spark, texts):
    rows = (
        documents(spark, texts)
        .select("doc_id", identifier_spans(col("text")))
        .collect()
    )
    return [[(s.kind, s.start, s.end) for s in spans] for _, spans in sorted(rows)]


def test_linear_time_patterns_match_reference(spark):
    fragments = [
        *"@@...--+  _()a😀é\n019",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000",
        "+1 555 0100",
        "x.org",
    ]
    fragments += ["4111111111111111", "4111-1111 1111-1111", "٣", "99999999999."]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["a@b.c_x@d.e", "999.1.2.3.4", "1.2.3.4.5.6.7.8", "000000000000255.1.1.1"]
    expected = [reference_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert collect_spans(spark, texts) == expected


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    n = 300_000
    texts = [
        "7" * n,
        "1 " * n,
        "a" * n + " @",
        "x@" + "b." * n + "c",
        "+1" + "(" * n,
        "1." * n,
    ]
    spans = collect_spans(spark, texts)
    assert spans[:5] == [[], [], [], [("email", 0, 2 * n + 3)], []]
    assert spans[5] == [("ip", start, start + 7) for start in range(0, 2 * n, 8)]


CASES = {
    # The term only co-occurs with this address and has a unique prefix: redacted at any distance.
    f"the Zyxwolf ann@example.org wrote{' and' * 30} zyxwolf": (
        f"the [TERM] [EMAIL] wrote{' and' * 30} [TERM]"
    ),
    "ask the zyxwolf at ANN@example.org": "ask the [TERM] at [EMAIL]",
    # This term is equally identifying but has a common prefix, so it is generalized.
    "the host 10.0.0.7 in Springhollow": "the host [IP] in spr*",
    "😀 Springhollow has the box 10.0.0.7": "😀 spr* has the box [IP]",
    # The term and number co-occur in only one distinct text; duplicates do not count.
    "quaggas call +1 (202) 555-0100": "quaggas call [PHONE]",
    # Overlapping identifiers are both fully redacted.
    "pay 4111 1111 1111 1111@example.org or x@1.2.3.4!": "pay [CARD][EMAIL] or [EMAIL]!",
    "version 1.2.3.400 and 4111 1111 1111 1112": "version 1.2.3.400 and 4111 1111 1111 1112",
}
CLEAN_TEXTS = [
    *corpora.EDGE_CASE_TEXTS,
    *(f"the spring {random_text(seed, 5)}" for seed in range(200)),
]


@pytest.fixture(scope="module")
def sanitized(spark):
    texts = [*CASES, *CLEAN_TEXTS, "x y@example.org " * 20_000]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4]), (4, texts[3])]
    docs = corpora.make_df(spark, rows).withColumns(
        {"was": col("text"), "pii_spans": lit(1)}
    )
    result = sanitize(corpora.with_clashing_columns(docs))
    assert corpora.has_no_python_udfs(result)
    sanitized_rows = result.collect()
    assert corpora.row_multiset(
        sanitized_rows, "doc_id", "was"
    ) == corpora.row_multiset(rows, 0, 1)
    return sanitized_rows


def test_redacts_identifiers_and_identifying_terms(sanitized):
    assert {(row.was, row.text) for row in sanitized if row.was in CASES} == set(
        CASES.items()
    )
    spans = next(row.pii_spans for row in sanitized if row.doc_id == 3)
    assert [tuple(span) for span in spans] == [
        (27, 35, "ip", "[IP]"),
        (2, 14, "term", "spr*"),
    ]


def test_preserves_clean_texts_and_other_columns(sanitized):
    assert all(
        (row.text, row.pii_spans) == (row.was, [])
        for row in sanitized
        if row.was in CLEAN_TEXTS
    )
    assert corpora.preserves_colliding_columns(sanitized)


def test_long_text_is_fully_sanitized(sanitized):
    assert max((row.text or "" for row in sanitized), key=len) == "x [EMAIL] " * 20_000


@pytest.mark.parametrize(("limit", "expected"), [(0.74, "[TERM]"), (0.76, "rash")])
def test_threshold_applies_to_fraction_of_information_disclosed(spark, limit, expected):
    # The entity occurs in 2 of 32 texts and the term in 4, so disclosure is log(8) / log(16) = 0.75.
    texts = ["pox rash 1", "pox rash 2", "rash", "rash", *["other"] * 28]
    policy = RedactionPolicy([Identifier("disease", "pox")], max_disclosure=limit)
    rows = sorted(sanitize(documents(spark, texts), policy).collect())
    assert [row.text for row in rows[1:3]] == [f"[DISEASE] {expected} 2", "rash"]


@pytest.mark.parametrize("n_close", [0, 2])
def test_redacts_identifying_term_at_any_distance_from_entity(spark, n_close):
    bodies = [f"{i}{' and' * (1 if i < n_close else 500)}" for i in range(3)]
    pii_texts = [f"Dear Zyxwolf, {body} ann@example.org" for body in bodies]
    clean_texts = [f"Dear all and {i % 3}" for i in range(400)]
    rows = sorted(sanitize(documents(spark, pii_texts + clean_texts)).collect())
    assert [row.text for row in rows] == [
        f"Dear [TERM], {b} [EMAIL]" for b in bodies
    ] + clean_texts
