"""Tests for column expressions."""

import csv
import io
import sys
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql.functions import col, lit

from cohortwise.functions.arrays import densify
from cohortwise.functions.dates import utc_date
from cohortwise.functions.numeric import log2p1, parse_number
from cohortwise.functions.samples import sample_key
from cohortwise.functions.text import WHITE_SPACE, csv_field, strip, strip_to_null
from tests.awkward import INF, NAN, NO_BREAK


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"x": values}))
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_strip_matches_python_whitespace(spark):
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace()
    }
    texts = [
        f"{WHITE_SPACE}a b{WHITE_SPACE}",
        WHITE_SPACE,
        "\N{ZERO WIDTH SPACE}à",
        None,
    ]
    assert evaluate(spark, strip, texts) == ["a b", "", texts[2], None]
    assert evaluate(spark, strip_to_null, texts) == ["a b", None, texts[2], None]


def test_parse_number_accepts_only_ascii_decimals_and_infinities(spark):
    valid_cases = {
        "7.": 7.0,
        ".5": 0.5,
        "\v+1E-2\r\n": 0.01,
        "-003": -3.0,
        "1e999": INF,
        " -iNf\f": -INF,
        "+Infinity": INF,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e",
        "e5",
        "1 2",
        "1,5",
        "1_0",
        "1d",
        "1f",
        "0x1p3",
        "NaN",
        "infinit",
        "#DIV/0!",
        f"{NO_BREAK}1",
        "\x1c1",
        "\N{FULLWIDTH DIGIT ONE}",
        "9" * 100_000 + "x",
    ]
    assert evaluate(spark, parse_number, list(valid_cases)) == list(
        valid_cases.values()
    )
    assert evaluate(spark, parse_number, invalid_inputs) == [None] * len(invalid_inputs)


def test_log2p1_returns_null_for_non_finite_results(spark):
    values = [0.0, 3.0, -0.5, -1.0, -999.0, INF, NAN, None]
    assert evaluate(spark, log2p1, values) == [0.0, 2.0, -1.0] + [None] * 5


def test_sample_key_supports_custom_suffixes(spark):
    def build_key(timepoint):
        return sample_key(lit("Pt1"), timepoint, {"week 4": ".W4"})

    assert evaluate(spark, build_key, ["week 4", "baseline", None]) == [
        "Pt1.W4",
        None,
        None,
    ]


def test_densify_fills_missing_entries_with_zero(spark):
    sparse_rows = [[], [(4, 1.5), (2, -2.0)], [(1, 3.0)]]
    entries = [
        [{"column_no": column_no, "value": value} for column_no, value in row]
        for row in sparse_rows
    ]
    assert evaluate(spark, lambda x: densify(x, lit(4)), entries) == [
        [0, 0, 0, 0],
        [0, -2, 0, 1.5],
        [3, 0, 0, 0],
    ]


def test_utc_date_at_day_boundaries(spark):
    end_of_day = (23, 59, 59, 999_999, UTC)
    timestamps = [
        datetime(2025, 3, 31, *end_of_day),
        datetime(1969, 12, 31, *end_of_day),
    ]
    assert evaluate(spark, utc_date, timestamps) == [
        date(2025, 3, 31),
        date(1969, 12, 31),
    ]


def test_csv_fields_round_trip(spark):
    texts = ["plain", "", " padded ", "a,b", '"quoted"', "two\nlines"]
    line = ",".join(evaluate(spark, csv_field, texts))
    assert list(csv.reader(io.StringIO(line))) == [texts]
