"""Column expressions for tokenizing text and for finding and replacing spans.

A span is a struct of zero-based `start` and `end` offsets, where `end` is exclusive.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def to_valid_text(column: str) -> Column:
    """Convert a column to valid UTF-8 text, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased alphanumeric terms in the text."""
    return array_distinct(find_matches(lower(text), TERM_PATTERN))


def content_digest(text: Column) -> Column:
    """Return the text's 32-byte SHA-256 digest, for use as a join key."""
    return unhex(sha2(text, 256))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `func`.

    Inside an array function, Spark would otherwise re-evaluate it for every element.
    """
    return transform(F.array(value), func)[0]


def indices(count: Column) -> Column:
    """Return the array 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum) in log n passes of doubling stride."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        return aggregate(indices(ceil(log2(size(array))).cast("int")), array, scan_step)

    return bind(values, scan)


def find_spans(text: Column, pattern: str) -> Column:
    """Return struct(start, end, value) for every match, with offsets in code points."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(
            matches,
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(find_matches(text, pattern), build_spans)


def trim_overlaps(spans: Column) -> Column:
    """Sort spans and trim any overlap with earlier ones. `start` must be the first struct field."""

    def trim(sorted_spans: Column) -> Column:
        max_ends = concat(F.array(lit(0)), prefix_scan(sorted_spans["end"], greatest))
        trimmed = zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: span.withField(
                "start", greatest(span["start"], max_end)
            ),
        )
        return F.filter(trimmed, lambda span: span["start"] < span["end"])

    return bind(sort_array(spans), trim)


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so `slice_fixed_width` does not have to scan it from the start."""
    return encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode a slice of `encode_fixed_width` output.

    Prepending a byte order mark preserves a leading U+FFFE or U+FEFF.
    """
    slice_bytes = substring(encoded, start * 4 + 1, (end - start) * 4)
    return decode(concat(lit(BOM_UTF32_BE), slice_bytes), "UTF-32")


def between(
    spans: Column, length: Column, extract: Callable[[Column, Column], Column]
) -> Column:
    """Apply `extract(start, end)` to the gaps before, between and after sorted, disjoint spans."""
    starts = concat(F.array(lit(0)), spans["end"])
    return zip_with(starts, concat(spans["start"], F.array(length)), extract)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`. Spans may overlap."""

    def splice(encoded: Column, disjoint_spans: Column) -> Column:
        segments = between(
            disjoint_spans,
            F.length(text),
            lambda start, end: slice_fixed_width(encoded, start, end),
        )
        replacements = transform(disjoint_spans, replacement)
        return array_join(
            zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
        )

    return bind(
        encode_fixed_width(text),
        lambda encoded: bind(trim_overlaps(spans), lambda s: splice(encoded, s)),
    )
