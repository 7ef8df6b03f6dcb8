"""Parsing, log transforms and ranking of expression values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, log2, when

# Floating-point sums depend on row order, so differences below this precision are ignored.
DECIMALS = 9
TOLERANCE = 10.0**-DECIMALS

# Matches an ASCII decimal or infinity. A plain cast would also accept "NaN", "1d" and "0x1p3".
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)


def is_number(text: Column) -> Column:
    """Check whether a string is numeric. Returns false for null."""
    return text.isNotNull() & text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, or return null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def is_present(value: Column) -> Column:
    """Check whether a value is neither null nor NaN."""
    return value.isNotNull() & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def has_finite_log(value: Column) -> Column:
    """Check whether log(value + 1) is finite. Both predicates are pushed down to Parquet."""
    return (value > -1.0) & (value < float("inf"))


def log2p1(value: Column) -> Column:
    """Return log2(value + 1), or null if the result is not finite."""
    return when(has_finite_log(value), log2(value + 1.0))


def round_score(score: Column) -> Column:
    """Round off floating-point error so that ranks and signs do not depend on partitioning."""
    return F.round(score, DECIMALS)


def is_outlier(value: Column, q1: Column, q3: Column) -> Column:
    """Check whether a value is outside Tukey's fences, 1.5 * IQR below `q1` or above `q3`."""
    margin = 1.5 * (q3 - q1)
    return (value < q1 - margin - TOLERANCE) | (value > q3 + margin + TOLERANCE)
