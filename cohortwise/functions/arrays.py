"""Numeric array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    ceil,
    concat,
    floor,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def densify(entries: Column, length: Column) -> Column:
    """Build a zero-filled dense array from struct(column_no, value) entries, unique per column."""

    def zero_entry(column_no: Column) -> Column:
        return struct(column_no.alias("column_no"), lit(0.0).alias("value"))

    missing_columns = array_except(sequence(lit(1), length), entries["column_no"])
    return sort_array(concat(entries, transform(missing_columns, zero_entry)))["value"]


def lookup_values(lookup_keys: Column, keys: Column, values: Column) -> Column:
    """Return the value for each of `lookup_keys`, sorted by key; null if it is not in `keys`.

    Keys must be unique within each array, and values must be non-null. Spark map lookups scan the
    map for every key, so this uses a sort-merge: each lookup key is given a null value, which sorts
    it directly before its match.
    """

    def zip_entries(key: Column, value: Column) -> Column:
        return arrays_zip(key.alias("key"), value.alias("value"))

    def extract_matches(merged: Column) -> Column:
        pairs = arrays_zip(
            merged.alias("own"), F.slice(merged, 2, size(merged)).alias("next")
        )
        return transform(
            F.filter(pairs, lambda pair: pair["own"]["value"].isNull()),
            lambda pair: when(
                pair["own"]["key"] == pair["next"]["key"], pair["next"]["value"]
            ),
        )

    entries = concat(
        zip_entries(lookup_keys, array().cast("array<double>")),
        zip_entries(keys, values),
    )
    # Bind the sorted array to a lambda argument so that it is evaluated only once.
    return transform(array(sort_array(entries)), extract_matches)[0]


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def sorted_quantile(values: Column, probability: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = (size(values) - 1) * probability
    low = get(values, floor(position).cast("int"))
    high = get(values, ceil(position).cast("int"))
    return low + (high - low) * (position - floor(position))
