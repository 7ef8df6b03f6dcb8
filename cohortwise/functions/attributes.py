"""Lookups in arrays of (name, value) pairs, used for sample attributes and response mappings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    get,
    lit,
    struct,
    transform,
)

from cohortwise.functions.text import strip


def has_name(pairs: Column, name: Column) -> Column:
    """Check whether any pair has exactly this name, regardless of its value. Never returns null."""
    return coalesce(array_contains(pairs["name"], name), lit(False))


def get_value(pairs: Column, name: Column) -> Column:
    """Return the value of the first pair whose name matches exactly, or null if none does."""
    return get(pairs["value"], (array_position(pairs["name"], name) - 1).cast("int"))


def first_non_blank(pairs: Column, names: Column) -> Column:
    """Return struct(rank, name, value) for the first of `names` with a non-blank value, or null."""

    def build_candidate(name: Column, index: Column) -> Column:
        value = strip(get_value(pairs, name))
        return struct(
            (index + 1).alias("rank"), name.alias("name"), value.alias("value")
        )

    return get(
        F.filter(
            transform(names, build_candidate),
            lambda candidate: candidate["value"] != "",
        ),
        0,
    )


def make_pair(name: Column, value: Column) -> Column:
    """Build a struct(name, value) pair."""
    return struct(name.alias("name"), value.alias("value"))
