"""Declared tests of column values. They report failing rows instead of raising."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from cohortwise.vocabulary import SAMPLE, STUDY


@dataclass(frozen=True)
class NotNull:
    """Check that the column contains no nulls."""

    column: str
    name = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that every non-null value in the column exactly matches one of `values`."""

    column: str
    values: Collection[str]
    name = "accepted_values"

    def fails(self) -> Column:
        return ~col(self.column).isin(*self.values)


DataTest = NotNull | AcceptedValues


def run_tests(model: str, df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Run all tests in a single pass over the model and return one result row per test."""
    results = (
        struct(
            lit(model).alias("model"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            count_if(test.fails()).alias("failures"),
        )
        for test in tests
    )
    report = df.agg(array(*results).alias("results")).select(inline("results"))
    return report.withColumn("passed", col("failures") == 0)


def failing_values(df: DataFrame, test: DataTest) -> DataFrame:
    """Return the values that fail a test in each study, with their row and sample counts."""
    return (
        df.where(test.fails())
        .groupBy(STUDY, test.column)
        .agg(count("*").alias("failures"), count_distinct(SAMPLE).alias("sample_count"))
    )
