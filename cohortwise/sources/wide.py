"""Adapters for studies in wide-format DataFrames, with one column per attribute or sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnan,
    lit,
    monotonically_increasing_id,
    when,
)

from cohortwise.functions.attributes import make_pair
from cohortwise.functions.numeric import parse_number
from cohortwise.functions.text import strip
from cohortwise.vocabulary import GENE, SAMPLE_KEY, STUDY, DEFAULT_LAYOUT


def records_from_wide(df: DataFrame, accession: str) -> DataFrame:
    """Convert a study's phenotype table to sample records for `parse_metadata`."""
    attributes = [make_pair(lit(name), value) for name, value in _text_columns(df)]
    return _rename_columns_by_position(df).select(
        monotonically_increasing_id().alias("record_id"),
        lit(accession).alias(STUDY),
        array(*attributes).alias("attributes"),
    )


def expression_from_wide(
    matrix: DataFrame, accession: str, gene_header: str = DEFAULT_LAYOUT.gene_column
) -> DataFrame:
    """Unpivot a study's gene-by-sample matrix to long format. Non-numeric cells become null."""
    if gene_header not in matrix.columns:
        raise ValueError(
            f"The matrix of {accession} has no column named {gene_header!r}."
        )
    columns = _text_columns(matrix)
    _, gene = columns.pop(matrix.columns.index(gene_header))
    cells = array(*(make_pair(strip(lit(name)), text) for name, text in columns))
    cells = cells.cast("array<struct<name: string, value: string>>")
    unpivoted = _rename_columns_by_position(matrix).select(
        strip(gene).alias(GENE), inline(cells)
    )
    return unpivoted.select(
        GENE,
        col("name").alias(SAMPLE_KEY),
        parse_number(col("value")).alias("expression"),
        lit(accession).alias(STUDY),
    )


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position, as raw headers may contain dots, repeat or differ only in case."""
    return df.toDF(*(f"c{position}" for position in range(len(df.columns))))


def _text_columns(df: DataFrame) -> list[tuple[str, Column]]:
    """Return (header, string column) pairs. NaN, the pandas missing value, becomes null."""

    def cast_to_string(value: Column, dtype: str) -> Column:
        cleaned = when(~isnan(value), value) if dtype in ("float", "double") else value
        return cleaned.cast("string")

    return [
        (name, cast_to_string(col(f"c{i}"), dtype))
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
