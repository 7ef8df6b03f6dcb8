"""Unpivot wide gene-by-sample sheets to long format.

A sheet's header is first exploded into one row per sample column. Column-level metadata, such as
the sample or whether its study is accepted, is joined to that small table. Only then is it joined
to the data rows, so the matrix is shuffled once, in its compact wide form, and never by cell.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, floor, get, posexplode

from cohortwise.functions.numeric import is_number, parse_number
from cohortwise.functions.text import strip
from cohortwise.operators.metadata import with_layout
from cohortwise.vocabulary import GENE, SAMPLE_KEY, STUDY

# Rows per band. The band is part of the join key, so a very long sheet is spread over many tasks.
BAND_ROWS = 2048


def select_expression_sheets(
    sheets: DataFrame, registry: DataFrame | None = None
) -> DataFrame:
    """Select the sheets named in each study's layout, adding `gene_column_no` (1-based, 0 if none)."""
    gene_position = array_position("header_cells", col("layout.gene_column")).cast(
        "int"
    )
    matched_sheets = with_layout(sheets, registry).where(
        col("sheet_name") == col("layout.sheet_name")
    )
    return matched_sheets.withColumn("gene_column_no", gene_position).drop(
        "sheet_name", "layout"
    )


def extract_header_keys(sheets: DataFrame) -> DataFrame:
    """Return one row per header cell, with its `column_no` and sample key.

    Expects the output of `select_expression_sheets`. Sheets without a gene column are skipped.
    """
    return (
        sheets.where(col("gene_column_no") > 0)
        .select("*", posexplode("header_cells"))
        .withColumns({"column_no": col("pos") + 1, SAMPLE_KEY: strip(col("col"))})
        .drop("header_cells", "pos", "col")
    )


def extract_sample_columns(sheets: DataFrame) -> DataFrame:
    """Return one row per sheet column, excluding the gene id column.

    Expects the output of `select_expression_sheets`. Sheets without a gene column are skipped.
    """
    return (
        extract_header_keys(sheets)
        .where(col("column_no") != col("gene_column_no"))
        .select(STUDY, "sheet_id", "gene_column_no", "column_no", SAMPLE_KEY)
    )


def build_column_segments(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Split each column into one segment per row band, with `cell_count`, without reading cells.

    The columns of a sheet without rows have no segments.
    """
    band_counts = (
        with_band(rows).groupBy("sheet_id", "band").agg(count("*").alias("cell_count"))
    )
    return columns.join(band_counts, "sheet_id")


def melt(segments: DataFrame, rows: DataFrame) -> DataFrame:
    """Unpivot the segments to one row per cell, adding row_no, gene_id, cell_text and expression.

    Both sides grow with the data, so this always uses a sort-merge join rather than a broadcast.
    That also leaves the cells clustered by sheet, ready to be written by study.
    """
    return extract_cells(
        with_band(rows).join(segments.hint("merge"), ["sheet_id", "band"])
    )


def extract_cells(joined: DataFrame) -> DataFrame:
    """Extract the gene id and cell value from each joined pair of sheet row and column."""
    text = get("cells", col("column_no") - 1)
    gene = strip(get("cells", col("gene_column_no") - 1))
    extracted = joined.withColumns(
        {GENE: gene, "cell_text": text, "expression": parse_number(text)}
    )
    return extracted.drop("cells", "gene_column_no", "band", "cell_count")


def filter_numeric_cells(cells: DataFrame) -> DataFrame:
    """Filter to numeric cells. Unlike a filter on `expression`, this validates each cell once."""
    text = col("cell_text")
    return cells.where(is_number(text)).withColumn(
        "expression", text.try_cast("double")
    )


def with_band(rows: DataFrame) -> DataFrame:
    """Add `band` by bucketing `row_no` into ranges of BAND_ROWS."""
    return rows.withColumn("band", floor(col("row_no") / BAND_ROWS))
