"""Heatmap matrices, with samples as rows in report order and selected genes as columns by id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_list, posexplode, sort_array

from cohortwise.operators.counts import report_order, sample_labels
from cohortwise.operators.differential import restrict_to_genes
from cohortwise.operators.matrices import dense_matrix, index_genes, mean_log_cells
from cohortwise.operators.ordering import number_rows
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import GENE, LABEL, LOG, SAMPLE, STUDY


def heatmap_lines(logs: DataFrame, genes: DataFrame) -> DataFrame:
    """Build one row per sample and label with `row_no` in report order, `gene_ids` and `values`."""
    gene_index = materialize(index_genes(genes))
    filtered = materialize(restrict_to_genes(logs, gene_index))
    matrix = dense_matrix(mean_log_cells(filtered), gene_index).join(
        sample_labels(filtered), [STUDY, SAMPLE]
    )
    numbered = number_rows(matrix.drop("n_filled"), [STUDY], report_order(), "row_no")
    headers = gene_index.groupBy(STUDY).agg(
        sort_array(collect_list(GENE)).alias("gene_ids")
    )
    return join_summary(numbered, headers, [STUDY])


def heatmap_cells(matrix: DataFrame) -> DataFrame:
    """Explode the output of `heatmap_lines` into one row per heatmap row and gene."""
    cells = matrix.select("*", posexplode(arrays_zip("gene_ids", "values")))
    return cells.select(
        STUDY,
        "row_no",
        (col("pos") + 1).alias("column_no"),
        SAMPLE,
        LABEL,
        col("col.gene_ids").alias(GENE),
        col("col.values").alias(LOG),
    )
