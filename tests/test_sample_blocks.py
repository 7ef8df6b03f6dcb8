"""Matrices built in sample blocks to reduce shuffle size must match those built by gene."""

import pytest
from pyspark.sql.functions import col, lit

from cohortwise.functions.arrays import lookup_values
from cohortwise.operators import layers, sample_blocks
from cohortwise.operators.matrices import dense_matrix, index_genes, mean_log_cells
from cohortwise.operators.sample_blocks import SampleBlocks
from cohortwise.runtime.scratch import materialize
from tests.comparison import assert_same_rows


@pytest.fixture
def logs(spark, monkeypatch, configure):
    """Build a small and a multi-block study with duplicates, missing cells and edge-case gene IDs."""
    monkeypatch.setattr(sample_blocks, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(sample_blocks, "BUFFER_BYTES", 2000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "30"})
    gene_ids = lit(
        ["", " ", "a", "B", "\xe9", "\uffff", "\U0001f9ec", *map(str, range(13))]
    )
    df = spark.range(0, 300, 1, 3).selectExpr(
        "if(id < 20, '', 'large') dataset_accession",
        "string(pmod(hash(id, 1), 15)) sample_id",
        "pmod(hash(id, 2), 20) gene_no",
        "'responder' response_label",
        "'baseline' timepoint",
        "double(id % 11) expression",
    )
    return layers.curated_logs(
        materialize(df.withColumn("gene_id", gene_ids[col("gene_no")]))
    )


def test_lookup_values_ignores_extra_keys_and_returns_null_for_missing(spark):
    lookup_col = lookup_values(
        lit(["d", "", "b", "z"]), lit(["c", "d", ""]), lit([1.0, -2.0, 0.0])
    )
    assert spark.range(1).select(lookup_col).first()[0] == [0.0, None, -2.0, None]


def test_blocked_dense_matrix_matches_unblocked(logs):
    blocks = SampleBlocks.of(logs)
    gene_index_df = index_genes(logs)
    assert blocks.divided.collect() == [("large", 6)]
    blocked_df = dense_matrix(mean_log_cells(logs, blocks), gene_index_df, blocks)
    unblocked_df = dense_matrix(mean_log_cells(logs), gene_index_df)
    assert blocked_df.dtypes == unblocked_df.dtypes
    assert_same_rows(blocked_df, unblocked_df)


def test_task_count_scales_with_cohort_size(spark):
    studies_df = spark.range(1000).selectExpr("string(id) dataset_accession")
    assert (
        SampleBlocks.of(studies_df, lit(3 * sample_blocks.ROWS_PER_BLOCK)).n_tasks
        == 3000
    )
