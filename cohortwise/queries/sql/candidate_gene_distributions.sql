-- uses: box_points, gene_gaps
SELECT dataset_accession, gene_id, gene_rank, response_label, sample_id, log2_expression, is_outlier
FROM box_points JOIN gene_gaps USING (dataset_accession, gene_id) WHERE gene_rank <= 5
