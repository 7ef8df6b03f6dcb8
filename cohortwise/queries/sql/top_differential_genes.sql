-- uses: gene_gaps
SELECT dataset_accession, gene_rank, gene_id, responder_mean, non_responder_mean, abs_mean_diff
FROM gene_gaps WHERE gene_rank <= 30
