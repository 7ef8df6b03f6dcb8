SELECT dataset_accession, count(*) AS baseline_rows, count(DISTINCT sample_id) AS baseline_samples,
       count(DISTINCT gene_id) AS baseline_genes
FROM stored_cohort GROUP BY ROLLUP (dataset_accession)
