SELECT gene_id, sample_id, expression, response_label, timepoint, dataset_accession
FROM stored_cohort
WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND NOT isnan(expression)
