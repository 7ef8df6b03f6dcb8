SELECT dataset_accession, sample_id, response_label, count(DISTINCT gene_id) AS n_genes,
       avg(expression) FILTER (isfinite(expression)) AS mean_expression,
       median(expression) FILTER (isfinite(expression)) AS median_expression,
       count(*) FILTER (expression = 0) / count(*) AS zero_fraction
FROM stored_cohort WHERE sample_id IS NOT NULL AND response_label IS NOT NULL GROUP BY ALL
