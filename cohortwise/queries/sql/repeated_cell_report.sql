SELECT dataset_accession, gene_id, sample_id, count(*) AS row_count,
       count(DISTINCT expression) FILTER (isfinite(expression)) AS distinct_values,
       min(expression) FILTER (isfinite(expression)) AS min_expression,
       max(expression) FILTER (isfinite(expression)) AS max_expression
FROM stored_cohort WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
