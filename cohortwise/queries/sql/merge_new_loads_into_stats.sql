SELECT gene_id, response_label, count(*) AS row_count,
       avg(log2(expression + 1)) AS mean_log2_expression,
       stddev_samp(log2(expression + 1)) AS std_log2_expression, max(loaded_at) AS last_loaded_at
FROM stored_cohort
WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND isfinite(expression) AND expression > -1
  AND timepoint = 'baseline' AND response_label IN ('responder', 'non_responder')
GROUP BY ALL
