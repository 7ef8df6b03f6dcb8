-- uses: log_expression
SELECT dataset_accession, gene_id, response_label, count(DISTINCT sample_id) AS sample_count,
       avg(log2_expression) AS mean_log2_expression,
       stddev_samp(log2_expression) AS std_log2_expression
FROM log_expression GROUP BY ALL
