-- uses: gene_group_stats
SELECT dataset_accession, gene_id,
       max(mean_log2_expression) FILTER (response_label = 'responder') AS responder_mean,
       max(mean_log2_expression) FILTER (response_label = 'non_responder') AS non_responder_mean,
       abs(responder_mean - non_responder_mean) AS abs_mean_diff
FROM gene_group_stats
GROUP BY dataset_accession, gene_id HAVING count(*) = 2
