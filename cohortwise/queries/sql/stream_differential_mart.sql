-- uses: curated_scan, build_model_layers
SELECT dataset_accession, gene_id,
       count(*) FILTER (response_label = 'responder') AS responder_rows,
       count(*) FILTER (response_label = 'non_responder') AS non_responder_rows,
       responder_mean, non_responder_mean, abs_mean_diff
FROM curated_scan JOIN build_model_layers USING (dataset_accession, gene_id)
WHERE abs_mean_diff IS NOT NULL GROUP BY ALL
