-- uses: curated_scan
SELECT dataset_accession, sample_id, gene_id, coalesce(avg(log2_expression), 0) AS value,
       count(log2_expression) = 0 AS is_filled
FROM (SELECT DISTINCT dataset_accession, sample_id FROM curated_scan)
JOIN (SELECT DISTINCT dataset_accession, gene_id FROM curated_scan) USING (dataset_accession)
LEFT JOIN curated_scan USING (dataset_accession, sample_id, gene_id)
GROUP BY ALL
