-- uses: curated_scan, gene_gaps
WITH variants AS (
    SELECT dataset_accession, gene_id, omitted.sample_id,
           avg(log2_expression) FILTER (response_label = 'responder')
           - avg(log2_expression) FILTER (response_label = 'non_responder') AS variant
    FROM (SELECT DISTINCT dataset_accession, gene_id, sample_id FROM curated_scan) omitted
    JOIN curated_scan kept USING (dataset_accession, gene_id)
    WHERE kept.sample_id <> omitted.sample_id GROUP BY ALL
)
SELECT dataset_accession, gene_id, gap, count(variant) AS n_variants, min(variant) AS min_gap,
       max(variant) AS max_gap,
       coalesce((gap > 1e-9 AND min_gap > 1e-9) OR (gap < -1e-9 AND max_gap < -1e-9), false) AS sign_stable
FROM gene_gaps LEFT JOIN variants USING (dataset_accession, gene_id)
GROUP BY dataset_accession, gene_id, gap
