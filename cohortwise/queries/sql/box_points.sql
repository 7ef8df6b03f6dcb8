-- uses: curated_scan
WITH boxes AS (
    SELECT dataset_accession, gene_id, response_label, quantile_cont(log2_expression, 0.25) AS q1,
           median(log2_expression) AS median, quantile_cont(log2_expression, 0.75) AS q3
    FROM curated_scan GROUP BY ALL
)
SELECT *, greatest(q1 - log2_expression, log2_expression - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier
FROM curated_scan JOIN boxes USING (dataset_accession, gene_id, response_label)
