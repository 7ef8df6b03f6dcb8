-- uses: curated_scan
WITH sides AS (
    SELECT gene_id, response_label, count(DISTINCT sample_id) AS samples, avg(log2_expression) AS mean
    FROM curated_scan GROUP BY ALL
)
SELECT gene_id,
       row_number() OVER (ORDER BY round(abs(yes.mean - no.mean), 9) DESC, gene_id)::INT AS gene_rank,
       yes.samples AS responder_samples, no.samples AS non_responder_samples,
       yes.mean AS responder_mean, no.mean AS non_responder_mean, abs(yes.mean - no.mean) AS abs_mean_diff
FROM sides AS yes JOIN sides AS no USING (gene_id)
WHERE yes.response_label = 'responder' AND no.response_label = 'non_responder'
