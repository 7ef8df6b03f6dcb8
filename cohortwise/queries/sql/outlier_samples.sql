-- uses: sample_summary
WITH boxes AS (
    SELECT dataset_accession, quantile_cont(zero_fraction, [0.25, 0.75]) AS z,
           quantile_cont(median_expression, [0.25, 0.75]) AS m
    FROM sample_summary GROUP BY ALL
)
SELECT dataset_accession, sample_id, response_label, zero_fraction, median_expression,
       greatest(z[1] - zero_fraction, zero_fraction - z[2]) > 1.5 * (z[2] - z[1]) + 1e-9 AS zero_outlier,
       coalesce(greatest(m[1] - median_expression, median_expression - m[2])
                > 1.5 * (m[2] - m[1]) + 1e-9, false) AS median_outlier
FROM sample_summary JOIN boxes USING (dataset_accession)
