-- uses: filled_matrix, gene_variance
WITH kept AS (
    SELECT dataset_accession, gene_id FROM gene_variance WHERE n_samples > 1
    QUALIFY count(*) OVER (PARTITION BY dataset_accession) > 1
        AND row_number() OVER (PARTITION BY dataset_accession
                               ORDER BY round(variance, 9) DESC, gene_id) <= 500
)
SELECT dataset_accession, sample_id, gene_id,
       CASE WHEN max(value) OVER gene - min(value) OVER gene <= 1e-13 * abs(avg(value) OVER gene) THEN 0
            ELSE (value - avg(value) OVER gene) / stddev_pop(value) OVER gene END AS z
FROM filled_matrix SEMI JOIN kept USING (dataset_accession, gene_id)
WINDOW gene AS (PARTITION BY dataset_accession, gene_id)
