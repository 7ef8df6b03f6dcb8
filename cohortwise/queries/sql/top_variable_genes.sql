-- uses: stage_expression
WITH usable AS (
    SELECT * FROM stage_expression WHERE isfinite(expression) AND expression > -1
), grid AS (
    SELECT dataset_accession, sample_id, gene_id, ln(1 + coalesce(avg(expression), 0)) AS value
    FROM (SELECT DISTINCT dataset_accession, sample_id FROM usable)
    JOIN (SELECT DISTINCT dataset_accession, gene_id FROM usable) USING (dataset_accession)
    LEFT JOIN usable USING (dataset_accession, sample_id, gene_id) GROUP BY ALL
), variances AS (
    SELECT dataset_accession, gene_id, var_samp(value) AS variance
    FROM grid GROUP BY ALL HAVING count(*) > 1
)
SELECT dataset_accession,
       row_number() OVER (PARTITION BY dataset_accession
                          ORDER BY round(variance, 9) DESC, gene_id)::INT AS gene_rank,
       gene_id, variance
FROM variances QUALIFY gene_rank <= 20
