-- uses: heatmap_matrix
WITH once AS (
    SELECT DISTINCT dataset_accession, sample_id, gene_id, log2_expression AS value FROM heatmap_matrix
)
SELECT dataset_accession, a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS n_samples,
       CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
FROM once a JOIN once b USING (dataset_accession, sample_id)
WHERE a.gene_id < b.gene_id GROUP BY ALL
