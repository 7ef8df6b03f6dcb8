-- uses: curated_scan, top_differential_genes
WITH shown AS (
    SELECT * FROM curated_scan SEMI JOIN top_differential_genes USING (dataset_accession, gene_id)
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_accession
                                 ORDER BY response_label, sample_id)::INT AS row_no
    FROM (SELECT DISTINCT dataset_accession, sample_id, response_label FROM shown)
), genes AS (
    SELECT dataset_accession, gene_id,
           row_number() OVER (PARTITION BY dataset_accession ORDER BY gene_id)::INT AS column_no
    FROM top_differential_genes
), measured AS (
    SELECT dataset_accession, sample_id, gene_id, avg(log2_expression) AS value FROM shown GROUP BY ALL
)
SELECT dataset_accession, row_no, column_no, sample_id, response_label, gene_id,
       coalesce(value, 0) AS log2_expression
FROM lines JOIN genes USING (dataset_accession)
LEFT JOIN measured USING (dataset_accession, sample_id, gene_id)
