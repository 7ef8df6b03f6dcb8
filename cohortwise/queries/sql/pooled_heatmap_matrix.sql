-- uses: curated_scan, pooled_differential_genes
WITH genes AS (
    SELECT gene_id, row_number() OVER (ORDER BY gene_id)::INT AS column_no
    FROM pooled_differential_genes WHERE gene_rank <= 30
), shown AS (
    SELECT * FROM curated_scan SEMI JOIN genes USING (gene_id)
), lines AS (
    SELECT *, row_number() OVER (ORDER BY response_label, sample_id)::INT AS row_no
    FROM (SELECT DISTINCT sample_id, response_label FROM shown)
), measured AS (
    SELECT sample_id, gene_id, avg(log2_expression) AS value FROM shown GROUP BY ALL
)
SELECT row_no, column_no, sample_id, response_label, gene_id, coalesce(value, 0) AS log2_expression
FROM (SELECT *, unnest((SELECT list(gene_id) FROM genes)) AS gene_id FROM lines)
JOIN genes USING (gene_id)
LEFT JOIN measured USING (sample_id, gene_id)
