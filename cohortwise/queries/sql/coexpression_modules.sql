-- uses: standardized_expression
WITH RECURSIVE genes AS (
    SELECT dataset_accession, gene_id, list(z ORDER BY sample_id) AS z
    FROM standardized_expression GROUP BY ALL HAVING count(*) >= 10
), links AS (
    SELECT dataset_accession, a.gene_id, b.gene_id AS other
    FROM genes a JOIN genes b USING (dataset_accession)
    WHERE a.gene_id <> b.gene_id AND round(list_dot_product(a.z, b.z) / len(a.z), 9) >= 0.8
), reached (dataset_accession, gene_id, other) AS (
    SELECT dataset_accession, gene_id, gene_id FROM genes
    UNION
    SELECT reached.dataset_accession, reached.gene_id, links.other
    FROM reached JOIN links
      ON links.dataset_accession = reached.dataset_accession AND links.gene_id = reached.other
)
SELECT dataset_accession, gene_id, min(other) AS module_id, count(*) AS module_size,
       coalesce(max(n), 0) AS link_count
FROM reached
LEFT JOIN (SELECT dataset_accession, gene_id, count(*) AS n FROM links GROUP BY ALL)
    USING (dataset_accession, gene_id)
GROUP BY dataset_accession, gene_id
