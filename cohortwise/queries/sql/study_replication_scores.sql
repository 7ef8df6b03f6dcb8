-- uses: gene_gaps
WITH shared AS (
    SELECT own.dataset_accession, gene_id, own.gap, avg(other.gap) AS others
    FROM gene_gaps own JOIN gene_gaps other USING (gene_id)
    WHERE own.dataset_accession <> other.dataset_accession GROUP BY ALL
)
SELECT dataset_accession, count(gap) AS shared_genes,
       CASE WHEN count(gap) >= 3 AND max(gap) - min(gap) >= 1e-9 AND max(others) - min(others) >= 1e-9
            THEN corr(gap, others) END AS correlation
FROM (SELECT DISTINCT dataset_accession FROM gene_gaps) LEFT JOIN shared USING (dataset_accession)
GROUP BY dataset_accession
