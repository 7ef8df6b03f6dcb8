-- uses: accepted_studies, build_baseline_cohort
WITH earlier AS (
    SELECT dataset_accession, count(*) AS n FROM stored_cohort GROUP BY dataset_accession
), later AS (
    SELECT dataset_accession, count(*) AS n, count(DISTINCT sample_id) AS samples,
           count(DISTINCT gene_id) AS genes
    FROM (SELECT * FROM stored_cohort ANTI JOIN accepted_studies USING (dataset_accession)
          UNION ALL BY NAME SELECT * FROM build_baseline_cohort)
    GROUP BY dataset_accession
)
SELECT dataset_accession,
       CASE WHEN accepted IS NULL THEN 'kept' WHEN earlier.n IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
       coalesce(samples, 0) AS samples_after, coalesce(genes, 0) AS genes_after
FROM earlier
FULL JOIN (SELECT *, true AS accepted FROM accepted_studies) USING (dataset_accession)
LEFT JOIN later USING (dataset_accession)
