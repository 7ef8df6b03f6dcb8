WITH measured AS (
    SELECT * FROM stored_cohort WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND isfinite(expression)
), samples AS (
    SELECT DISTINCT dataset_accession, sample_id FROM measured
), grid AS (
    SELECT dataset_accession, gene_id, sample_id, max(expression) AS highest
    FROM (SELECT DISTINCT dataset_accession, gene_id FROM measured)
    JOIN samples USING (dataset_accession)
    LEFT JOIN measured USING (dataset_accession, gene_id, sample_id) GROUP BY ALL
)
SELECT gene_id, count(DISTINCT dataset_accession) AS n_studies, count(highest) AS measured_samples,
       count(*) FILTER (highest > 0) AS detected_samples,
       count(*) FILTER (highest IS NULL) AS missing_samples,
       count(highest) / (SELECT count(*) FROM samples) AS coverage
FROM grid GROUP BY gene_id
