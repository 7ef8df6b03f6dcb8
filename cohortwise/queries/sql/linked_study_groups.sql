WITH RECURSIVE held AS (
    SELECT DISTINCT dataset_accession, sample_id FROM stored_cohort
), links AS (
    SELECT a.dataset_accession, b.dataset_accession AS other, sample_id
    FROM held a JOIN held b USING (sample_id)
    WHERE sample_id <> '' AND a.dataset_accession <> b.dataset_accession
), reached (dataset_accession, other) AS (
    SELECT dataset_accession, dataset_accession FROM held
    UNION
    SELECT reached.dataset_accession, links.other
    FROM reached JOIN links ON links.dataset_accession = reached.other
)
SELECT dataset_accession, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(DISTINCT sample_id) FROM links
        WHERE links.dataset_accession = reached.dataset_accession) AS shared_samples
FROM reached GROUP BY dataset_accession
