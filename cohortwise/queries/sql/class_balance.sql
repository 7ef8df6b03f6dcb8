SELECT dataset_accession, response_label, count(*) AS sample_count
FROM (SELECT DISTINCT dataset_accession, sample_id, response_label FROM stored_cohort)
GROUP BY ALL
