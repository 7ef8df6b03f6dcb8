SELECT dataset_accession,
       row_number() OVER (PARTITION BY dataset_accession
                          ORDER BY response_label NULLS LAST, sample_id)::INT AS sample_no,
       sample_id, response_label,
       count(DISTINCT [response_label]) OVER (PARTITION BY sample_id) > 1 AS has_conflict
FROM (SELECT DISTINCT dataset_accession, sample_id, response_label FROM stored_cohort)
WHERE sample_id IS NOT NULL
