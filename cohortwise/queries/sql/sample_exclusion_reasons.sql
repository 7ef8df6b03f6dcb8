-- uses: parse_sample_metadata, annotate_expression, study_admission
SELECT record_id, p.dataset_accession, sample_id,
       CASE WHEN outcome <> 'accepted' THEN 'study_rejected'
            WHEN timepoint IS NULL THEN 'no_timepoint'
            WHEN timepoint <> 'baseline' THEN 'not_baseline'
            WHEN response_raw IS NULL THEN 'no_response'
            WHEN coalesce(response_label, '') NOT IN ('responder', 'non_responder') THEN 'unusable_response'
            WHEN coalesce(n_values, 0) = 0 THEN 'no_values'
            ELSE 'included' END AS reason,
       CASE WHEN reason = 'included' THEN n_values ELSE 0 END AS cohort_rows
FROM phenotypes p
JOIN study_admission USING (dataset_accession)
LEFT JOIN parse_sample_metadata USING (record_id)
LEFT JOIN (SELECT record_id, count(expression) AS n_values FROM annotate_expression GROUP BY ALL)
    USING (record_id)
