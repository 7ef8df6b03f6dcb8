-- uses: stage_expression
SELECT dataset_accession, response_label, count(*) AS failures,
       count(DISTINCT sample_id) AS sample_count
FROM stage_expression WHERE response_label NOT IN ('responder', 'non_responder') GROUP BY ALL
