-- uses: parse_sample_metadata
SELECT dataset_accession, response_raw, response_label,
       CASE WHEN response_raw IS NULL THEN 'missing' WHEN response_label IS NULL THEN 'unmapped'
            WHEN response_label IN ('responder', 'non_responder') THEN 'usable'
            ELSE 'other_label' END AS mapping_state,
       count(*) AS record_count
FROM parse_sample_metadata GROUP BY ALL
