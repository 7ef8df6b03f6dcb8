-- uses: parse_sample_metadata, unmatched_join_keys
SELECT m.dataset_accession,
       count(*) FILTER (m.expression_sample_key IS NULL) AS none_key_count,
       count(m.expression_sample_key) AS valid_key_count,
       count(u.record_id) AS unmatched_count,
       CASE WHEN unmatched_count > 0 THEN 'error' WHEN none_key_count > 0 THEN 'warning'
            ELSE 'ok' END AS severity
FROM parse_sample_metadata m LEFT JOIN unmatched_join_keys u ON u.record_id = m.record_id
GROUP BY m.dataset_accession
