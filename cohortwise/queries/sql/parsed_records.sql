-- uses: study_rules, record_attributes
WITH tried AS (
    SELECT a.*, list_position(r.response_label_fields, a.name) AS response_rank,
           list_position(r.timepoint_fields, a.name) AS timepoint_rank
    FROM record_attributes a JOIN study_rules r USING (dataset_accession)
    WHERE a.value <> ''
), found AS (
    SELECT record_id, arg_min(value, response_rank) AS response_raw,
           arg_min(value, timepoint_rank) AS timepoint_raw,
           arg_min(name, timepoint_rank) AS field_name, min(timepoint_rank) AS field_rank
    FROM tried GROUP BY record_id
), resolved AS (
    SELECT p.record_id, p.dataset_accession, p.updated_at, id.value AS sample_id,
           title.value AS patient_label, f.* EXCLUDE (record_id),
           list_filter(r.response_mapping, lambda m: m.name = f.response_raw)[1].value AS response_label,
           CASE WHEN list_contains(r.baseline_values, f.timepoint_raw) THEN 'baseline'
                ELSE f.timepoint_raw END AS timepoint
    FROM phenotypes p
    JOIN study_rules r ON r.dataset_accession = p.dataset_accession
    LEFT JOIN found f ON f.record_id = p.record_id
    LEFT JOIN record_attributes id ON id.record_id = p.record_id AND id.name = r.sample_id_column
    LEFT JOIN record_attributes title ON title.record_id = p.record_id AND title.name = 'title'
)
SELECT *, patient_label || CASE timepoint WHEN 'baseline' THEN '.baseline'
                                          WHEN 'on-treatment' THEN '.OnTx' END AS expression_sample_key
FROM resolved
