SELECT accession AS dataset_accession, entry_no, sample_id_column, response_mapping,
       coalesce(response_label_fields, []) AS response_label_fields,
       coalesce(timepoint_fields, []) AS timepoint_fields,
       coalesce(baseline_values, []) AS baseline_values,
       count(*) OVER (PARTITION BY accession) AS entry_count
FROM study_registry
QUALIFY entry_no = min(entry_no) OVER (PARTITION BY accession)
