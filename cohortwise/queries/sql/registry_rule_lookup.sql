-- uses: study_rules, record_attributes
WITH configured AS (
    SELECT dataset_accession,
           unnest([sample_id_column] || response_label_fields || timepoint_fields) AS name
    FROM study_rules
), unused AS (
    SELECT dataset_accession, list(DISTINCT name ORDER BY name) AS names
    FROM configured ANTI JOIN record_attributes USING (dataset_accession, name)
    WHERE name IS NOT NULL GROUP BY dataset_accession
)
SELECT dataset_accession, coalesce(entry_count, 0) AS entry_count, entry_no, sample_id_column,
       response_label_fields, timepoint_fields, baseline_values,
       CASE WHEN entry_no IS NOT NULL THEN coalesce(names, []) END AS absent_fields
FROM (SELECT DISTINCT dataset_accession FROM phenotypes)
LEFT JOIN study_rules USING (dataset_accession)
LEFT JOIN unused USING (dataset_accession)
