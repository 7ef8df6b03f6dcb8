-- uses: parsed_records
SELECT record_id, sample_id, response_raw, response_label, timepoint_raw, timepoint,
       dataset_accession, patient_label, expression_sample_key
FROM parsed_records
