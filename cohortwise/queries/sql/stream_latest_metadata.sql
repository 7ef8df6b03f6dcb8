-- uses: parsed_records
SELECT dataset_accession, sample_id, record_id, updated_at, response_label, timepoint,
       expression_sample_key, count(*) OVER (PARTITION BY dataset_accession, sample_id) AS version_count
FROM parsed_records WHERE sample_id <> ''
QUALIFY row_number() OVER (PARTITION BY dataset_accession, sample_id
                           ORDER BY updated_at DESC, record_id DESC) = 1
