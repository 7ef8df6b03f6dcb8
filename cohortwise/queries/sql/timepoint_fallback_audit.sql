-- uses: parsed_records
SELECT dataset_accession, field_rank, field_name, timepoint_raw, timepoint, count(*) AS record_count
FROM parsed_records GROUP BY ALL
