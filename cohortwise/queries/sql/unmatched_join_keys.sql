-- uses: unpivot_expression, parse_sample_metadata
SELECT dataset_accession, record_id, sample_id, expression_sample_key
FROM parse_sample_metadata ANTI JOIN unpivot_expression USING (dataset_accession, expression_sample_key)
WHERE timepoint IN ('baseline', 'on-treatment')
