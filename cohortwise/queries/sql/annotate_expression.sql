-- uses: unpivot_expression, parse_sample_metadata
SELECT dataset_accession, sheet_id, row_no, column_no, record_id, gene_id, expression_sample_key,
       expression, sample_id, patient_label, response_label, timepoint
FROM unpivot_expression LEFT JOIN parse_sample_metadata USING (dataset_accession, expression_sample_key)
