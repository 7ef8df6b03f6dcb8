-- uses: annotate_expression
SELECT dataset_accession, sheet_id, row_no, column_no, record_id, gene_id, sample_id, response_label,
       expression
FROM annotate_expression
WHERE timepoint = 'baseline' AND response_label IN ('responder', 'non_responder')
  AND expression IS NOT NULL
