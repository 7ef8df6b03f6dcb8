-- uses: annotate_expression, accepted_studies
SELECT gene_id, expression_sample_key, expression, sample_id, patient_label, response_label,
       timepoint, dataset_accession
FROM annotate_expression SEMI JOIN accepted_studies USING (dataset_accession)
WHERE timepoint = 'baseline' AND response_label IN ('responder', 'non_responder')
  AND expression IS NOT NULL
