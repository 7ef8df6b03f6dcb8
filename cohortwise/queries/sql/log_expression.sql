-- uses: stage_expression
SELECT gene_id, sample_id, expression,
       CASE WHEN isfinite(expression) AND expression > -1 THEN log2(expression + 1) END AS log2_expression,
       response_label, timepoint, dataset_accession
FROM stage_expression
WHERE timepoint = 'baseline' AND response_label IN ('responder', 'non_responder')
