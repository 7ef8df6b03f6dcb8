-- uses: annotate_expression, accepted_studies
WITH visits AS (
    SELECT dataset_accession, patient_label, response_label, gene_id, timepoint,
           avg(log2(expression + 1)) AS level
    FROM annotate_expression SEMI JOIN accepted_studies USING (dataset_accession)
    WHERE isfinite(expression) AND expression > -1 AND response_label IN ('responder', 'non_responder')
    GROUP BY ALL
)
SELECT dataset_accession, gene_id, response_label, count(*) AS n_patients,
       avg(treated.level - untreated.level) AS mean_change
FROM visits untreated JOIN visits treated USING (dataset_accession, patient_label, response_label, gene_id)
WHERE untreated.timepoint = 'baseline' AND treated.timepoint = 'on-treatment'
GROUP BY ALL
