-- uses: annotate_expression
SELECT dataset_accession, sheet_id, column_no, expression_sample_key, count(*) AS cell_count,
       count(expression) AS value_count
FROM annotate_expression WHERE record_id IS NULL GROUP BY ALL
