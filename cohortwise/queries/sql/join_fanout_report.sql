-- uses: parse_sample_metadata, unpivot_expression
WITH shared_keys AS (
    SELECT dataset_accession, expression_sample_key, count(*) AS record_count,
           count(DISTINCT sample_id) AS distinct_samples,
           count(DISTINCT response_label) AS distinct_labels
    FROM parse_sample_metadata WHERE expression_sample_key IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT dataset_accession, expression_sample_key, record_count, distinct_samples, distinct_labels,
       count(row_no) AS cell_count, count(row_no) * (record_count - 1) AS extra_rows
FROM shared_keys LEFT JOIN unpivot_expression USING (dataset_accession, expression_sample_key)
GROUP BY 1, 2, 3, 4, 5
