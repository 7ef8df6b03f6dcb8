SELECT dataset_accession, make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (gene_id IS NULL OR sample_id IS NULL) AS null_id_rows,
       count(*) FILTER (expression IS NULL OR isnan(expression)) AS null_value_rows,
       count(*) FILTER (isinf(expression) OR expression <= -1) AS bad_log_rows,
       count(*) FILTER (response_label NOT IN ('responder', 'non_responder')) AS bad_label_rows,
       count(*) FILTER (timepoint IS DISTINCT FROM 'baseline') AS not_baseline_rows
FROM stored_cohort GROUP BY ALL
