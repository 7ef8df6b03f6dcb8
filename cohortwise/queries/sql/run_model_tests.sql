-- uses: stage_expression, log_expression, build_model_layers
SELECT *, failures = 0 AS passed FROM (
    SELECT 'staged' AS model, 'gene_id' AS column_name, 'not_null' AS test_name, count(*) AS failures
    FROM stage_expression WHERE gene_id IS NULL
    UNION ALL SELECT 'staged', 'sample_id', 'not_null', count(*)
    FROM stage_expression WHERE sample_id IS NULL
    UNION ALL SELECT 'staged', 'response_label', 'accepted_values', count(*)
    FROM stage_expression WHERE response_label NOT IN ('responder', 'non_responder')
    UNION ALL SELECT 'log', 'log2_expression', 'not_null', count(*)
    FROM log_expression WHERE log2_expression IS NULL
    UNION ALL SELECT 'mart', 'gene_id', 'not_null', count(*)
    FROM build_model_layers WHERE gene_id IS NULL
    UNION ALL SELECT 'mart', 'abs_mean_diff', 'not_null', count(*)
    FROM build_model_layers WHERE abs_mean_diff IS NULL
)
