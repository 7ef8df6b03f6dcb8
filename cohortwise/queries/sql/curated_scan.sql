-- uses: log_expression
SELECT * EXCLUDE (expression, timepoint) FROM log_expression WHERE log2_expression IS NOT NULL
