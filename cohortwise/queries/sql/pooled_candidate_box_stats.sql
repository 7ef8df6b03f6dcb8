-- uses: curated_scan, pooled_differential_genes
WITH points AS (
    SELECT gene_id, gene_rank, response_label, log2_expression AS value,
           quantile_cont(log2_expression, 0.25) OVER box AS q1,
           median(log2_expression) OVER box AS median,
           quantile_cont(log2_expression, 0.75) OVER box AS q3
    FROM curated_scan JOIN pooled_differential_genes USING (gene_id)
    WHERE gene_rank <= 5
    WINDOW box AS (PARTITION BY gene_id, response_label)
)
SELECT gene_id, gene_rank, response_label, count(*) AS n, q1, median, q3,
       least(q1, min(value) FILTER (NOT is_outlier)) AS whisker_low,
       greatest(q3, max(value) FILTER (NOT is_outlier)) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM (SELECT *, greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9 AS is_outlier FROM points)
GROUP BY gene_id, gene_rank, response_label, q1, median, q3
