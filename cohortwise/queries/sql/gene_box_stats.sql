-- uses: box_points
SELECT dataset_accession, gene_id, response_label, count(*) AS n, q1, median, q3,
       least(q1, min(log2_expression) FILTER (NOT is_outlier)) AS whisker_low,
       greatest(q3, max(log2_expression) FILTER (NOT is_outlier)) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM box_points GROUP BY dataset_accession, gene_id, response_label, q1, median, q3
