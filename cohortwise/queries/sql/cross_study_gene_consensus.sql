-- uses: gene_gaps
SELECT gene_id, count(*) AS n_studies, count(*) FILTER (round(gap, 9) > 0) AS n_higher,
       count(*) FILTER (round(gap, 9) < 0) AS n_lower, count(*) FILTER (gene_rank <= 30) AS n_top30,
       avg(gap) AS mean_gap, median(gap) AS median_gap
FROM gene_gaps GROUP BY gene_id
