-- uses: top_differential_genes, build_baseline_cohort
WITH new_diffs AS (
    SELECT dataset_accession, gene_id,
           abs(avg(log2(expression + 1)) FILTER (response_label = 'responder')
               - avg(log2(expression + 1)) FILTER (response_label = 'non_responder')) AS new_diff
    FROM build_baseline_cohort
    WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND isfinite(expression) AND expression > -1
    GROUP BY ALL
), new_list AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_accession
                                 ORDER BY round(new_diff, 9) DESC, gene_id)::INT AS new_rank
    FROM new_diffs WHERE new_diff IS NOT NULL QUALIFY new_rank <= 30
)
SELECT dataset_accession, gene_id, gene_rank AS old_rank, new_rank, abs_mean_diff AS old_diff, new_diff,
       CASE WHEN gene_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            ELSE 'stayed' END AS movement
FROM top_differential_genes FULL JOIN new_list USING (dataset_accession, gene_id)
WHERE dataset_accession IN (SELECT dataset_accession FROM top_differential_genes
                            INTERSECT SELECT dataset_accession FROM new_list)
