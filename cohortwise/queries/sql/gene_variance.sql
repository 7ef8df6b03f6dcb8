-- uses: filled_matrix
SELECT dataset_accession, gene_id, count(*) AS n_samples, count(*) FILTER (is_filled) AS n_filled,
       var_samp(value) AS variance
FROM filled_matrix GROUP BY ALL
