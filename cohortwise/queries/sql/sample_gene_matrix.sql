-- uses: filled_matrix
SELECT dataset_accession, sample_id, list(value ORDER BY gene_id) AS log2_values,
       count(*) FILTER (is_filled) AS n_filled
FROM filled_matrix GROUP BY ALL
