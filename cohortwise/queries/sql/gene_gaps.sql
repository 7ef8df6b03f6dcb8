-- uses: build_model_layers
SELECT *, responder_mean - non_responder_mean AS gap,
       row_number() OVER (PARTITION BY dataset_accession
                          ORDER BY round(abs_mean_diff, 9) DESC, gene_id)::INT AS gene_rank
FROM build_model_layers WHERE abs_mean_diff IS NOT NULL
