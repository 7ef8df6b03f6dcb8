-- uses: qc_summary
SELECT dataset_accession,
       max(value) FILTER (metric = 'parsed_metadata_rows') AS parsed_metadata_rows,
       max(value) FILTER (metric = 'expression_long_rows') AS expression_long_rows,
       max(value) FILTER (metric = 'baseline_rows') AS baseline_rows,
       max(value) FILTER (metric = 'baseline_unique_samples') AS baseline_samples,
       max(value) FILTER (metric = 'baseline_unique_genes') AS baseline_genes
FROM qc_summary GROUP BY dataset_accession
