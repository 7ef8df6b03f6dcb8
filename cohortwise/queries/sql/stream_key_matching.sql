-- uses: parsed_records
WITH offers AS (
    SELECT dataset_accession, sheet_id, received_at,
           trim(unnest(header_cells), $white_space) AS expression_sample_key
    FROM matrix_sheets WHERE sheet_name = 'FPKM' AND list_contains(header_cells, 'Gene')
)
SELECT record_id, dataset_accession, expression_sample_key, sheet_id,
       CASE WHEN sheet_id IS NOT NULL THEN greatest(received_at, updated_at) END AS ready_at
FROM parsed_records LEFT JOIN offers USING (dataset_accession, expression_sample_key)
WHERE expression_sample_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, sheet_id) = 1
