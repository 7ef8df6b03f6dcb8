WITH headers AS (
    SELECT dataset_accession, sheet_id, list_position(header_cells, 'Gene') AS gene_column,
           unnest(header_cells) AS header, generate_subscripts(header_cells, 1)::INT AS column_no
    FROM matrix_sheets
    WHERE sheet_name = 'FPKM'
), texts AS (
    SELECT dataset_accession, sheet_id, row_no, column_no,
           trim(cells[gene_column], $white_space) AS gene_id,
           trim(header, $white_space) AS expression_sample_key, cells[column_no] AS cell_text,
           regexp_replace(cells[column_no], '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g') AS bare
    FROM headers JOIN matrix_rows USING (sheet_id)
    WHERE column_no <> gene_column
)
SELECT * EXCLUDE (bare),
       CASE WHEN regexp_full_match(bare, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
            THEN TRY_CAST(bare AS DOUBLE) END AS expression
FROM texts
