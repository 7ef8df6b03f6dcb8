-- uses: sheet_cells
SELECT dataset_accession, cell_text, count(*) AS cell_count,
       count(DISTINCT (sheet_id, column_no)) AS column_count,
       min(sheet_id) AS first_sheet_id,
       first(row_no ORDER BY sheet_id, row_no) AS first_row_no,
       first(column_no ORDER BY sheet_id, row_no, column_no) AS first_column_no
FROM sheet_cells WHERE expression IS NULL GROUP BY ALL
