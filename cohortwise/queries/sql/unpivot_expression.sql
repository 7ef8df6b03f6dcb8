-- uses: sheet_cells
SELECT * EXCLUDE (cell_text) FROM sheet_cells
