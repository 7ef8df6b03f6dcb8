-- uses: study_rules, record_attributes, unmatched_join_keys
SELECT dataset_accession, CASE
    WHEN dataset_accession NOT IN (SELECT accession FROM study_registry) THEN 'unknown_study'
    WHEN dataset_accession NOT IN (
        SELECT dataset_accession FROM record_attributes JOIN study_rules USING (dataset_accession)
        WHERE name = sample_id_column) THEN 'no_sample_id_field'
    WHEN dataset_accession NOT IN (
        SELECT dataset_accession FROM matrix_sheets WHERE sheet_name = 'FPKM') THEN 'no_matrix'
    WHEN dataset_accession IN (
        SELECT dataset_accession FROM matrix_sheets
        WHERE sheet_name = 'FPKM' AND list_position(header_cells, 'Gene') IS NULL) THEN 'no_gene_column'
    WHEN dataset_accession IN (SELECT dataset_accession FROM unmatched_join_keys) THEN 'unmatched_key'
    ELSE 'accepted' END AS outcome
FROM (SELECT dataset_accession FROM phenotypes UNION SELECT dataset_accession FROM matrix_sheets)
