"""Explicit schemas for input and output tables. Schemas are never inferred from files."""

_NAME_VALUE_LIST = "array<struct<name: string, value: string>>"

LAYOUT = """struct<
    sheet_name: string, gene_column: string, patient_field: string,
    baseline_suffix: string, on_treatment_suffix: string>"""

STUDY_REGISTRY = f"""
    entry_no bigint, accession string, sample_id_column string,
    response_label_fields array<string>, timepoint_fields array<string>,
    response_mapping {_NAME_VALUE_LIST}, baseline_values array<string>, layout {LAYOUT}"""

PHENOTYPES = f"""
    record_id bigint, dataset_accession string, attributes {_NAME_VALUE_LIST},
    updated_at timestamp"""

MATRIX_SHEETS = """
    sheet_id bigint, dataset_accession string, sheet_name string, header_cells array<string>,
    received_at timestamp"""

MATRIX_ROWS = "sheet_id bigint, row_no int, cells array<string>"

FILE_ARCHIVE = """
    dataset_accession string, file_name string, file_bytes binary, received_at timestamp"""

PARSED_METADATA = """
    record_id bigint, sample_id string, response_raw string, response_label string,
    timepoint_raw string, timepoint string, dataset_accession string, patient_label string,
    expression_sample_key string"""

EXPRESSION_LONG = """
    gene_id string, expression_sample_key string, expression double, dataset_accession string"""

BASELINE_LONG = """
    gene_id string, expression_sample_key string, expression double, sample_id string,
    patient_label string, response_label string, timepoint string, dataset_accession string"""

STORED_COHORT = f"{BASELINE_LONG}, loaded_at timestamp"
