"""Column names and constants shared by all jobs."""

from dataclasses import dataclass

STUDY = "dataset_accession"
SAMPLE = "sample_id"
GENE = "gene_id"
LABEL = "response_label"
SAMPLE_KEY = "expression_sample_key"
LOG = "log2_expression"

# The two response groups that are compared.
RESPONDER = "responder"
NON_RESPONDER = "non_responder"
LABELS = (RESPONDER, NON_RESPONDER)

# The normalized timepoints.
BASELINE = "baseline"
ON_TREATMENT = "on-treatment"

# Number of genes shown in each analysis.
PCA_GENES = 500
HEATMAP_GENES = 30
VARIABLE_GENES = 20
CANDIDATE_GENES = 5


@dataclass(frozen=True)
class Layout:
    """A study's sheet and field naming conventions. The defaults match columns like "Pt7.OnTx"."""

    sheet_name: str = "FPKM"
    gene_column: str = "Gene"
    patient_field: str = "title"
    baseline_suffix: str = ".baseline"
    on_treatment_suffix: str = ".OnTx"


DEFAULT_LAYOUT = Layout()
