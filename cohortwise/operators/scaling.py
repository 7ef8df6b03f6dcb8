"""Standardize each sample into a z-score vector over a bounded, per-study gene panel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cohortwise.functions.arrays import densify
from cohortwise.operators.matrices import (
    block_vectors,
    mean_log_cells,
    most_variable,
    sparse_vectors,
)
from cohortwise.operators.sample_blocks import SampleBlocks
from cohortwise.operators.skew import prefilter
from cohortwise.runtime.scratch import materialize, materialize_together
from cohortwise.vocabulary import GENE, PCA_GENES, SAMPLE, STUDY

_SAMPLES_PER_JOIN_KEY = 256


@dataclass(frozen=True)
class Standardized:
    """The z-scores of each study's selected genes.

    `panels` has a row per study: n_samples, and `genes`, a list of struct(gene_id, gene_mean,
    gene_std, span) in id order. `vectors` has a row per sample: n_samples, and `z` in that order.
    """

    panels: DataFrame
    vectors: DataFrame

    def stored(self) -> "Standardized":
        """Return a materialized copy, for steps that read it several times."""
        return Standardized(*materialize_together(self.panels, self.vectors))

    def where(self, condition: Column) -> "Standardized":
        """Filter studies by a condition on dataset_accession and n_samples."""
        return Standardized(self.panels.where(condition), self.vectors.where(condition))

    def largest_study(self) -> int:
        """Return the number of samples in the largest study."""
        return self.panels.agg(F.max("n_samples")).first()[0] or 0

    def as_rows(self) -> DataFrame:
        """Explode the vectors into one row per study, sample and selected gene, with its `z`."""
        genes = self.panels.select(STUDY, "n_samples", col("genes.gene_id").alias(GENE))
        cells = inline(arrays_zip(GENE, "z"))
        return join_study(self.vectors, genes).select(STUDY, SAMPLE, cells)


def standardize(
    cells: DataFrame,
    n_genes: int = PCA_GENES,
    pooled: bool = False,
    samples: DataFrame | None = None,
    blocks: SampleBlocks | None = None,
) -> Standardized:
    """Standardize each study's most variable genes. A study needs two samples and two genes.

    `pooled` cells form a single study, so their one panel can be broadcast at any scale. Cells
    already partitioned by `blocks` are assembled into vectors without another shuffle.
    """
    panels = build_gene_panels(most_variable(cells, n_genes, samples)).where(
        size("genes") > 1
    )
    vectors = compute_z_vectors(
        cells, broadcast(panels) if pooled else panels, samples, blocks
    )
    return Standardized(panels, vectors)


def standardize_logs(log_values: DataFrame, n_genes: int = PCA_GENES) -> Standardized:
    """Standardize mean log values, for callers that read the vectors once without materializing.

    The panels are materialized first, so the vectors are built from only the selected genes' rows.
    """
    samples = materialize(log_values.select(STUDY, SAMPLE).distinct())
    panels = materialize(
        standardize(mean_log_cells(log_values), n_genes, samples=samples).panels
    )
    genes = panels.select(STUDY, explode("genes.gene_id").alias(GENE))
    panel_cells = mean_log_cells(prefilter(log_values, genes, [STUDY, GENE]))
    return Standardized(panels, compute_z_vectors(panel_cells, panels, samples))


def build_gene_panels(gene_stats: DataFrame) -> DataFrame:
    """Collect a bounded set of genes into one row per study; see `Standardized`."""
    genes = sort_array(collect_list(struct(GENE, "gene_mean", "gene_std", "span")))
    return gene_stats.groupBy(STUDY, "n_samples").agg(genes.alias("genes"))


def compute_z_vectors(
    cells: DataFrame,
    panels: DataFrame,
    samples: DataFrame | None = None,
    blocks: SampleBlocks | None = None,
) -> DataFrame:
    """Compute z-score vectors for any samples using their study's panel. Constant genes score 0."""

    def z_score(value: Column, gene: Column) -> Column:
        stddev = gene["gene_std"]
        return when(stddev > 0, (value - gene["gene_mean"]) / stddev).otherwise(0.0)

    if blocks:
        studies = panels.select(STUDY, "n_samples", "genes")
        z = zip_with("values", "genes", z_score).alias("z")
        dense = block_vectors(cells, studies, col("genes.gene_id"), blocks)
        return dense.select(STUDY, SAMPLE, "n_samples", "n_measured", z)
    gene_positions = panels.select(
        STUDY, "n_samples", posexplode("genes.gene_id")
    ).select(
        STUDY, "n_samples", (col("pos") + 1).alias("column_no"), col("col").alias(GENE)
    )
    sparse = sparse_vectors(
        cells, gene_positions, samples, F.max("n_samples").alias("n_samples")
    )
    return join_study(sparse, panels.select(STUDY, "n_samples", "genes")).select(
        STUDY,
        SAMPLE,
        "n_samples",
        size("entries").cast("bigint").alias("n_measured"),
        zip_with(densify(col("entries"), size("genes")), "genes", z_score).alias("z"),
    )


def assign_block(block_rows: int) -> Column:
    """Hash each sample to a block, splitting its study's `n_samples` into about `block_rows` each."""
    return pmod(xxhash64(SAMPLE), _n_blocks(block_rows))


def explode_blocks(block_rows: int) -> Column:
    """Explode a study-level row into one row per block of the study."""
    return explode(sequence(lit(0).cast("bigint"), _n_blocks(block_rows) - 1))


def join_study(samples: DataFrame, studies: DataFrame) -> DataFrame:
    """Join each sample's vector to the row of its study. Both inputs must have `n_samples`.

    Vectors cost far more to process than to shuffle, so large studies are always salted instead of
    relying on size-based skew detection.
    """
    salted = samples.withColumn("block", assign_block(_SAMPLES_PER_JOIN_KEY)).drop(
        "n_samples"
    )
    replicated = studies.withColumn("block", explode_blocks(_SAMPLES_PER_JOIN_KEY))
    return salted.join(replicated, [STUDY, "block"]).drop("block")


def _n_blocks(block_rows: int) -> Column:
    return ceil(coalesce("n_samples", lit(1)) / block_rows)
