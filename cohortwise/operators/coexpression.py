"""Gene co-expression across the samples of each study.

Correlations are computed with one matrix product over the study's bounded gene panel. This avoids
a self-join on cells, so the work scales with samples rather than with gene pairs times samples.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, least, when

from cohortwise.functions.numeric import DECIMALS, TOLERANCE
from cohortwise.operators.blocks import BLOCK_ROWS, solve_per_study
from cohortwise.operators.matrices import gene_moments
from cohortwise.operators.scaling import (
    Standardized,
    build_gene_panels,
    compute_z_vectors,
)
from cohortwise.vocabulary import GENE, STUDY

MIN_CORRELATION = 0.8
MIN_SAMPLES = 10


def gene_correlations(cells: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute pairwise Pearson correlations. `cells` must be filtered to a few genes per study."""
    panels = build_gene_panels(gene_moments(cells))
    standardized = Standardized(panels, compute_z_vectors(cells, panels)).stored()
    schema = "a array<int>, b array<int>, r array<double>"
    pairs = solve_per_study(standardized, _upper_triangle, schema, block_rows)
    a = col("genes")[col("a")]
    b = col("genes")[col("b")]
    return pairs.select(
        STUDY, "n_samples", "genes", inline(arrays_zip("a", "b", "r"))
    ).select(
        STUDY,
        a[GENE].alias("gene_a"),
        b[GENE].alias("gene_b"),
        "n_samples",
        when(least(a["span"], b["span"]) >= TOLERANCE, col("r")).alias("correlation"),
    )


def gene_modules(
    standardized: Standardized,
    min_correlation: float = MIN_CORRELATION,
    min_samples: int = MIN_SAMPLES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find modules (connected components) of highly correlated genes, labeled by lowest gene id.

    Studies with fewer than `min_samples` are excluded, as their correlations are mostly noise.
    """
    modules = solve_per_study(
        standardized.where(col("n_samples") >= min_samples),
        partial(_find_modules, min_correlation=min_correlation),
        "root array<int>, module_size array<bigint>, link_count array<bigint>",
        block_rows,
    )
    per_gene = inline(arrays_zip("genes", "root", "module_size", "link_count"))
    return modules.select(STUDY, col("genes").alias("panel"), per_gene).select(
        STUDY,
        f"genes.{GENE}",
        col("panel")[col("root")][GENE].alias("module_id"),
        "module_size",
        "link_count",
    )


def _correlations(centered: np.ndarray) -> np.ndarray:
    """Return the correlation matrix of centered columns, with 0 for constant columns."""
    norms = np.linalg.norm(centered, axis=0)
    normalized = centered / np.where(norms > 0, norms, 1.0)
    return np.clip(normalized.T @ normalized, -1.0, 1.0)


def _upper_triangle(centered: np.ndarray) -> dict[str, np.ndarray]:
    a, b = np.triu_indices(centered.shape[1], k=1)
    return {"a": a, "b": b, "r": _correlations(centered)[a, b]}


def _find_modules(
    centered: np.ndarray, min_correlation: float
) -> dict[str, np.ndarray]:
    adjacency = np.round(_correlations(centered), DECIMALS) >= min_correlation
    np.fill_diagonal(adjacency, False)
    degrees = adjacency.sum(axis=1)
    root = np.arange(len(adjacency))
    for gene in np.flatnonzero(degrees):
        frontier = np.array([gene] if root[gene] == gene else [], dtype=int)
        while frontier.size:
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (root != gene))
            root[frontier] = gene
    return {"root": root, "module_size": np.bincount(root)[root], "link_count": degrees}
