"""Principal component analysis (PCA) for many studies at once.

MLlib fits one model per call, so thousands of studies would take thousands of jobs. Here one job
fits them all, exactly, and a model is a row that can be stored and joined like any other.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hypot,
    least,
    lit,
    posexplode,
    size,
    var_pop,
    when,
)

from cohortwise.functions.arrays import dot
from cohortwise.functions.numeric import DECIMALS, TOLERANCE
from cohortwise.operators.blocks import BLOCK_ROWS, solve_per_study
from cohortwise.operators.layers import when_label
from cohortwise.operators.scaling import Standardized, join_study
from cohortwise.vocabulary import GENE, LABEL, NON_RESPONDER, RESPONDER, SAMPLE, STUDY

N_COMPONENTS = 2

_FIT_SCHEMA = "ratios array<double>, axes array<array<double>>"
MODEL_SCHEMA = f"""
    dataset_accession string, n_samples bigint,
    genes array<struct<gene_id: string, gene_mean: double, gene_std: double>>, {_FIT_SCHEMA}"""


def principal_axes(centered: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """Return the first `k` unit `axes` of a centered matrix and their explained variance `ratios`.

    Each axis is signed so that its largest absolute loading is positive, with ties broken by gene
    order. An axis with zero variance is all zeros, since its direction would be arbitrary.
    """
    axes = np.zeros((k, centered.shape[1]))
    ratios = np.zeros(k)
    has_variance = centered.any(axis=0)
    if has_variance.any():
        _, singular_values, components = np.linalg.svd(
            centered[:, has_variance], full_matrices=False
        )
        variance_ratios = singular_values**2 / np.sum(singular_values**2)
        for index, (ratio, axis) in enumerate(zip(variance_ratios[:k], components)):
            if ratio >= TOLERANCE:
                max_loading_index = np.argmax(np.round(np.abs(axis), DECIMALS))
                axes[index, has_variance] = axis * np.sign(axis[max_loading_index])
                ratios[index] = ratio
    return {"ratios": ratios, "axes": axes}


def fit(
    standardized: Standardized, k: int = N_COMPONENTS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Fit one PCA model per study, returned as a row with the columns of MODEL_SCHEMA."""
    return solve_per_study(
        standardized, partial(principal_axes, k=k), _FIT_SCHEMA, block_rows
    )


def project(vectors: DataFrame, models: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Project each sample onto its study's principal axes, adding scores pc1 to pc`k`."""
    scores = {f"pc{index + 1}": dot(col("z"), col("axes")[index]) for index in range(k)}
    axes = models.select(STUDY, "n_samples", "axes")
    return join_study(vectors, axes).withColumns(scores).drop("axes")


def coordinates(
    vectors: DataFrame, models: DataFrame, labels: DataFrame, k: int = N_COMPONENTS
) -> DataFrame:
    """Return PCA plot coordinates, with one row per sample and label."""
    scores = project(vectors, models, k).select(
        STUDY, SAMPLE, *(f"pc{i + 1}" for i in range(k))
    )
    return labels.join(scores, [STUDY, SAMPLE])


def explained_variance(models: DataFrame) -> DataFrame:
    """Return the explained variance ratio for each study and component."""
    return models.select("*", posexplode("ratios")).select(
        STUDY,
        (col("pos") + 1).alias("component"),
        col("col").alias("ratio"),
        "n_samples",
        size("genes").cast("bigint").alias("n_genes"),
    )


def loadings(models: DataFrame, k: int = N_COMPONENTS) -> DataFrame:
    """Return the scaling parameters and component loadings for each study and model gene."""
    loading_cols = (
        col("axes")[i][col("pos")].alias(f"loading{i + 1}") for i in range(k)
    )
    genes = models.select(STUDY, "axes", posexplode("genes"))
    return genes.select(
        STUDY, f"col.{GENE}", "col.gene_mean", "col.gene_std", *loading_cols
    )


def label_separation(points: DataFrame) -> DataFrame:
    """Return each study's distance between label centroids and between-class share of scatter."""
    pc_cols = ("pc1", "pc2")
    centroid_diffs = (
        avg(when_label(RESPONDER, pc)) - avg(when_label(NON_RESPONDER, pc))
        for pc in pc_cols
    )
    study_stats = points.groupBy(STUDY).agg(
        count_if(col(LABEL) == RESPONDER).alias("n_responders"),
        count_if(col(LABEL) == NON_RESPONDER).alias("n_non_responders"),
        hypot(*centroid_diffs).alias("centroid_distance"),
        (count("*") * (var_pop("pc1") + var_pop("pc2"))).alias("scatter"),
    )
    n1 = col("n_responders")
    n2 = col("n_non_responders")
    distance = col("centroid_distance")
    between_scatter = distance * distance * n1 * n2 / (n1 + n2)
    between_share = when(
        col("scatter") >= TOLERANCE, least(between_scatter / col("scatter"), lit(1.0))
    )
    return (
        study_stats.where(distance.isNotNull())
        .withColumn("between_share", between_share.otherwise(0.0))
        .drop("scatter")
    )
