"""Per-study k-means (k=2) of samples, initialized from the sign of the first principal component.

Every study runs the same iterations of Lloyd's algorithm regardless of block size, so the result
does not depend on it. A single-block study runs them all in one task. For larger studies, each
block aggregates its high-margin samples into one weighted centroid per cluster and emits those
closest to the decision boundary individually. One task then iterates on that small weighted set for
as long as no aggregated sample can change cluster, and the next pass rebuilds the summary.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from cohortwise.functions.numeric import TOLERANCE
from cohortwise.operators.blocks import (
    BLOCK_ROWS,
    Columns,
    as_matrix,
    held_blocks,
    map_groups,
    mean_vectors,
)
from cohortwise.operators.pca import fit, principal_axes, project
from cohortwise.operators.scaling import Standardized
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import SAMPLE, STUDY

_CLUSTER_KEYS = (STUDY, "n_samples", "side")
_POINT_SCHEMA = f"{STUDY} string, n_samples bigint, side int, z array<double>"
_ASSIGNMENT_SCHEMA = f"{STUDY} string, {SAMPLE} string, cluster_no int, distance double"


def cluster_samples(
    standardized: Standardized, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each sample's `cluster_no` and `distance` to its center. Cluster 1 has the lowest id."""
    is_large = col("n_samples") > block_rows
    clusters = map_groups(
        [standardized.vectors.where(~is_large)],
        [STUDY],
        _cluster_block,
        _ASSIGNMENT_SCHEMA,
    )
    if standardized.largest_study() > block_rows:
        clusters = clusters.unionByName(
            _cluster_large_studies(standardized.where(is_large), block_rows)
        )
    return clusters


def _cluster_large_studies(standardized: Standardized, block_rows: int) -> DataFrame:
    vectors = standardized.vectors
    projected = project(vectors, fit(standardized, 1, block_rows), 1)
    initial_label = (col("pc1") > TOLERANCE).cast("int")
    labeled = projected.withColumns({"side": initial_label, "weight": lit(1.0)})
    centers = materialize(
        mean_vectors(labeled, _CLUSTER_KEYS).withColumn("moved", lit(True))
    )
    summarize = partial(_summarize_block, block_rows=block_rows)
    with held_blocks(vectors, block_rows) as apply_to_blocks:
        while not centers.where("moved").isEmpty():
            schema = f"{_POINT_SCHEMA}, weight double, doubtful boolean, margin double"
            points = materialize(apply_to_blocks(centers, summarize, schema))
            stable_means = mean_vectors(points.where(~col("doubtful")), _CLUSTER_KEYS)
            reduced = (
                points.where("doubtful")
                .drop("doubtful", "margin")
                .unionByName(stable_means)
            )
            margins = points.groupBy(STUDY).agg(F.min("margin").alias("margin"))
            inputs, schema = [
                reduced,
                centers.join(margins, STUDY),
            ], f"{_POINT_SCHEMA}, moved boolean"
            centers = materialize(map_groups(inputs, [STUDY], _update_centers, schema))
        assignments = materialize(
            apply_to_blocks(centers, _assign_block, _ASSIGNMENT_SCHEMA)
        )

    first = assignments.groupBy(STUDY).agg(min_by("cluster_no", SAMPLE).alias("first"))
    renumbered = when(col("cluster_no") == col("first"), 1).otherwise(2)
    return (
        join_summary(assignments, first, [STUDY])
        .withColumn("cluster_no", renumbered)
        .drop("first")
    )


def _distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.linalg.norm(points - center, axis=1) for center in centers]
    )


def _nearest_cluster(distances: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest cluster. Ties go to the first cluster."""
    return (distances[:, -1] < distances[:, 0] - TOLERANCE).astype(int)


def _run_lloyd(
    points: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    should_continue: Callable[[np.ndarray], bool] = lambda centers: True,
) -> np.ndarray:
    """Run Lloyd's algorithm until it converges or `should_continue` is false; return the centers."""
    while True:
        unique_labels, labels = np.unique(labels, return_inverse=True)
        cluster_weights = (labels == np.arange(len(unique_labels))[:, None]) * weights
        centers = cluster_weights @ points / cluster_weights.sum(axis=1, keepdims=True)
        previous = labels
        labels = _nearest_cluster(_distances(points, centers))
        if np.array_equal(labels, previous) or not should_continue(centers):
            return centers


def _cluster_block(study: pa.Table) -> Columns:
    study = study.sort_by(SAMPLE)
    points = as_matrix(study)
    initial_labels = points @ principal_axes(points, 1)["axes"][0] > TOLERANCE
    distances = _distances(
        points, _run_lloyd(points, np.ones(len(points)), initial_labels)
    )
    labels = _nearest_cluster(distances)
    return {
        SAMPLE: study[SAMPLE],
        "cluster_no": np.where(labels == labels[0], 1, 2),
        "distance": distances.min(axis=1),
    }


def _summarize_block(block: pa.Table, centers: pa.Table, block_rows: int) -> Columns:
    """Keep the lowest-margin samples and aggregate the rest into a weighted centroid per cluster.

    Each block keeps an equal share of the study's limit of `block_rows` individual samples. The
    centers must move a total of `margin` before an aggregated sample can change cluster.
    """
    points = as_matrix(block)
    distances = _distances(points, as_matrix(centers.sort_by("side")))
    labels = _nearest_cluster(distances)
    margins = np.ptp(distances, axis=1)
    max_borderline = block_rows // math.ceil(block["n_samples"][0].as_py() / block_rows)
    borderline, stable = np.split(np.argsort(margins), [max_borderline])
    stable_groups = [
        stable[labels[stable] == label] for label in np.unique(labels[stable])
    ]
    groups = [*borderline[:, None], *stable_groups]
    return {
        "z": np.array([points[group].mean(axis=0) for group in groups]),
        "side": [labels[group[0]] for group in groups],
        "weight": [len(group) for group in groups],
        "doubtful": np.arange(len(groups)) < len(borderline),
        "margin": np.full(len(groups), margins[stable].min(initial=np.inf)),
    }


def _update_centers(reduced: pa.Table, previous: pa.Table) -> Columns:
    old_centers = as_matrix(previous.sort_by("side"))
    margin = previous["margin"][0].as_py()

    def total_shift(centers: np.ndarray) -> float:
        return np.linalg.norm(centers - old_centers, axis=1).sum()

    weights = reduced["weight"].to_numpy()
    labels = reduced["side"].to_numpy()
    centers = _run_lloyd(
        as_matrix(reduced),
        weights,
        labels,
        lambda c: total_shift(c) < margin - TOLERANCE,
    )
    moved = [total_shift(centers) > TOLERANCE] * len(centers)
    return {"z": centers, "side": np.arange(len(centers)), "moved": moved}


def _assign_block(block: pa.Table, centers: pa.Table) -> Columns:
    distances = _distances(as_matrix(block), as_matrix(centers.sort_by("side")))
    return {
        SAMPLE: block[SAMPLE],
        "cluster_no": _nearest_cluster(distances),
        "distance": distances.min(axis=1),
    }
