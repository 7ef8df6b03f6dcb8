"""Exact k-nearest-neighbor search within each study, by Euclidean distance between z vectors.

A study is partitioned around k-means centers into one region per block of samples; a small study is
a single region. Each sample first searches its own tile (a sub-partition of its region), which
gives an upper bound on its neighbor distances. It is then routed to every other tile that cannot be
pruned by that bound. Clustered data thus needs few tile searches, and unclustered data costs more
time rather than accuracy. A task only ever emits the top k per sample, never all pairs.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from cohortwise.functions.numeric import DECIMALS, round_score
from cohortwise.operators.blocks import (
    BLOCK_ROWS,
    Columns,
    as_matrix,
    map_blocks,
    map_groups,
    mean_vectors,
)
from cohortwise.operators.scaling import Standardized, assign_block
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import SAMPLE, STUDY

N_NEIGHBORS = 5

_CENTER_PASSES = 2
_QUERY_BATCH_SIZE = 512
# Matrix products round differently from direct distances, so every threshold is widened by this.
_TOLERANCE = 1e-4
_REGION_KEYS = [STUDY, "region"]
_TILE_KEYS = [*_REGION_KEYS, "tile"]
_NEIGHBOR_SCHEMA = (
    f"{STUDY} string, {SAMPLE} string, neighbor_id string, distance double"
)
_REGION_VECTOR_SCHEMA = f"{STUDY} string, n_samples bigint, region int, z array<double>"


def find_nearest_neighbors(
    standardized: Standardized, k: int = N_NEIGHBORS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` nearest neighbors of each sample within its study, breaking ties by id."""
    is_large_study = col("n_samples") > block_rows
    small_study_vectors = standardized.vectors.where(~is_large_study)
    candidates = find_local_neighbors(
        small_study_vectors.withColumns({"region": lit(0), "tile": lit(0)}), k
    )
    if standardized.largest_study() > block_rows:
        residents, regions = partition_samples(
            standardized.vectors.where(is_large_study), block_rows
        )
        local_neighbors = materialize(find_local_neighbors(residents, k))
        cogroup_inputs = [
            _alias_tile_columns(
                route_to_candidate_tiles(
                    residents, regions, local_neighbors, k, block_rows
                )
            ),
            _alias_tile_columns(residents),
        ]
        cross_tile_neighbors = map_groups(
            cogroup_inputs, _TILE_KEYS, partial(_search_tile, k=k), _NEIGHBOR_SCHEMA
        )
        candidates = candidates.unionByName(local_neighbors).unionByName(
            cross_tile_neighbors
        )
    rank_window = Window.partitionBy(STUDY, SAMPLE).orderBy(
        round_score(col("distance")), "neighbor_id"
    )
    return (
        candidates.withColumn("neighbor_rank", row_number().over(rank_window))
        .where(col("neighbor_rank") <= k)
        .select(STUDY, SAMPLE, "neighbor_rank", "neighbor_id", "distance")
    )


def partition_samples(
    vectors: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the samples with `region` and `tile`, and the regions with `z`, `radius` and `tiles`.

    Each sample is assigned to its nearest center. Regions larger than a block are split into tiles.
    """
    region_cols = [STUDY, "n_samples", "region"]
    initial_assignments = vectors.withColumn(
        "region", assign_block(block_rows).cast("int")
    )
    centers = materialize(
        initial_assignments.groupBy(*region_cols).agg(
            min_by("z", F.hash(SAMPLE)).alias("z")
        )
    )
    for _ in range(_CENTER_PASSES):
        means = map_blocks(
            vectors,
            centers,
            _region_means,
            f"{_REGION_VECTOR_SCHEMA}, weight double",
            block_rows,
        )
        centers = materialize(mean_vectors(means, region_cols).drop("weight"))

    schema = f"{_REGION_VECTOR_SCHEMA}, {SAMPLE} string, offset double"
    assignments = materialize(
        map_blocks(vectors, centers, _assign_regions, schema, block_rows)
    )
    region_stats = assignments.groupBy(*_REGION_KEYS).agg(
        F.max("offset").alias("radius"), ceil(count("*") / block_rows).alias("tiles")
    )
    regions = materialize(centers.join(region_stats, _REGION_KEYS))
    residents = join_summary(
        assignments, regions.select(*_REGION_KEYS, "tiles"), _REGION_KEYS
    )
    return (
        residents.withColumn("tile", pmod(xxhash64(SAMPLE), "tiles")).drop("tiles"),
        regions,
    )


def find_local_neighbors(residents: DataFrame, k: int) -> DataFrame:
    """Return each sample's `k` nearest neighbors within its own tile."""
    return map_groups(
        [residents],
        _TILE_KEYS,
        lambda tile: _search_tile(tile, tile, k),
        _NEIGHBOR_SCHEMA,
    )


def route_to_candidate_tiles(
    residents: DataFrame,
    regions: DataFrame,
    local_neighbors: DataFrame,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Replicate each sample to every other tile that may hold one of its `k` nearest neighbors."""
    search_radius = when(count("*") >= k, F.max("distance")).alias("reach")
    queries = residents.join(
        local_neighbors.groupBy(STUDY, SAMPLE).agg(search_radius),
        [STUDY, SAMPLE],
        "left",
    )
    schema = (
        f"{STUDY} string, {SAMPLE} string, z array<double>, home int, home_tile bigint"
    )
    routed = map_blocks(
        queries, regions, _route_block, f"{schema}, route array<int>", block_rows
    )
    candidate_regions = routed.withColumn("region", explode("route")).drop("route")
    return (
        join_summary(
            candidate_regions, regions.select(*_REGION_KEYS, "tiles"), _REGION_KEYS
        )
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .where((col("region") != col("home")) | (col("tile") != col("home_tile")))
    )


def _alias_tile_columns(samples: DataFrame) -> DataFrame:
    """Re-alias columns to avoid ambiguous references, since both cogroup inputs share lineage."""
    return samples.select(
        *(col(name).alias(name) for name in (*_TILE_KEYS, SAMPLE, "z"))
    )


def _distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    squared_norm_sums = np.sum(points**2, axis=1)[:, None] + np.sum(targets**2, axis=1)
    return np.sqrt((squared_norm_sums - 2 * points @ targets.T).clip(min=0))


def _region_means(block: pa.Table, centers: pa.Table) -> Columns:
    points = as_matrix(block)
    centers = centers.sort_by("region")
    nearest = _distances(points, as_matrix(centers)).argmin(axis=1)
    center_indices, sizes = np.unique(nearest, return_counts=True)
    means = np.array(
        [points[nearest == index].mean(axis=0) for index in center_indices]
    )
    return {
        "region": centers["region"].take(center_indices),
        "weight": sizes,
        "z": means,
    }


def _assign_regions(block: pa.Table, centers: pa.Table) -> Columns:
    centers = centers.sort_by("region")
    distances = _distances(as_matrix(block), as_matrix(centers))
    return {
        SAMPLE: block[SAMPLE],
        "z": block["z"],
        "region": centers["region"].take(distances.argmin(axis=1)),
        "offset": distances.min(axis=1),
    }


def _route_block(block: pa.Table, regions: pa.Table) -> Columns:
    """List each sample's candidate regions, pruning by region radius and bisecting hyperplane."""
    centers = as_matrix(regions)
    home_indices = pc.index_in(block["region"], regions["region"]).to_numpy()
    center_dists = _distances(as_matrix(block), centers)
    home_dists = center_dists[np.arange(len(home_indices)), home_indices, None]
    plane_dists = (center_dists**2 - home_dists**2) / (
        2 * _distances(centers[home_indices], centers) + _TOLERANCE
    )
    lower_bounds = np.maximum(center_dists - regions["radius"].to_numpy(), plane_dists)
    is_candidate = (
        lower_bounds
        <= block["reach"].fill_null(np.inf).to_numpy()[:, None] + _TOLERANCE
    )
    offsets = np.append(0, is_candidate.sum(axis=1).cumsum())
    return {
        SAMPLE: block[SAMPLE],
        "z": block["z"],
        "home": block["region"],
        "home_tile": block["tile"],
        "route": pa.ListArray.from_arrays(
            offsets, regions["region"].to_numpy()[is_candidate.nonzero()[1]]
        ),
    }


def _search_tile(visitors: pa.Table, residents: pa.Table, k: int) -> Columns:
    """Find the `k` nearest tile samples (`residents`) for each query sample (`visitors`).

    Candidates are selected by matrix product, then re-ranked by direct distance, which is exact
    near 0.
    """
    residents = _limit_duplicate_vectors(residents.sort_by(SAMPLE), k + 1)
    points = as_matrix(visitors)
    targets = as_matrix(residents)
    self_indices = (
        pc.index_in(visitors[SAMPLE], residents[SAMPLE]).fill_null(-1).to_numpy()
    )
    kth = min(k, len(targets)) - 1
    query_indices = []
    neighbor_indices = []
    distances = []
    for start in range(0, len(points), _QUERY_BATCH_SIZE):
        rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(points)))
        approx_dists = _distances(points[rows], targets)
        approx_dists[self_indices[rows, None] == np.arange(len(targets))] = np.inf
        thresholds = np.partition(approx_dists, kth, axis=1)[:, kth, None] + _TOLERANCE
        for row, is_candidate in zip(
            rows, (approx_dists <= thresholds) & np.isfinite(approx_dists)
        ):
            candidates = np.flatnonzero(is_candidate)
            exact_dists = np.linalg.norm(targets[candidates] - points[row], axis=1)
            top_k = np.argsort(exact_dists.round(DECIMALS), kind="stable")[:k]
            query_indices.append(np.full(len(top_k), row))
            neighbor_indices.append(candidates[top_k])
            distances.append(exact_dists[top_k])
    return {
        SAMPLE: visitors[SAMPLE].take(np.concatenate(query_indices)),
        "neighbor_id": residents[SAMPLE].take(np.concatenate(neighbor_indices)),
        "distance": np.concatenate(distances),
    }


def _limit_duplicate_vectors(samples: pa.Table, n: int) -> pa.Table:
    """Keep the first `n` samples per distinct vector; later duplicates always lose the tiebreak."""
    counts, keep_mask = Counter(), []
    for vector in map(np.ndarray.tobytes, as_matrix(samples)):
        counts[vector] += 1
        keep_mask.append(counts[vector] <= n)
    return samples.filter(keep_mask)
