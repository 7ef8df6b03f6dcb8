"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

See Böhm et al., "Epsilon Grid Order" (2001). Unit vectors with high cosine similarity are within a
distance epsilon, and projection onto principal axes never increases that distance. Vectors are
sorted by their cell in a grid of width epsilon. Two intervals of the sorted sequence are joined
recursively, and pruned when their bounding boxes are more than epsilon apart.

Spark runs the recursion from the full sequence down to fixed-size blocks using only bounding boxes.
Tasks continue it within each candidate block pair, and emit link counts and a spanning forest
instead of all matching pairs. Pruning depends on the data: if no axis spreads a label's vectors
well beyond epsilon, the cost approaches quadratic, although tasks stay balanced and bounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cohortwise.functions.numeric import is_finite
from cohortwise.llm.frames import (
    join_lookup,
    label_components,
    with_running_sums,
    checkpoint,
    use_small_batches,
)
from cohortwise.llm.kernels.grid_join import (
    truncated_unit_vectors,
    cosine_to_radius,
    join_blocks,
)
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.session import shuffle_partitions

# Principal axes use at most this many leading dimensions. Cosine similarity always uses all.
MAX_COVARIANCE_DIMS = 1024
# Number of subintervals that an interval of blocks is split into at each recursion level.
FANOUT = 32


def group_by_embedding(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    n_axes: int = 8,
    block_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Group near-duplicate embeddings, adding `n_links`, `component_id` and `kept` to every row.

    Two rows are linked if they have the same label and dimension and a double-precision cosine
    similarity of at least `min_cosine`. `component_id` is the minimum id in the connected
    component, and that row is marked `kept`. `n_axes` and `block_rows` only affect performance.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or contains
    a null or non-finite element. Duplicate rows are linked like any other identical vectors. A row
    with a null id is linked as usual but is never marked `kept`.
    """
    use_small_batches(vectors.sparkSession)
    vector = col(vector_col)
    group = xxhash64(label_col, size(vector))
    is_valid = (
        col(label_col).isNotNull()
        & forall(vector, is_finite)
        & exists(vector, lambda x: x != 0)
    )
    key = when(is_valid, struct(xxhash64(group, vector), xxhash64(vector, group)))
    distinct_vectors = checkpoint(
        vectors.select(key, group, vector, id_col)
        .toDF("key", "group", "vector", "id")
        .where(col("key").isNotNull())
        .groupBy("key", "group", "vector")
        .agg(F.min("id").alias("name"), count("*").alias("copies"))
    )
    ordered = _add_grid_order(distinct_vectors, n_axes, cosine_to_radius(min_cosine))
    ordered = checkpoint(ordered.withColumn("block", floor(col("node") / block_rows)))
    matches = checkpoint(
        _similarity_join(
            ordered,
            find_candidate_block_pairs(ordered, n_axes, cosine_to_radius(min_cosine)),
            min_cosine,
        )
    )

    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = ordered.select("key", "node", "name", "copies").join(
        degrees, "node", "left"
    )

    def build_outputs(lookup_row: Column) -> dict[str, Column]:
        component_id = coalesce(lookup_row["lowest"], id_col)
        return {
            "n_links": zeroifnull(lookup_row["n_links"])
            + zeroifnull(lookup_row["copies"] - 1),
            "component_id": component_id,
            "kept": coalesce(component_id == col(id_col), lit(False)),
        }

    return join_lookup(
        vectors,
        key,
        label_components(nodes, matches.select("node", "root")),
        build_outputs,
    )


def find_candidate_block_pairs(
    ordered: DataFrame, n_axes: int, reach: float
) -> DataFrame:
    """Find block pairs (left <= right) that may contain a link, from (block, group, point) rows."""
    dims = {"group": col("group")} | {
        f"axis_{i}": col("point")[i] for i in range(n_axes)
    }
    bounding_boxes = checkpoint(
        ordered.groupBy("block").agg(
            struct(*(F.min(value).alias(dim) for dim, value in dims.items())).alias(
                "low"
            ),
            struct(*(F.max(value).alias(dim) for dim, value in dims.items())).alias(
                "high"
            ),
        )
    )
    last_block = bounding_boxes.agg(F.max("block")).first()[0] or 0
    interval_sizes = [1]
    while interval_sizes[0] * FANOUT <= last_block:
        interval_sizes.insert(0, interval_sizes[0] * FANOUT)

    merged_box = struct(
        struct(*(F.min(f"low.{dim}").alias(dim) for dim in dims)).alias("low"),
        struct(*(F.max(f"high.{dim}").alias(dim) for dim in dims)).alias("high"),
    )
    lows = {
        dim: greatest(f"left_box.low.{dim}", f"right_box.low.{dim}") for dim in dims
    }
    highs = {
        dim: least(f"left_box.high.{dim}", f"right_box.high.{dim}") for dim in dims
    }
    gaps = (
        greatest(lows[dim] - highs[dim], lit(0.0)) for dim in dims if dim != "group"
    )
    is_close = (lows["group"] <= highs["group"]) & (
        sum(gap * gap for gap in gaps) <= reach**2
    )

    pairs = ordered.sparkSession.range(1).select("id", "id").toDF("left", "right")
    for interval_size in interval_sizes:
        intervals = bounding_boxes.groupBy(floor(col("block") / interval_size)).agg(
            merged_box
        )
        for side in ("left", "right"):
            subintervals = sequence(col(side) * FANOUT, (col(side) + 1) * FANOUT - 1)
            pairs = pairs.withColumn(side, explode(subintervals))
            pairs = join_summary(pairs, intervals.toDF(side, f"{side}_box"), [side])
        pairs = pairs.where((col("left") <= col("right")) & is_close).select(
            "left", "right"
        )
        pairs = pairs.repartition(
            shuffle_partitions(ordered.sparkSession), "left", "right"
        )
    return pairs


def _add_grid_order(vectors: DataFrame, n_axes: int, cell_width: float) -> DataFrame:
    """Add each vector's principal-axis projection (`point`) and grid order index (`node`)."""
    axes = _principal_axes(vectors, n_axes)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        points = truncated_unit_vectors(batch, len(axes)) @ axes
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * n_axes, points.ravel()
        )

    projected = vectors.withColumn("point", project("vector"))
    projected = projected.withColumn(
        "cell", transform("point", lambda x: floor(x / cell_width))
    )
    numbered = with_running_sums(projected, ["group", "cell", "key"], {"node": lit(1)})
    return numbered.withColumn("node", col("node") - 1).drop("cell")


def _principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top principal axes of the unit vectors as columns, zero-padded to `n_axes`."""
    n_dims = min(
        vectors.agg(F.max(size("vector"))).first()[0] or 1, MAX_COVARIANCE_DIMS
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), truncated_unit_vectors(batch["vector"], n_dims)]
            )
            moments += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": moments.flat[nonzero_indices]}
        )

    partial_moments = vectors.select("vector").mapInArrow(
        compute_moments, "entry bigint, value double"
    )
    totals = (
        partial_moments.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / max(
        moments[0, 0], 1
    )
    top_axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(top_axes, ((0, 0), (0, n_axes - top_axes.shape[1])))


def _similarity_join(
    ordered: DataFrame, pairs: DataFrame, min_cosine: float
) -> DataFrame:
    member = struct("node", "group", "copies", "point", "vector")
    blocks = ordered.groupBy("block").agg(sort_array(collect_list(member)))
    for side in ("left", "right"):
        pairs = join_summary(pairs, blocks.toDF(side, f"{side}_members"), [side])
    members = when(col("left") == col("right"), col("left_members")).otherwise(
        concat("left_members", "right_members")
    )

    def join_block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair_members, n_left in zip(*batch.columns):
                yield join_blocks(pair_members.values, n_left.as_py(), min_cosine)

    join_input = pairs.select(
        members.alias("members"), size("left_members").alias("n_left")
    )
    return join_input.mapInArrow(
        join_block_pairs, "node bigint, n_links bigint, root bigint"
    )
