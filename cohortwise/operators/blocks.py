"""NumPy operations on sample vectors, in blocks of bounded size.

A study that fits in one block is processed by a single task. Larger studies are hash-partitioned
into blocks by sample id, and Spark combines the per-block results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.operators.scaling import Standardized, explode_blocks, assign_block
from cohortwise.runtime.actions import persisted
from cohortwise.vocabulary import STUDY

# 4,096 vectors of 500 genes take 16 MB.
BLOCK_ROWS = 4096
_FAN_IN = 16

Columns = dict[str, object]
Kernel = Callable[..., Columns]
# Takes the `shared`, `kernel` and `schema` arguments of `map_blocks`.
BlockPass = Callable[[DataFrame, Kernel, str], DataFrame]


def as_matrix(table: pa.Table) -> np.ndarray:
    """Convert a table's `z` column to a matrix with one row per vector."""
    return pc.list_flatten(table["z"]).to_numpy().reshape(table.num_rows, -1)


def map_groups(
    dfs: Sequence[DataFrame], keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Apply `kernel` to each group of one DataFrame, or each cogroup of two, as Arrow tables.

    The caller must bound the group sizes. The kernel returns columns by name, with matrices treated
    as vector columns. Any `schema` columns it omits are filled from the first table's first row.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run_kernel(*tables: pa.Table) -> pa.Table:
        if not all(table.num_rows for table in tables):
            return arrow_schema.empty_table()
        columns = {
            name: _to_arrow_column(values) for name, values in kernel(*tables).items()
        }
        n_rows = len(next(iter(columns.values())))
        for name in arrow_schema.names:
            if name not in columns:
                columns[name] = pa.repeat(tables[0][name][0], n_rows)
        return pa.table(columns).select(arrow_schema.names).cast(arrow_schema)

    # Spark inspects the number of parameters, so `run_kernel` needs a fixed-arity wrapper.
    first, *rest = (df.groupBy(*keys) for df in dfs)
    if rest:
        return first.cogroup(*rest).applyInArrow(
            lambda left, right: run_kernel(left, right), schema
        )
    return first.applyInArrow(lambda table: run_kernel(table), schema)


def map_blocks(
    vectors: DataFrame, shared: DataFrame, kernel: Kernel, schema: str, block_rows: int
) -> DataFrame:
    """Call `kernel(block, shared)` on each vector block and its study's small set of shared rows."""
    return _map_assigned_blocks(
        _with_block(vectors, block_rows), block_rows, shared, kernel, schema
    )


@contextmanager
def held_blocks(vectors: DataFrame, block_rows: int) -> Iterator[BlockPass]:
    """Yield a `map_blocks` over cached, partitioned vectors; each pass shuffles only shared rows."""
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(vectors.count() // BLOCK_ROWS, parallelism)
    with persisted(
        _with_block(vectors, block_rows).repartition(n_partitions, STUDY, "block")
    ) as cached:
        # Spark only knows a cache's partitioning once it is materialized.
        cached.count()
        yield partial(_map_assigned_blocks, cached, block_rows)


def mean_vectors(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's total `weight` and weighted mean `z`, using map-side aggregation."""
    coordinates = (
        points.select(*keys, "weight", posexplode("z"))
        .groupBy(*keys, "pos")
        .agg(
            F.sum("weight").alias("total"),
            F.sum(col("col") * col("weight")).alias("sum"),
        )
    )
    mean = struct("pos", (col("sum") / col("total")).alias("mean"))
    return coordinates.groupBy(*keys).agg(
        F.max("total").alias("weight"),
        sort_array(collect_list(mean))["mean"].alias("z"),
    )


def solve_per_study(
    standardized: Standardized,
    solver: Callable[[np.ndarray], Columns],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each study's panel with the arrays that `solver` derives from its gene covariances.

    The solver receives a matrix R with R'R = Z'Z, which is Z for a single-block study. A larger
    study is reduced by a tree of QR factorizations (Demmel et al., "Communication-optimal parallel
    and sequential QR and LU factorizations", 2012), so no task loads more than a few thousand rows.
    """

    def solve(table: pa.Table) -> Columns:
        return {
            name: [values.tolist()] for name, values in solver(as_matrix(table)).items()
        }

    is_large = col("n_samples") > block_rows
    rows = standardized.vectors.where(~is_large).select(STUDY, "z")
    n_blocks = math.ceil(standardized.largest_study() / block_rows)
    if n_blocks > 1:
        factors = _with_block(standardized.vectors.where(is_large), block_rows)
        while n_blocks > 1:
            factors = map_groups(
                [factors.select(STUDY, "block", "z")],
                [STUDY, "block"],
                lambda table: {"z": np.linalg.qr(as_matrix(table), mode="r")},
                f"{STUDY} string, block bigint, z array<double>",
            ).withColumn("block", floor(col("block") / _FAN_IN))
            n_blocks = math.ceil(n_blocks / _FAN_IN)
        rows = rows.unionByName(factors.drop("block"))
    solved = map_groups([rows], [STUDY], solve, f"{STUDY} string, {schema}")
    return solved.join(standardized.panels, STUDY)


def _map_assigned_blocks(
    dealt: DataFrame, block_rows: int, shared: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    inputs = [dealt, shared.withColumn("block", explode_blocks(block_rows))]
    return map_groups(inputs, [STUDY, "block"], kernel, schema)


def _with_block(vectors: DataFrame, block_rows: int) -> DataFrame:
    return vectors.withColumn("block", assign_block(block_rows))


def _to_arrow_column(values: object) -> object:
    if isinstance(values, np.ndarray) and values.ndim == 2:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(offsets, values.ravel())
    return values
