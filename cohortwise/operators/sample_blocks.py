"""Partition long-format rows into blocks of whole samples with a single compact shuffle.

The three id columns dominate a row's size, so each task packs its rows for a block into a tile: one
dictionary-encoded row that stores every id once. Averaging values and assembling a sample's vector
then need no further shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cohortwise.runtime.batches import buffers
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import GENE, SAMPLE, STUDY

# Target row count per block and per task. A sample is never split across blocks.
ROWS_PER_BLOCK = 2**18
# Bytes a task buffers before packing the buffered rows into one tile per block.
BUFFER_BYTES = 32 * 2**20

BLOCK_KEY = (STUDY, "sample_block")
_TILE = f"""
    {STUDY} string, sample_block int, samples array<string>, sample_no array<int>,
    genes array<string>, gene_no array<int>, value array<double>"""


@dataclass(frozen=True)
class SampleBlocks:
    """Hash partitioning of each study's samples into blocks, by sample id.

    `divided` holds `n_blocks` for the studies that need multiple blocks. It has at most one row per
    ROWS_PER_BLOCK input rows, so it is broadcast.
    """

    divided: DataFrame
    n_tasks: int

    @classmethod
    def of(cls, rows: DataFrame, row_count: Column | None = None) -> "SampleBlocks":
        """Size the blocks by counting `rows`, or summing `row_count` if they are pre-aggregated."""
        total = count("*") if row_count is None else F.sum(row_count)
        sizes = materialize(
            rows.groupBy(STUDY).agg((total / ROWS_PER_BLOCK).alias("size"))
        )
        n_blocks = ceil("size").cast("int").alias("n_blocks")
        n_tasks = math.ceil(sizes.agg(F.sum("size")).first()[0] or 0)
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            sizes.where(col("size") > 1).select(STUDY, n_blocks),
            max(n_tasks, parallelism),
        )

    def gather(self, rows: DataFrame, value: str) -> DataFrame:
        """Return the id and `value` columns, partitioned by BLOCK_KEY. Rows must have a study."""
        block = (
            pmod(xxhash64(SAMPLE), col("n_blocks")).cast("int").alias("sample_block")
        )
        numeric_value = col(value).cast("double").alias("value")
        tiles = (
            self._with_n_blocks(rows)
            .select(STUDY, block, SAMPLE, GENE, numeric_value)
            .mapInArrow(partial(_pack_blocks, BUFFER_BYTES), _TILE)
            # A join would infer this filter on its own branch only, preventing shuffle reuse.
            .where(col(STUDY).isNotNull() & col("sample_block").isNotNull())
            .repartition(self.n_tasks, *BLOCK_KEY)
        )
        encoded_cells = inline(arrays_zip("sample_no", "gene_no", "value"))
        return tiles.select(*BLOCK_KEY, "samples", "genes", encoded_cells).select(
            *BLOCK_KEY,
            get("samples", col("sample_no")).alias(SAMPLE),
            get("genes", col("gene_no")).alias(GENE),
            col("value").alias(value),
        )

    def join_study(self, samples: DataFrame, studies: DataFrame) -> DataFrame:
        """Replicate each study's single row per block and join it without reshuffling `samples`."""
        block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
        replicated = self._with_n_blocks(studies).withColumn("sample_block", block_ids)
        return samples.join(
            replicated.drop("n_blocks").hint("shuffle_hash"), list(BLOCK_KEY)
        )

    def _with_n_blocks(self, rows: DataFrame) -> DataFrame:
        return rows.join(broadcast(self.divided), STUDY, "left").fillna({"n_blocks": 1})


def _pack_blocks(
    buffer_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in buffers(batches, buffer_bytes):
        aggregations = [(name, "list") for name in (SAMPLE, GENE, "value")]
        blocks = rows.group_by(list(BLOCK_KEY), use_threads=False).aggregate(
            aggregations
        )
        tiles = {name: blocks[name] for name in BLOCK_KEY}
        tiles["samples"], tiles["sample_no"] = _dictionary_encode_lists(
            blocks[f"{SAMPLE}_list"]
        )
        tiles["genes"], tiles["gene_no"] = _dictionary_encode_lists(
            blocks[f"{GENE}_list"]
        )
        yield from pa.table(tiles | {"value": blocks["value_list"]}).to_batches()


def _dictionary_encode_lists(
    id_lists: pa.ChunkedArray,
) -> tuple[pa.ListArray, pa.ListArray]:
    """Dictionary-encode each list of ids, returning the dictionaries and the indices."""
    encoded = [ids.values.dictionary_encode() for ids in id_lists]
    return _to_list_array([ids.dictionary for ids in encoded]), _to_list_array(
        [ids.indices for ids in encoded]
    )


def _to_list_array(arrays: list[pa.Array]) -> pa.ListArray:
    offsets = pa.array(accumulate(map(len, arrays), initial=0), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.concat_arrays(arrays))
