"""Read expression sheets from workbooks into the same format as extracted sheets and rows.

Python only decodes the zipped XML into rows of strings. Spark unpivots, cleans and parses them
after a shuffle that distributes even a single large workbook across the cluster.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwise.operators.metadata import with_layout
from cohortwise.runtime.scratch import materialize
from cohortwise.runtime.session import shuffle_partitions
from cohortwise.sources.study_files import flag_duplicate_files
from cohortwise.sources.xlsx import read_sheet_rows
from cohortwise.vocabulary import STUDY

_ROWS_PER_BATCH = 1024
_ROW_SCHEMA = pa.schema(
    {
        "sheet_id": pa.int64(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        STUDY: pa.string(),
        "path": pa.string(),
        "gene_column": pa.string(),
        "header_cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


class WorkbookScan:
    """Expression sheets from a set of workbooks. Each file is decoded once, on construction."""

    def __init__(self, files: DataFrame, registry: DataFrame | None = None):
        self._decoded = materialize(_decode_workbooks(files, registry))
        position = array_position("header_cells", col("gene_column")).cast("int")
        statuses = self._decoded.where(col("row_no").isNull())
        self._statuses = flag_duplicate_files(statuses).withColumn(
            "gene_column_no", position
        )

    @property
    def files(self) -> DataFrame:
        """One row per workbook; `problem` holds the error message, or null if it is usable."""
        missing_column_error = concat(lit("no column named "), "gene_column")
        problem = coalesce(
            "problem", when(col("gene_column_no") == 0, missing_column_error)
        )
        return self._statuses.select(STUDY, "path", problem.alias("problem"))

    @property
    def sheets(self) -> DataFrame:
        """Fully decoded sheets, in the format returned by `select_expression_sheets`."""
        complete_sheets = self._statuses.where(col("problem").isNull())
        return complete_sheets.select(
            "sheet_id", STUDY, "header_cells", "gene_column_no"
        )

    @property
    def rows(self) -> DataFrame:
        """The data rows. Rows from a partially decoded sheet have no match in `sheets`."""
        rows = self._decoded.where(col("row_no").isNotNull())
        return rows.select("sheet_id", "row_no", "cells")


def _decode_workbooks(files: DataFrame, registry: DataFrame | None) -> DataFrame:
    """Decode each workbook into the rows of its expression sheet, followed by a status row."""
    files_with_id = files.select(
        STUDY, "path", "content", monotonically_increasing_id().alias("id")
    )
    # The scan packs the largest files into one task, and parsing costs far more than a shuffle.
    repartitioned = files_with_id.repartition(
        shuffle_partitions(files.sparkSession), STUDY
    )
    return with_layout(repartitioned, registry).mapInArrow(
        _decode_files, from_arrow_schema(_ROW_SCHEMA)
    )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _decode_file(file)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _ROW_SCHEMA)


def _decode_file(file: dict) -> Iterator[dict]:
    """Decode one workbook, recording errors in its status row so a bad file can't fail the task."""
    sheet_name = file["layout"]["sheet_name"]
    header, width, problem = [], 0, None
    try:
        rows = read_sheet_rows(file["content"], sheet_name)
        if rows is None:
            problem = f"no sheet named {sheet_name}"
        for row_no, cells in rows or ():
            width = max(width, len(cells))
            if row_no == 1:
                header = cells
            else:
                yield {"sheet_id": file["id"], "row_no": row_no, "cells": cells}
    except Exception as error:
        problem = f"unreadable: {error!r}"
    yield {
        "sheet_id": file["id"],
        STUDY: file[STUDY],
        "path": file["path"],
        "gene_column": file["layout"]["gene_column"],
        "header_cells": header + [None] * (width - len(header)),
        "problem": problem,
    }
