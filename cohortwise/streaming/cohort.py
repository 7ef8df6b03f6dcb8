"""Append to the baseline cohort as matrix rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortwise.operators.cohort import baseline_columns
from cohortwise.operators.metadata import parse_metadata
from cohortwise.operators.sheets import (
    select_expression_sheets,
    filter_numeric_cells,
    extract_cells,
    extract_sample_columns,
    with_band,
)
from cohortwise.runtime.scratch import materialize
from cohortwise.sources.tables import Tables
from cohortwise.streaming.base import start_stream

# Sheet length is unknown in a stream, so row bands map round-robin to this many join key salts.
_BANDS = 32
_SCHEMA = """
    dataset_accession string, sheet_id bigint, row_no int, column_no int, record_id bigint,
    gene_id string, sample_id string, response_label string, expression double"""


class LiveCohort:
    """Unpivots the baseline columns of streaming rows, using static sheet headers and metadata.

    The query is stateless, and the file sink's log guarantees exactly-once appends. No study is
    rejected here, because its matrix is never known to be complete. A sheet's header and records
    must be in `tables` when the job starts; rows from any other sheet are dropped.
    """

    def __init__(self, spark: SparkSession, output_dir: str, tables: Tables):
        self._spark = spark
        self._output_dir = output_dir
        self._path = f"{output_dir}/cohort"
        columns = extract_sample_columns(
            select_expression_sheets(tables.sheets, tables.registry)
        )
        metadata = parse_metadata(tables.phenotypes, tables.registry)
        self._columns = materialize(baseline_columns(columns, metadata))

    def start(
        self, matrix_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job on a stream of sheet rows."""
        rows = with_band(matrix_rows).withColumn("band", pmod("band", _BANDS))
        columns = self._columns.withColumn("band", explode(lit(list(range(_BANDS)))))
        # Force a sort-merge join: Spark's file-based size estimate ignores the explode, so it would
        # otherwise broadcast all of `columns`.
        cells = extract_cells(rows.join(columns.hint("merge"), ["sheet_id", "band"]))
        cohort = filter_numeric_cells(cells).select(*StructType.fromDDL(_SCHEMA).names)
        writer = cohort.writeStream.format("parquet").option("path", self._path)
        return start_stream(writer, self._output_dir, interval)

    def read(self) -> DataFrame:
        """Read the cohort rows from all committed batches."""
        return self._spark.read.schema(_SCHEMA).parquet(self._path)
