"""Read sample records from series metadata files in SOFT format.

    ^SAMPLE = SMP001
    !Sample_title = Pt1
    !Sample_characteristics_ch1 = biopsy time: pre-treatment

Files are decompressed and split into records in Python, because Spark's text reader either fails
the job or returns partial data on a truncated gzip stream. Line parsing is done in Spark.
"""

import gzip
import io
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    inline_outer,
    lit,
    substr,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortwise.functions.attributes import make_pair
from cohortwise.functions.text import after_first, before_first
from cohortwise.runtime.scratch import materialize
from cohortwise.runtime.session import shuffle_partitions
from cohortwise.sources.study_files import flag_duplicate_files
from cohortwise.vocabulary import STUDY

CHARACTERISTICS = "characteristics_ch1"

_RECORD_START = "^SAMPLE"
_FIELD_START = "!Sample_"
_RECORDS_PER_BATCH = 1024
_RECORD_SCHEMA = pa.schema(
    {
        STUDY: pa.string(),
        "path": pa.string(),
        "record_id": pa.int64(),
        "opening_line": pa.string(),
        "lines": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


class SeriesScan:
    """Sample records decoded from a set of series files."""

    def __init__(self, decoded: DataFrame):
        self._decoded = decoded

    @classmethod
    def decode(cls, files: DataFrame) -> "SeriesScan":
        """Split files into sample records and materialize them. Corrupt files yield no records."""
        records = files.mapInArrow(_decode_files, from_arrow_schema(_RECORD_SCHEMA))
        # Parsing is the expensive step, so repartition a large file's records across all tasks.
        num_partitions = shuffle_partitions(files.sparkSession)
        return cls(materialize(records.repartition(num_partitions, STUDY, "record_id")))

    @property
    def files(self) -> DataFrame:
        """One row per file; `problem` holds the error message, or null if the file is usable."""
        statuses = self._decoded.where(col("record_id").isNull())
        return flag_duplicate_files(statuses.select(STUDY, "path", "problem"))

    @property
    def records(self) -> DataFrame:
        """One row per sample record with its attributes. `record_id` is sequential per file."""
        fields = transform("lines", _parse_line)
        return (
            self._decoded.where(col("record_id").isNotNull())
            .withColumn("fields", fields)
            .select(
                STUDY,
                "record_id",
                after_first(col("opening_line"), "=").alias("sample_name"),
                concat(
                    _parse_plain_fields("fields"), _parse_characteristics("fields")
                ).alias("attributes"),
            )
        )

    @property
    def fields(self) -> DataFrame:
        """One row per sample record and attribute."""
        # With a non-outer inline, Spark would reparse each record just to filter out empty arrays.
        attribute = inline_outer("attributes").alias("field_name", "field_value")
        return self.records.select(STUDY, "sample_name", attribute).dropna(
            subset="field_name"
        )


def _parse_line(line: Column) -> Column:
    key = substr(before_first(line, "="), lit(len(_FIELD_START) + 1))
    return make_pair(key, after_first(line, "="))


def _parse_characteristics(fields_col: str) -> Column:
    """Each "name: value" line becomes `characteristics_ch1.<position>.<name>`."""

    def to_attribute(field: Column, position: Column) -> Column:
        text = field["value"]
        name = concat_ws(".", lit(CHARACTERISTICS), position, before_first(text, ":"))
        return make_pair(name, after_first(text, ":"))

    return transform(
        F.filter(fields_col, lambda field: field["name"] == CHARACTERISTICS),
        to_attribute,
    )


def _parse_plain_fields(fields_col: str) -> Column:
    """Build one attribute per non-characteristics key, joining multiple values with commas."""

    def to_attribute(key: Column) -> Column:
        values = F.filter(fields_col, lambda field: field["name"] == key)["value"]
        return make_pair(key, array_join(values, ","))

    keys = array_remove(array_distinct(col(fields_col)["name"]), CHARACTERISTICS)
    return transform(keys, to_attribute)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _decode_file(file)
    )
    for chunk in batched(rows, _RECORDS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _decode_file(file: dict) -> Iterator[dict]:
    """Validate the file in a streaming first pass, then yield a status row and its records."""
    status = {STUDY: file[STUDY], "path": file["path"]}
    try:
        stream = _open_text(file)
        while stream.read(io.DEFAULT_BUFFER_SIZE):
            pass
    except (OSError, EOFError, zlib.error, UnicodeDecodeError) as error:
        yield {**status, "problem": f"unreadable: {error}"}
        return
    yield status
    for record_id, (header, lines) in enumerate(
        _iter_sample_records(_open_text(file)), start=1
    ):
        yield {
            STUDY: file[STUDY],
            "record_id": record_id,
            "opening_line": header,
            "lines": lines,
        }


def _open_text(file: dict) -> io.TextIOWrapper:
    stream = io.BytesIO(file["content"])
    if file["path"].endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream)
    return io.TextIOWrapper(stream, encoding="utf-8", newline="\n")


def _iter_sample_records(stream: io.TextIOWrapper) -> Iterator[tuple[str, list[str]]]:
    """Yield each sample's header line and field lines, skipping comments and data tables."""
    header, lines = None, []
    for line in stream:
        if line.startswith("^"):
            if header:
                yield header, lines
            header = line if line.partition("=")[0].strip() == _RECORD_START else None
            lines = []
        elif header and line.startswith(_FIELD_START) and "=" in line:
            lines.append(line)
    if header:
        yield header, lines
