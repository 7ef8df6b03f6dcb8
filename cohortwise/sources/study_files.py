"""Read and write directories of submitted files named by study accession.

Each study submits `<accession>_family.soft` (or `.soft.gz`) and `<accession>_matrix.xlsx`.
Characters that are invalid in file names are percent-encoded. Directories are scanned recursively.
"""

import posixpath
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_url_decode,
    url_encode,
    when,
)

from cohortwise.functions.text import is_in
from cohortwise.runtime.paths import SharedPath, input_files
from cohortwise.sources.watching import arriving_files
from cohortwise.vocabulary import STUDY

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STEM_PATTERN = r"/([^/]*)_(?:family\.soft|matrix\.xlsx)(?:\.gz)?$"


@dataclass(frozen=True)
class FileKind:
    """A study file type: the file name suffix after the accession, and its glob pattern."""

    suffix: str
    glob: str


SERIES = FileKind("_family.soft", "*_family.{soft,soft.gz}")
WORKBOOK = FileKind("_matrix.xlsx", "*_matrix.xlsx")


def read_files(
    spark: SparkSession,
    folder: str,
    kind: FileKind,
    studies: Collection[str] | None = None,
) -> DataFrame:
    """Return one row (dataset_accession, path, length, content) per file of the given kind.

    If `studies` is set, only their files are opened. Spark's scan skips zero-length files, so
    those are recovered from its file listing.
    """
    scan = spark.read.load(folder, **_reader_options(kind))
    listing = spark.createDataFrame(
        pa.table({"uri": pa.array(input_files(scan), pa.string())})
    )
    listing = listing.select(*_parse_file_uri(col("uri")))
    files = scan.select(
        *_parse_file_uri(col("_metadata.file_path")), "length", "content"
    )
    if studies is not None:
        study_filter = is_in(STUDY, studies)
        listing = listing.where(study_filter)
        files = files.where(study_filter)
    empty_files = listing.join(files, [STUDY, "path"], "left_anti")
    return files.unionByName(
        empty_files.withColumns({"length": lit(0), "content": lit(b"")})
    )


def watch_studies(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream the accession of each new file in the directory, without reading file contents."""
    files = arriving_files(spark, max_files).load(
        folder, **_reader_options(SERIES, WORKBOOK)
    )
    return files.select(_extract_accession(col("path")))


def flag_duplicate_files(files: DataFrame) -> DataFrame:
    """Set `problem` on every file if a study has several of one kind, as any could be correct."""
    file_count = count("*").over(Window.partitionBy(STUDY))
    message = format_string("repeated: one of %d such files of its study", file_count)
    return files.withColumn(
        "problem", when(file_count > 1, message).otherwise(col("problem"))
    )


def unpack_archive(
    archive: DataFrame, folder: str, kind: FileKind, subfolder: Column | None = None
) -> None:
    """Write the files in an archive table to a shared directory from the executors.

    Each file is written to a temporary path and then renamed, so failed or retried tasks are safe.
    """
    target = SharedPath(archive.sparkSession, folder)
    target.make_folder()
    uri = target.uri.replace("s3a://", "s3://")

    def write_partition(files: Iterator[Row]) -> None:
        file_system, root = FileSystem.from_uri(uri)
        for name, content in files:
            parent = posixpath.dirname(f"{root}/{name}")
            file_system.create_dir(parent)
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content)
            file_system.move(temp_path, f"{root}/{name}")

    name = (
        _file_name(kind)
        if subfolder is None
        else concat_ws("/", subfolder, _file_name(kind))
    )
    archive.select(name, "file_bytes").foreachPartition(write_partition)


def _file_name(kind: FileKind) -> Column:
    """Build a file name from the accession, encoding a leading "." or "_" so Spark won't skip it."""
    stem = url_encode(col(STUDY))
    for pattern, replacement in (
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
    ):
        stem = regexp_replace(stem, pattern, replacement)
    is_gzipped = lit(kind == SERIES) & col("file_name").endswith(".gz")
    return concat(stem, lit(kind.suffix), when(is_gzipped, ".gz").otherwise(""))


def _reader_options(*kinds: FileKind) -> dict[str, str]:
    return {
        "format": "binaryFile",
        "schema": _BINARY_FILE_SCHEMA,
        "pathGlobFilter": "{" + ",".join(kind.glob for kind in kinds) + "}",
        "recursiveFileLookup": "true",
    }


def _parse_file_uri(uri: Column) -> tuple[Column, Column]:
    """Return the study accession and decoded path for a file URI."""
    path = _percent_decode(replace(uri, lit(":///"), lit(":/")))
    return _extract_accession(path), path.alias("path")


def _extract_accession(path: Column) -> Column:
    stem = regexp_extract(path, _STEM_PATTERN, 1)
    return coalesce(_percent_decode(stem), stem).alias(STUDY)


def _percent_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
