"""Schemas and readers for the corpus tables, stored as `<name>.parquet` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
DOCUMENT_COLUMNS = tuple(field.split()[0] for field in DOCUMENTS.split(","))
LABELS = "doc_id bigint, quality int, toxic int"
PAGES = "page_id bigint, url string, html string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"


@dataclass(frozen=True)
class Corpus:
    """Lazy, fixed-schema readers for a directory of corpus tables."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Document texts with their language and source."""
        return self._read("documents", DOCUMENTS)

    @property
    def labels(self) -> DataFrame:
        """Binary (0 or 1) quality and toxicity labels for a subset of the documents."""
        return self._read("labels", LABELS)

    @property
    def pages(self) -> DataFrame:
        """Crawled web pages."""
        return self._read("pages", PAGES)

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors with their class labels."""
        return self._read("embeddings", EMBEDDINGS)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
