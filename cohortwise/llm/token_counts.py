"""Cached token counting, so each text is encoded once per tokenizer.

The cache is a Parquet table of (key, n_tokens), partitioned by tokenizer version. The key is the
digest of the normalized text. The version is a digest of the tokenizer file and the tokenizer
library's release, so changing either invalidates the cache.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwise.llm.frames import join_lookup, checkpoint, use_small_batches
from cohortwise.llm.kernels.byte_bpe import ByteBpe, UnsupportedTokenizer
from cohortwise.llm.text import content_digest, to_valid_text
from cohortwise.runtime.paths import SharedPath

CACHE_SCHEMA = "key binary, n_tokens bigint"
LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}

Batches = Iterator[pa.Array]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    cache_dir: str,
    normalize: Callable[[Column], Column] = lambda text: text,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_tokens` to every row, including duplicates. The cache is updated eagerly.

    `tokenizer_path` is a tokenizers `.json` or a sentencepiece `.model` file. No special tokens,
    truncation or padding are applied. Texts are converted to valid UTF-8, with null treated as
    empty, and then passed through `normalize`. Tokens are counted on the normalized text.

    Cache lookups compare digests only. If there are few cache misses, Spark selects their texts
    without a shuffle; otherwise each task shuffles each of its distinct texts once. Duplicate
    entries appended by a retry or a concurrent job are harmless.
    """
    spark = docs.sparkSession
    tokenizer_path = Path(tokenizer_path)
    partition_dir = f"{cache_dir}/tokenizer={tokenizer_version(tokenizer_path)}"
    text = coalesce(normalize(to_valid_text(text_col)), lit(""))
    texts = docs.select(content_digest(text).alias("key"), text.alias("text"))

    cache_misses = checkpoint(
        texts.select("key")
        .distinct()
        .join(_read_cache(spark, partition_dir), "key", "left_anti")
    )
    if not cache_misses.isEmpty():
        use_small_batches(spark)
        count_udf = arrow_udf(_make_token_counter(tokenizer_path), "bigint")
        uncached_texts = texts.dropDuplicates(["key"]).join(
            cache_misses, "key", "left_semi"
        )
        uncached_texts.select("key", count_udf("text").alias("n_tokens")).write.parquet(
            partition_dir, mode="append"
        )
    return join_lookup(
        docs,
        content_digest(text),
        _read_cache(spark, partition_dir),
        lambda entry: {"n_tokens": entry["n_tokens"]},
    )


def tokenizer_version(tokenizer_path: Path) -> str:
    """Hash the tokenizer file and library release, which determine the count for a given text."""
    if tokenizer_path.suffix not in LIBRARY_BY_SUFFIX:
        raise ValueError(
            f"{tokenizer_path.name} must end in one of {', '.join(LIBRARY_BY_SUFFIX)}."
        )
    library = LIBRARY_BY_SUFFIX[tokenizer_path.suffix]
    release = f"{library} {version(library)}\n".encode()
    return hashlib.sha256(release + tokenizer_path.read_bytes()).hexdigest()


def _read_cache(spark: SparkSession, partition_dir: str) -> DataFrame:
    SharedPath(spark, partition_dir).make_folder()
    entries = spark.read.schema(CACHE_SCHEMA).parquet(partition_dir)
    return entries.groupBy("key").agg(F.min("n_tokens").alias("n_tokens"))


def _make_token_counter(tokenizer_path: Path) -> Callable[[Batches], Batches]:
    """Build a function that counts tokens in batches of texts.

    Plain byte-level BPE tokenizers use `ByteBpe`, which produces the same ids faster.
    """
    tokenizer_bytes = tokenizer_path.read_bytes()

    def count_with_sentencepiece(batches: Batches) -> Batches:
        model = SentencePieceProcessor(model_proto=tokenizer_bytes)
        for texts in batches:
            yield pa.array(
                map(len, model.encode(texts.to_pylist(), num_threads=1)), pa.int64()
            )

    def count_with_tokenizers(batches: Batches) -> Batches:
        model = Tokenizer.from_buffer(tokenizer_bytes)
        model.no_truncation()
        model.no_padding()
        for texts in batches:
            encoded = (
                model.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            yield pa.array(map(len, encoded), pa.int64())

    def count_with_byte_bpe(batches: Batches) -> Batches:
        for texts in batches:
            yield bpe.encode(texts).value_lengths().cast(pa.int64())

    if tokenizer_path.suffix == ".model":
        return count_with_sentencepiece
    try:
        bpe = ByteBpe(json.loads(tokenizer_bytes))
    except UnsupportedTokenizer:
        return count_with_tokenizers
    return count_with_byte_bpe
