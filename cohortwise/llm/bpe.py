"""Byte-level BPE encoding and decoding, with the same token ids as the tokenizers library.

Both operations map rows one to one without a shuffle. The tokenizer file is read on the driver and
serialized with the tasks, so executors do not need a local copy.
"""

import json
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortwise.llm.frames import use_small_batches
from cohortwise.llm.kernels.byte_bpe import ByteBpe
from cohortwise.llm.text import to_valid_text


def tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def load_bpe(path: str | Path) -> ByteBpe:
    """Read a tokenizers JSON file. Raises `UnsupportedTokenizer` unless it is byte-level BPE."""
    return ByteBpe(json.loads(Path(path).read_bytes()))


def encode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Add token ids to every row, including duplicates. Null or empty text yields an empty array.

    No special tokens are added, but any that appear literally in the text are encoded to their ids.
    """

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return bpe.encode(texts)

    use_small_batches(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a downstream UDF's input.
    return docs.withColumn(
        ids_col, encode_batch.asNondeterministic()(to_valid_text(text_col))
    )


def decode(
    df: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Add the text decoded from each row's token ids, including special tokens.

    A null array decodes to an empty string, null and unknown ids are skipped, and incomplete UTF-8
    sequences decode to U+FFFD.
    """

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return bpe.decode(id_lists)

    use_small_batches(df.sparkSession)
    return df.withColumn(text_col, decode_batch(ids_col))
