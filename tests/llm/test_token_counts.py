import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwise.llm.bpe import tokenizer_path
from cohortwise.llm.token_counts import CACHE_SCHEMA, count_tokens, tokenizer_version
from tests.llm import corpora


def reference_token_counts(path, texts):
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def test_counts_match_reference_when_tokenizers_share_a_cache(spark, tmp_path):
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        "a<|endoftext|> <s>b",
        corpora.random_text(1, 30_000),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    docs = corpora.with_clashing_columns(corpora.make_df(spark, rows))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        path = tokenizer_path(name)
        result = count_tokens(
            docs.withColumn("n_tokens", lit(-1)), path, str(tmp_path)
        ).collect()
        expected = reference_token_counts(path, [row.text or "" for row in result])
        assert [row.n_tokens for row in result] == expected
        assert corpora.row_multiset(result, "doc_id", "text") == corpora.row_multiset(
            rows, 0, 1
        )
        assert corpora.preserves_colliding_columns(result)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    path = tokenizer_path()
    partition_dir = f"{tmp_path}/tokenizer={tokenizer_version(path)}"
    # Seed the cache with an incorrect count, stored twice, to verify that hits are not re-encoded.
    cached_rows = [(hashlib.sha256(b"known").digest(), 999)] * 2
    corpora.make_df(spark, cached_rows, CACHE_SCHEMA).write.parquet(partition_dir)
    docs = corpora.documents(spark, ["Known", *["new text", "NEW TEXT"] * 50])
    for _ in range(2):
        result = count_tokens(docs, path, str(tmp_path), normalize=lower).collect()
        assert corpora.row_multiset(result, "n_tokens") == {(999,): 1, (2,): 100}
        assert len(pq.read_table(partition_dir)) == 3


def test_tokenizer_version_depends_on_file_content(tmp_path):
    copy = tmp_path / "renamed.json"
    copy.write_bytes(tokenizer_path().read_bytes())
    assert tokenizer_version(copy) == tokenizer_version(tokenizer_path())
    copy.write_bytes(copy.read_bytes() + b" ")
    assert tokenizer_version(copy) != tokenizer_version(tokenizer_path())
    with pytest.raises(ValueError, match="must end in"):
        tokenizer_version(tmp_path / "ranks.tiktoken")
