import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortwise.llm.bpe import decode, encode, load_bpe, tokenizer_path
from cohortwise.llm.kernels.byte_bpe import ByteBpe, UnsupportedTokenizer
from tests.llm import corpora

PIECES = [
    *"'' \n\tstmd1é!\u00a0\x85\x1c",
    "re",
    "ve",
    "ll",
    "aaa",
    "<|endoftext|>",
    "<|",
    "😀",
]
TEXTS = st.text() | st.lists(st.sampled_from(PIECES), max_size=30).map("".join)


@pytest.fixture(scope="module")
def bpe():
    return load_bpe(tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path()))


def reference_token_ids(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(TEXTS, max_size=8))
def test_batch_encode_matches_reference_and_round_trips(bpe, library, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert bpe.decode(ids).to_pylist() == texts


def test_tokenization_matches_reference_across_unicode_planes(bpe, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(p)}'s" for p in code_points[i : i + 99])
        for i in range(0, len(code_points), 99)
    ]
    assert bpe.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_tokens_do_not_cross_text_boundaries(bpe, library):
    texts = ["<|endof", "text|>", "it'", "s", "a ", "b", " ", " ", "'l", "l"]
    assert bpe.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_decode_matches_reference_for_arbitrary_ids(bpe, library):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(300), 50256, 60000], k=rng.randint(0, 20))
        for _ in range(500)
    ]
    decoded = bpe.decode(
        pa.array([*id_lists, None, [None, -1, 64]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_edge_case_rows_and_long_words_round_trip(spark, bpe, library):
    long_texts = [
        corpora.random_text(1, 50_000),
        "a" * 200_001,
        "".join(corpora.random_words(2, 50_000)),
    ]
    rows = [
        *enumerate([*corpora.EDGE_CASE_TEXTS, *long_texts]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = corpora.with_clashing_columns(corpora.make_df(spark, rows))
    encoded_df = encode(docs_df.withColumn("token_ids", lit("old")), bpe)
    result = decode(encoded_df, bpe, text_col="decoded").collect()
    texts = [row.text or "" for row in result]
    assert corpora.row_multiset(result, "doc_id", "text") == corpora.row_multiset(
        rows, 0, 1
    )
    assert [row.token_ids for row in result] == reference_token_ids(library, texts)
    assert [
        row.decoded for row in result
    ] == texts and corpora.preserves_colliding_columns(result)


def test_invalid_utf8_decodes_to_replacement_character(spark, bpe):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert decode(encode(docs_df, bpe), bpe).first().text == "a\ufffdb"


def test_rejects_unsupported_tokenizers():
    with pytest.raises(UnsupportedTokenizer):
        load_bpe(tokenizer_path("word_bpe_49k.json"))
    spec = json.loads(tokenizer_path().read_bytes())
    spec["model"]["merges"].reverse()
    with pytest.raises(UnsupportedTokenizer):
        ByteBpe(spec)
