import hashlib
import inspect
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortwise.llm import queries, statements, tables
from cohortwise.llm.bpe import tokenizer_path
from cohortwise.llm.frames import checkpoint
from tests.llm import corpora
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_simhash

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
} | {"pipeline": corpus_pipeline.run}


def run_all_queries(spark, folder):
    def run_query(query):
        return query(spark.newSession(), str(folder)).toArrow().to_pylist()

    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(reversed(QUERIES), pool.map(run_query, reversed(QUERIES.values())))
        )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(request, data_dir):
    return data_dir / request.config.getoption("--scale", "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    rows = pq.read_table(folder / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def results(spark, folder):
    return run_all_queries(spark, folder)


@pytest.mark.parametrize("name", ["url_verdicts", "embedding_duplicates"])
def test_query_matches_reference_sql(results, folder, name):
    with duckdb.connect() as conn:
        for table in ("pages", "embeddings"):
            conn.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        expected = conn.sql(getattr(statements, name.upper())).fetchall()
    assert Counter(tuple(row.values()) for row in results[name]) == Counter(expected)


def test_digests_match_reference_implementations(results, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    names = ("personal_data", "bpe_round_trip", "token_counts", "simhash_duplicates")
    sorted_results = (
        sorted(results[name], key=lambda row: row["doc_id"]) for name in names
    )
    for doc_id, pii_row, bpe_row, count_row, simhash_row in zip(
        sorted(texts), *sorted_results, strict=True
    ):
        text = texts[doc_id]
        spans = ",".join(":".join(map(str, span)) for span in reference_spans(text))
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert pii_row["base_sha256"] == sha256(spans) and pii_row["spans"].startswith(
            spans
        )
        assert bpe_row["ids_sha256"] == sha256(",".join(map(str, ids)))
        assert bpe_row["decoded_sha256"] == sha256(text)
        assert tuple(count_row.values()) == (
            doc_id,
            len(text.encode()),
            len(ids),
            len(ids) > 512,
        )
        assert simhash_row["fingerprint"] == f"{reference_simhash(text) % 2**64:016x}"


def test_removes_all_exact_fifty_word_duplicates(results, texts):
    first_doc_by_ngram = {}
    for row in sorted(results["repeated_passages"], key=lambda row: row["doc_id"]):
        words = texts[row["doc_id"]].encode().split()
        spans = re.findall(r"(\d+):(\d+)", row["removed_spans"])
        removed_positions = {
            pos for start, end in spans for pos in range(int(start), int(end))
        }
        for pos in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[pos : pos + 50]), row["doc_id"]
                )
                < row["doc_id"]
            ):
                assert removed_positions.issuperset(range(pos, pos + 50))


def test_pipeline_removes_toxic_docs_and_pii_and_tokenizes_losslessly(results):
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    toxic_ids = {row["doc_id"] for row in results["toxicity_scores"] if row["toxic"]}
    draw_counts = Counter(row["doc_id"] for row in results["pipeline"])
    assert (
        toxic_ids
        and toxic_ids.isdisjoint(draw_counts)
        and set(draw_counts.values()) == {1, 2}
    )
    for row in results["pipeline"]:
        assert row["is_lossless"] and not reference_spans(
            tokenizer.decode(row["token_ids"])
        )


def test_all_stages_handle_edge_case_rows(spark, folder):
    # The email address is synthetic.
    texts = [*corpora.EDGE_CASE_TEXTS, "the " * 100_000, "write to ann@example.org"]
    rows = [*enumerate(texts), (3, "one"), (None, "has no id", "en", "web", 9), (None,)]
    docs = checkpoint(corpora.with_clashing_columns(corpora.make_df(spark, rows)))
    with ThreadPoolExecutor(5) as pool:
        outputs = pool.map(
            lambda stage: stage[1](spark, docs, str(folder)), corpus_pipeline.STAGES
        )
        non_toxic, deduplicated, sanitized, mixed, tokenized = (
            df.collect() for df in outputs
        )
    for result in (non_toxic, deduplicated, sanitized, mixed):
        assert tuple(result[0].asDict()) == tables.DOCUMENT_COLUMNS
    assert len(non_toxic) == len(sanitized) == len(tokenized) == len(rows)
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 3, 4, 6, 7, 8, 9, 10, None]
    )
    assert (10, "write to [EMAIL]", None, None, 16) in sanitized
    assert all(row.text.strip() for row in mixed) and all(
        row.is_lossless for row in tokenized
    )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    for table in ("documents", "labels", "pages", "embeddings"):
        empty_df = corpora.make_df(spark, [], getattr(tables, table.upper()))
        empty_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert run_all_queries(spark, tmp_path) == dict.fromkeys(QUERIES, [])
