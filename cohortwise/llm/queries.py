"""Named queries that run each corpus operator on a full table, given (spark, table directory)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    inline,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from cohortwise.llm import bpe, recipe
from cohortwise.llm.embedding_dedup import group_by_embedding
from cohortwise.llm.identifiers import IDENTIFIERS
from cohortwise.llm.pii import REVEALING_TERM, sanitize
from cohortwise.llm.simhash import group_by_simhash
from cohortwise.llm.substring_dedup import find_passages, remove_passages
from cohortwise.llm.tables import Corpus
from cohortwise.llm.text import to_valid_text
from cohortwise.llm.token_counts import count_tokens
from cohortwise.llm.toxicity import score_documents
from cohortwise.llm.url_filter import RULES_SCHEMA, classify_urls
from cohortwise.runtime.scratch import scratch_dir


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans replaced during sanitization."""
    spans = col("pii_spans")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    identifier_spans = F.filter(spans, lambda span: span["kind"] != REVEALING_TERM)
    return sanitize(Corpus(spark, sf_dir).documents).select(
        "doc_id",
        *(count_spans(identifier.kind) for identifier in IDENTIFIERS),
        sha2(_format_spans(identifier_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind", "start", "end").alias("spans"),
        count_spans(REVEALING_TERM),
        sha2(to_valid_text("text"), 256).alias("sanitized_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    classified = classify_urls(
        Corpus(spark, sf_dir).pages,
        _literal_table(spark, recipe.URL_RULES, RULES_SCHEMA),
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = bpe.load_bpe(bpe.tokenizer_path())
    encoded = bpe.encode(Corpus(spark, sf_dir).documents, tokenizer)
    token_ids = col("token_ids")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, component id and keep flag."""
    grouped = group_by_embedding(Corpus(spark, sf_dir).embeddings, recipe.MIN_COSINE)
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    plan = recipe.build_mix_plan(Corpus(spark, sf_dir).documents)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens with a cold cache, and flag documents over the context limit."""
    # Compute the byte length first so the final join does not need to shuffle the text column.
    n_bytes = octet_length(to_valid_text("text")).cast("bigint")
    docs = Corpus(spark, sf_dir).documents.withColumn("n_bytes", n_bytes)
    counts = count_tokens(
        docs, bpe.tokenizer_path(), scratch_dir(spark, "token-counts")
    )
    over_limit = col("n_tokens") > recipe.CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    docs = Corpus(spark, sf_dir).documents
    return remove_passages(docs, find_passages(docs)).select(
        "doc_id",
        "n_shared",
        "n_removed_words",
        _format_spans(col("removed_spans"), "start", "end").alias("removed_spans"),
        "source_ids",
        "text",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's classifier chain probabilities and toxicity flag."""
    corpus = Corpus(spark, sf_dir)
    scored = score_documents(corpus.documents, recipe.fit_toxicity_chain(corpus))
    is_toxic = col("p_toxic") > recipe.MAX_TOXICITY
    return scored.select("doc_id", is_toxic.alias("toxic"), "p_toxic", "p_quality")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    docs = Corpus(spark, sf_dir).documents
    grouped = group_by_simhash(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with colons between the fields of each span."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[f] for f in fields))
    )
    return array_join(formatted, ",")


def _literal_table(
    spark: SparkSession, rows: tuple[tuple, ...], schema: str
) -> DataFrame:
    """Build a DataFrame from literals. Unlike `createDataFrame`, this starts no Python workers."""
    row_array = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1).select(inline(row_array.cast(f"array<struct<{schema}>>")))
