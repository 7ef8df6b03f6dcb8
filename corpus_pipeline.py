"""Build a tokenized training mix from raw documents.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR

Each stage takes (spark, docs, tables directory) and processes the previous stage's full output.
All but the last return exactly the columns of `documents`; extra columns are dropped. Null text is
treated as empty, nulls in other columns pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from cohortwise.llm import bpe, recipe
from cohortwise.llm.frames import checkpoint
from cohortwise.llm.mixing import apply_mix
from cohortwise.llm.pii import sanitize
from cohortwise.llm.simhash import drop_near_duplicates
from cohortwise.llm.tables import DOCUMENT_COLUMNS, Corpus
from cohortwise.llm.toxicity import drop_toxic
from cohortwise.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labeled documents in `sf_dir`.

    Duplicate rows are kept or dropped together. If no document is labeled toxic, all are kept.
    """
    chain = recipe.fit_toxicity_chain(Corpus(spark, sf_dir))
    return drop_toxic(docs, chain, ["toxic"], recipe.MAX_TOXICITY).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Texts with no words form one cluster."""
    deduplicated = drop_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return deduplicated.select(*DOCUMENT_COLUMNS)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, updating `n_chars`. No rows are dropped."""
    n_chars = when(size("pii_spans") > 0, length("text")).otherwise(col("n_chars"))
    return sanitize(docs).withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mix plan, preserving its id.

    Duplicate rows count as one document, and documents with no words are never sampled.
    """
    return apply_mix(docs, recipe.build_mix_plan(docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the text round-trips losslessly."""
    tokenizer = bpe.load_bpe(bpe.tokenizer_path())
    return bpe.decode(
        bpe.encode(docs, tokenizer), tokenizer, text_col="decoded"
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to shared storage."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument(
        "tables_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
