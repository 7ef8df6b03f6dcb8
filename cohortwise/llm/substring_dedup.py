"""Exact and near-duplicate passage detection across documents using seed-chain-align.

1. Extract seeds from each text: the word n-gram with the lowest hash in each window (minimizer).
2. Join each seed to its first occurrence only, so n copies produce n - 1 matches.
3. Build collinear chains from the matches between two texts, with a gap penalty.
4. Fetch the words around each chain from both texts and align them.

A seed's first occurrence may be in otherwise unrelated text. Occurrences whose context differs from
the first, including those in the same document, are therefore joined again among themselves on the
`context_words` starting at the seed. If the matched occurrence still differs around the seed, every
n-gram of `min_words` in that region is joined to its own first occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from cohortwise.llm import text as T
from cohortwise.llm.frames import (
    document_key,
    prefer_shuffled_hash_join,
    join_lookup,
    checkpoint,
    checkpoint_result,
    use_small_batches,
)
from cohortwise.llm.kernels.chaining import (
    Anchor,
    align,
    collinear_chains,
    minimizers,
    hash_ngrams,
    word_hashes,
)
from cohortwise.operators.skew import join_summary

ALIGNMENT = ("start", "end", "source_start", "source_end", "edits")
# Approximate number of words extracted from a text per batch, however many documents match it.
BUNDLE_WORDS = 1_000_000
_CHAINS = pa.list_(pa.list_(pa.list_(pa.int32())))


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and search sensitivity for duplicate passages.

    An exact duplicate of `min_words` is always found. An edited passage is aligned if one of its
    seeds is intact and first occurs in the source, so heavily edited passages may be missed.

    min_words: minimum passage length. Words are split on ASCII whitespace and compared exactly.
    min_identity: minimum ratio of matching words to matching words plus edits.
    max_edit_run: maximum number of consecutive edits within a passage.
    seed_words, window: the seed length, and the number of positions each seed is selected from.
    gap_cost: chaining penalty per skipped word, where a matched word scores 1.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_edit_run: int = 6
    seed_words: int = 8
    window: int = 12
    gap_cost: float = 0.1

    def __post_init__(self):
        if self.min_words < self.seed_words + 2 * self.window - 1:
            raise ValueError("The shortest passage must hold two windows of seeds.")
        if not 0 < self.min_identity < 1:
            raise ValueError("min_identity must lie between 0 and 1.")

    @property
    def context_words(self) -> int:
        """Minimum number of words from the start of a passage's first seed to the passage end."""
        return self.min_words - self.window + 1


def find_passages(
    docs: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per passage duplicated from a document with a lower integer id.

    The columns are key, doc_id, start and end, the same four for the source, and edits. Positions
    are zero-based word offsets with exclusive ends. Passages may overlap. Duplicates within a
    single document are ignored.

    Null texts, short texts and rows without an id are never matched, even as a source. Rows with
    the same id are not compared with each other, and duplicate rows are reported once.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    key = document_key(id_col, text_col)
    text = T.to_valid_text(text_col).cast("binary")
    texts = docs.select(col(id_col).cast("bigint"), key, text).toDF(
        "doc_id", "key", "text"
    )
    texts = texts.where(col("doc_id").isNotNull())

    def compute_seeds() -> DataFrame:
        return _filter_repeated_seeds(checkpoint(_extract_seeds(texts, config)))

    def compute_chains() -> DataFrame:
        return _build_chains(
            _matches(texts, checkpoint_result(spark, compute_seeds), config), config
        )

    def compute_alignments() -> DataFrame:
        chains = checkpoint_result(spark, compute_chains)
        return _align_chains(chains, checkpoint(_excerpts(texts, chains)), config)

    with prefer_shuffled_hash_join(spark):
        return checkpoint_result(spark, compute_alignments)


def remove_passages(
    docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove duplicate passages from each text, keeping only the first occurrence.

    Adds `n_shared` (the number of passages where the row is the duplicate or the source),
    `removed_spans` (word offsets), `n_removed_words` and `source_ids`. Words are removed with their
    trailing whitespace. Other texts, including nulls, are unchanged, and duplicate rows are kept.
    """
    duplicates = passages.select(
        "key", "source_id", struct("start", "end").alias("span")
    )
    sources = passages.select(col("source_key").alias("key"))
    occurrences = duplicates.unionByName(sources, allowMissingColumns=True)
    summaries = occurrences.groupBy("key").agg(
        count("*").alias("n_shared"),
        collect_set("span").alias("spans"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )
    text = T.to_valid_text(text_col)

    def build_output_columns(summary: Column) -> dict[str, Column]:
        def remove_spans(words: Column) -> Column:
            segments = T.between(
                spans,
                size(words),
                lambda start, end: F.slice(words, start + 1, end - start),
            )
            return concat_ws(
                "",
                regexp_extract(text, f"^{T.WHITESPACE_PATTERN}*", 0),
                flatten(segments),
            )

        spans = coalesce(summary["spans"], array())
        deduped_text = T.bind(
            T.find_matches(text, f"{T.WORD_PATTERN}{T.WHITESPACE_PATTERN}*"),
            remove_spans,
        )
        n_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
        )
        return {
            text_col: when(summary.isNull(), col(text_col)).otherwise(deduped_text),
            "n_shared": zeroifnull(summary["n_shared"]),
            "removed_spans": spans,
            "n_removed_words": n_removed.cast("bigint"),
            "source_ids": coalesce(summary["source_ids"], array()),
        }

    trimmed_summaries = summaries.withColumn("spans", T.trim_overlaps(col("spans")))
    return join_lookup(
        docs, document_key(id_col, text_col), trimmed_summaries, build_output_columns
    )


def _hash_coefficients(config: SearchConfig) -> np.ndarray:
    return np.array(
        [xxh64_intdigest(b"", i) | 1 for i in range(config.min_words)], np.uint64
    )


def _extract_seeds(texts: DataFrame, config: SearchConfig) -> DataFrame:
    coefficients = _hash_coefficients(config)

    def extract_minimizers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_seeds = []
            for doc_id, text in zip(*batch.to_pydict().values()):
                if len(words := word_hashes(text)) >= config.min_words:
                    columns = minimizers(
                        words, config.seed_words, config.window, coefficients
                    )
                    doc_seeds.append((np.full(len(columns[0]), doc_id), *columns))
            if doc_seeds:
                columns = [np.concatenate(column) for column in zip(*doc_seeds)]
                yield pa.record_batch(
                    columns, ["doc_id", "at", "seed", "context", "stretch"]
                )

    schema = "doc_id bigint, at int, seed bigint, context int, stretch bigint"
    return texts.select("doc_id", "text").mapInArrow(extract_minimizers, schema)


def _filter_repeated_seeds(seeds: DataFrame) -> DataFrame:
    """Keep all occurrences of seeds that appear more than once."""
    # Checkpoint so the shuffle files of the count and the join are never on disk at the same time.
    repeated_seeds = checkpoint(
        seeds.groupBy("seed").count().where(col("count") > 1).select("seed")
    )
    return join_summary(seeds, repeated_seeds, ["seed"], "left_semi")


def _matches(texts: DataFrame, seeds: DataFrame, config: SearchConfig) -> DataFrame:
    """Return (doc_id, source_id, anchor) for each seed that occurs in an earlier document.

    Every duplicate n-gram of `min_words` lies within one anchor to the first document containing it.
    """

    def join_first_occurrence(
        occurrences: DataFrame, join_keys: list[str], *extra_cols: str
    ) -> DataFrame:
        first = F.min(struct("doc_id", "at", *extra_cols)).alias("first")
        return join_summary(
            occurrences, occurrences.groupBy(*join_keys).agg(first), join_keys
        )

    def find_candidate_pairs(occurrences: DataFrame, join_keys: list[str]) -> DataFrame:
        return checkpoint(
            join_first_occurrence(occurrences, join_keys, "context", "stretch").where(
                is_match | is_unresolved
            )
        )

    def build_anchors(df: DataFrame, offset: Column, length: Column) -> DataFrame:
        anchor = array(col("at") - offset, col("first.at") - offset, length).alias(
            "anchor"
        )
        source_id = col("first.doc_id").alias("source_id")
        return df.where(is_match).select("doc_id", source_id, anchor)

    is_match = col("first.doc_id") < col("doc_id")
    has_context = col("context") != 0
    same_context = has_context & (col("context") == col("first.context"))
    is_resolved = same_context & (col("stretch") == col("first.stretch"))
    is_unresolved = has_context & ~is_resolved
    seed_pairs = find_candidate_pairs(seeds, ["seed"])
    context_mismatches = seed_pairs.where(has_context & ~same_context).drop("first")
    pairs = seed_pairs.unionByName(
        find_candidate_pairs(context_mismatches, ["seed", "context"])
    )
    ngram_pairs = join_first_occurrence(
        checkpoint(
            _hash_seed_ngrams(texts, pairs.where(same_context & is_unresolved), config)
        ),
        ["run"],
    )

    offset, n_ngrams = _seed_extent(col("stretch"), config)
    length = (
        when(is_resolved, n_ngrams + config.min_words - 1)
        .when(same_context, config.context_words)
        .otherwise(config.seed_words)
    )
    seed_anchors = build_anchors(pairs, when(is_resolved, offset).otherwise(0), length)
    return seed_anchors.unionByName(
        build_anchors(ngram_pairs, lit(0), lit(config.min_words))
    )


def _seed_extent(stretch: Column, config: SearchConfig) -> tuple[Column, Column]:
    """Decode a seed's offset from the start of its first n-gram, and its number of n-grams."""
    packed_extent = (stretch % config.window**2).cast("int")
    return (packed_extent / config.window).cast(
        "int"
    ), packed_extent % config.window + 1


def _hash_seed_ngrams(
    texts: DataFrame, pairs: DataFrame, config: SearchConfig
) -> DataFrame:
    """Hash the n-grams of `min_words` for both seeds of each pair, returning (doc_id, at, run)."""
    coefficients = _hash_coefficients(config)

    def get_ngram_starts(seed: Column) -> Column:
        offset, n_ngrams = _seed_extent(seed["stretch"], config)
        return sequence(seed["at"] - offset, seed["at"] - offset + n_ngrams - 1)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ngrams = []
            for doc_id, text, starts in zip(*batch.columns):
                if len(words := word_hashes(text.as_py())) >= config.min_words:
                    hashes = hash_ngrams(words, coefficients).view(np.int64)
                    positions = starts.values.to_numpy()
                    # Some positions may come from a longer text with the same id.
                    positions = positions[positions < len(hashes)]
                    doc_ngrams.append(
                        (
                            np.full(len(positions), doc_id.as_py()),
                            positions,
                            hashes[positions],
                        )
                    )
            if doc_ngrams:
                columns = [np.concatenate(column) for column in zip(*doc_ngrams)]
                yield pa.record_batch(columns, ["doc_id", "at", "run"])

    occurrence = struct("doc_id", "at", "context", "stretch")
    # Checkpoint so the join avoids shuffling the texts when there are few seed positions.
    seed_positions = checkpoint(
        pairs.select(inline(array(occurrence, "first")))
        .groupBy("doc_id")
        .agg(collect_set(struct("at", "stretch")).alias("seeds"))
    )
    return (
        join_summary(texts, seed_positions, ["doc_id"])
        .select(
            "doc_id",
            "text",
            flatten(transform("seeds", get_ngram_starts)).alias("starts"),
        )
        .mapInArrow(hash_batches, "doc_id bigint, at int, run bigint")
    )


def _build_chains(matches: DataFrame, config: SearchConfig) -> DataFrame:
    """Return (chain, place, source_place), where a place is the word range an alignment may need.

    A pair of texts has at most two anchors per seed of the later text, and one per word.
    """

    def chain_anchors(anchors: list) -> list:
        return list(collinear_chains(anchors, config.gap_cost, config.min_words))

    @arrow_udf("array<array<array<int>>>")
    def chain_udf(pair_anchors: pa.Array) -> pa.Array:
        return pa.array(
            [chain_anchors(anchors) for anchors in _anchor_lists(pair_anchors)], _CHAINS
        )

    def build_region(id_col: str, side: int) -> Column:
        first = col("chain")[0]
        last = element_at("chain", -1)
        margin = config.min_words + config.window
        return struct(
            col(id_col).alias("doc_id"),
            greatest(first[side] - margin, lit(0)).alias("start"),
            (last[side] + last[2] + margin).alias("end"),
            lit(side == 1).alias("is_source"),
        )

    return (
        matches.groupBy("doc_id", "source_id")
        .agg(collect_set("anchor").alias("anchors"))
        .select("doc_id", "source_id", explode(chain_udf("anchors")).alias("chain"))
        .select("chain", build_region("doc_id", 0), build_region("source_id", 1))
        .toDF("chain", "place", "source_place")
    )


def _excerpts(texts: DataFrame, chains: DataFrame) -> DataFrame:
    """Return (place, key, words) per region. Each text is tokenized once per batch of regions."""

    @arrow_udf("array<binary>")
    def excerpts_udf(full_texts: pa.Array, regions: pa.Array) -> pa.Array:
        pairs = zip(map(word_hashes, full_texts.to_pylist()), regions.to_pylist())
        excerpts = [
            [words[r["start"] : r["end"]].tobytes() for r in doc_regions]
            for words, doc_regions in pairs
        ]
        return pa.array(excerpts, pa.list_(pa.binary()))

    regions = chains.select(
        explode(array("place", "source_place")).alias("place")
    ).distinct()
    regions = regions.select("place.*", "place")
    n_batches = ceil(F.sum(col("end") - col("start")) / BUNDLE_WORDS).alias("n_bundles")
    region_batches = (
        join_summary(regions, regions.groupBy("doc_id").agg(n_batches), ["doc_id"])
        .groupBy("doc_id", pmod(xxhash64("place"), "n_bundles").alias("bundle"))
        .agg(collect_list("place").alias("place"))
    )
    return (
        join_summary(texts, region_batches, ["doc_id"])
        .withColumn("words", excerpts_udf("text", "place"))
        .select("key", inline(arrays_zip("place", "words")))
        .select("place", "key", "words")
        .distinct()
    )


def _align_chains(
    chains: DataFrame, excerpts: DataFrame, config: SearchConfig
) -> DataFrame:
    edit_penalty = config.min_identity / (1 - config.min_identity)
    x_drop = edit_penalty * (config.max_edit_run + 0.5)

    def align_chain(
        chain: list, words: bytes, offset: int, source_words: bytes, source_offset: int
    ) -> list:
        sequences = (
            np.frombuffer(excerpt, "<u4").tolist() for excerpt in (words, source_words)
        )
        anchors = [(x - offset, y - source_offset, length) for x, y, length in chain]
        return [
            (
                start + offset,
                end + offset,
                source_start + source_offset,
                source_end + source_offset,
                edits,
            )
            for start, end, source_start, source_end, edits in align(
                *sequences, anchors, edit_penalty, x_drop
            )
            if end - start >= config.min_words
        ]

    @arrow_udf("array<array<int>>")
    def align_udf(chain: pa.Array, *columns: pa.Array) -> pa.Array:
        rows = zip(_anchor_lists(chain), *(column.to_pylist() for column in columns))
        return pa.array([align_chain(*row) for row in rows], _CHAINS.value_type)

    is_source = col("place.is_source")
    sources = excerpts.where(is_source).toDF(
        "source_place", "source_key", "source_words"
    )
    joined = join_summary(
        join_summary(chains, sources, ["source_place"]),
        excerpts.where(~is_source),
        ["place"],
    )
    alignments = align_udf(
        "chain", "words", "place.start", "source_words", "source_place.start"
    )
    return (
        joined.withColumn("found", explode(alignments))
        .select(
            "key",
            "place.doc_id",
            "source_key",
            col("source_place.doc_id").alias("source_id"),
            *(col("found")[i].alias(name) for i, name in enumerate(ALIGNMENT)),
        )
        .distinct()
    )


def _anchor_lists(column: pa.ListArray) -> Iterator[list[Anchor]]:
    """Convert each row to a list of anchors. Much faster than `to_pylist` on nested lists."""
    anchors = batched(column.flatten().flatten().to_numpy().tolist(), 3)
    return (list(islice(anchors, n)) for n in column.value_lengths().to_pylist())
