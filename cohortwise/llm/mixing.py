"""Mix sources to target weights with weighted fair queueing, using only Spark expressions.

See Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing algorithm" (1989). Each
source is a queue of randomly ordered documents, traversed once per epoch. A sample's virtual finish
time is its source's cumulative word count, including the sample, divided by the source's target.
All samples are range-sorted by that time and truncated at the budget, so the target proportions
hold both overall and in every contiguous slice. Only keys and sizes are sorted, never texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cohortwise.functions.numeric import is_finite
from cohortwise.llm.frames import (
    document_key,
    join_lookup,
    with_running_sums,
    checkpoint,
)
from cohortwise.llm.text import WORD_PATTERN, to_valid_text
from cohortwise.operators.skew import join_summary

WEIGHTS_SCHEMA = "source string, weight double"


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = with_running_sums(sources, [asc_nulls_last("source")], {"place": lit(1)})
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and at which offsets each (doc_id, text, source) document is sampled.

    The budget is `budget_share` times the total word count. It is allocated to sources by weight,
    capped at `max_epochs` times each source's size, with the excess redistributed to the others.
    Documents are never split: the budget is never exceeded, and a source misses its target by less
    than one of its documents. The plan depends only on the rows and the seed, not on row order or
    partitioning.

    Returns key, doc_id, source, the word counts size, source_size and target, `taken` (words
    sampled, including repeats) and `offsets` (the word offset in the mix of each sample).

    Null is treated as a regular source. A source without a positive, finite weight has target 0,
    and multiple weights for a source are summed. Documents with no words are never sampled. Rows
    are deduplicated on id, text and source.
    """
    word_count = regexp_count(to_valid_text("text"), lit(WORD_PATTERN)).cast("bigint")
    sizes = checkpoint(
        docs.select(
            _doc_key().alias("key"), _source_key(), word_count.alias("size")
        ).distinct()
    )
    targets, budget = _compute_source_targets(sizes, weights, budget_share, max_epochs)

    randomized = sizes.withColumn("lot", xxhash64(lit(seed), "key"))
    queued = with_running_sums(
        randomized, ["lot", "key"], {"served": col("size")}, per=["queue"]
    )
    samples = (
        join_summary(queued, targets, ["queue"])
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("served", col("epoch") * col("source_size") + col("served"))
        .where((col("size") > 0) & (col("served") - col("size") < col("target")))
        .select("key", "size", (col("served") / col("target")).alias("finish"))
    )
    doc_offsets = (
        with_running_sums(samples, ["finish", "key"], {"mixed": col("size")})
        .where(col("mixed") <= budget)
        .groupBy("key")
        .agg(sort_array(collect_list(col("mixed") - col("size"))).alias("offsets"))
    )
    offsets = coalesce("offsets", array())
    return join_summary(
        sizes.join(doc_offsets, "key", "left"), targets, ["queue"]
    ).select(
        "key",
        col("key.id").alias("doc_id"),
        "queue.source",
        "size",
        "source_size",
        "target",
        (size(offsets) * col("size")).alias("taken"),
        offsets.alias("offsets"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one document row per sample in the plan. Sort by `mix_offset` to get the mix order."""
    sampled = plan.where(col("taken") > 0).select("key", "offsets")
    sampled_docs = join_lookup(
        docs,
        _doc_key(),
        checkpoint(sampled),
        lambda lookup_row: {"mix_offset": lookup_row["offsets"]},
        "inner",
        once=True,
    )
    return sampled_docs.withColumn("mix_offset", explode("mix_offset"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return (queue, source_size, target) for each source, and the total word budget."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    valid_weights = weights.where(is_finite(weight) & (weight > 0))
    sources = checkpoint(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(_source_key()).agg(F.sum(weight).alias("weight")),
            "queue",
            "left",
        )
        .withColumn("weight", zeroifnull(weight))
    )
    # Water-filling: raise the level (words per unit of weight) until no more sources hit their cap.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        budget = budget_share * (total_words or 0)
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(cap, weight * level).alias("target")
            return sources.select("queue", "source_size", target), budget
        level = next_level


def _doc_key() -> Column:
    return document_key("doc_id", "text", "source")


def _source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("queue")
