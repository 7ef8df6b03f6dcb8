"""Information-theoretic PII sanitization using only Spark expressions.

Masking an address is not enough if nearby words identify its owner. Following Sánchez, Batet
and Viejo, "Minimizing the disclosure risk of semantic correlations in document sanitization"
(2013), a term t discloses this fraction of the information in a protected entity c:

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Each p is the fraction of all documents that contain c, t, or both. The disclosure ratio is 1 if t
never occurs without c, and 0 if the two are independent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    repeat,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
)

from cohortwise.llm import text as T
from cohortwise.llm.frames import join_lookup, checkpoint
from cohortwise.llm.identifiers import IDENTIFIERS, Identifier, identifier_spans
from cohortwise.operators.skew import join_summary

REVEALING_TERM = "term"
SPANS_SCHEMA = "array<struct<start:int, end:int, kind:string, replacement:string>>"


def truncate(term: Column) -> Column:
    """Generalize a term to its first three characters plus `*`, like a postal code prefix.

    Returns null for terms of four characters or fewer.
    """
    return when(length(term) > 4, concat(left(term, lit(3)), lit("*")))


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration for which entities to redact and how strictly.

    identifiers: the entity types to protect.
    max_disclosure: the disclosure ratio above which a term is considered revealing.
    min_texts: the minimum number of distinct texts in which a term and an entity must co-occur.
        With a minimum of one, every rare word would appear to reveal the entities in its text.
    generalize: maps a lowercase term to a broader one, or to null if there is none.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    max_disclosure: float = 0.9
    min_texts: int = 2
    generalize: Callable[[Column], Column] = truncate


def sanitize(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy(), text_col: str = "text"
) -> DataFrame:
    """Redact PII from each row's text and record the replacements in a `pii_spans` column.

    An identifier is replaced with a placeholder for its kind, such as `[EMAIL]`. A revealing term
    is replaced in every text that contains its entity: with its generalization if that is within
    the disclosure threshold, otherwise with `[TERM]`. Spans use code point offsets into the
    original text and are ordered by kind, then start.

    Texts without an identifier, including null and empty ones, pass through unchanged with no spans
    and are never shuffled. Identical texts get identical results regardless of id, and duplicate
    rows are preserved.
    """
    text = T.to_valid_text(text_col)
    may_have_pii = T.bind(
        text, lambda t: reduce(or_, (i.may_be_in(t) for i in policy.identifiers))
    )
    candidates = docs.where(may_have_pii)
    revealing_terms = _find_revealing_terms(
        docs, _extract_entity_contexts(candidates, text, policy), text, policy
    )

    def build_span_columns(lookup_row: Column) -> dict[str, Column]:
        return {
            "pii_spans": T.bind(
                text, lambda t: _find_pii_spans(t, lookup_row["replacements"], policy)
            )
        }

    pii_spans = col("pii_spans")
    redacted_text = T.replace_spans(text, pii_spans, lambda span: span["replacement"])
    sanitized = join_lookup(
        candidates, T.content_digest(text), revealing_terms, build_span_columns
    ).withColumn(
        text_col, when(size(pii_spans) > 0, redacted_text).otherwise(col(text_col))
    )
    return sanitized.union(
        docs.where(~may_have_pii).withColumn("pii_spans", array().cast(SPANS_SCHEMA))
    )


def _extract_entity_contexts(
    candidates: DataFrame, text: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return (key, entities, terms, copies) for each distinct text that contains an entity."""

    def to_entity_key(span: Column) -> Column:
        return concat_ws(":", span["kind"], lower(span["value"]))

    def build_context(full_text: Column, spans: Column) -> Column:
        terms = transform(
            T.find_matches(_mask_spans(full_text, spans), T.TERM_PATTERN),
            lambda term: lower(term),
        )
        context = struct(
            array_distinct(transform(spans, to_entity_key)).alias("entities"),
            array_distinct(terms).alias("terms"),
        )
        return when(size(spans) > 0, array(context))

    context_array = T.bind(
        text,
        lambda t: T.bind(
            identifier_spans(t, policy.identifiers), lambda s: build_context(t, s)
        ),
    )
    contexts = candidates.select(
        T.content_digest(text).alias("key"), inline(context_array)
    )
    return checkpoint(
        contexts.groupBy("key", "entities", "terms").agg(count("*").alias("copies"))
    )


def _find_revealing_terms(
    docs: DataFrame, contexts: DataFrame, text: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return (key, replacements), a term-to-replacement map for each text with revealing terms."""
    n_docs = docs.count()
    broader_term = policy.generalize(col("term")).alias("broader")
    terms = docs.select(explode(T.distinct_terms(text)).alias("term"))
    vocabulary = checkpoint(terms.groupBy("term").agg(count("*").alias("term_docs")))
    entity_mentions = contexts.select(
        "key", "copies", explode("entities").alias("entity")
    )
    frequent_entities = checkpoint(
        entity_mentions.groupBy("entity")
        .agg(F.sum("copies").alias("entity_docs"), count("*").alias("texts"))
        .where(col("texts") >= policy.min_texts)
        .drop("texts")
    )
    text_entities = join_summary(
        entity_mentions, frequent_entities, ["entity"], "left_semi"
    )
    text_entities = checkpoint(
        text_entities.groupBy("key").agg(collect_list("entity").alias("entities"))
    )
    cooccurrences = checkpoint(
        join_summary(contexts.drop("entities"), text_entities, ["key"])
        .select("key", "copies", "terms", explode("entities").alias("entity"))
        .select("key", "copies", "entity", explode("terms").alias("term"))
    )

    def sum_by(
        df: DataFrame, keys: list[str | Column], count_col: str, output_col: str
    ) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(count_col).alias(output_col))

    def is_revealing(joint_count_col: str, term_count_col: str) -> Column:
        information_content = log(lit(n_docs) / col("entity_docs"))
        pmi = log(col(joint_count_col) / col(term_count_col)) + information_content
        return try_divide(pmi, information_content) > policy.max_disclosure

    pairs = (
        cooccurrences.groupBy("entity", "term")
        .agg(F.sum("copies").alias("together"), count("*").alias("texts"))
        .where(col("texts") >= policy.min_texts)
    )
    pairs = join_summary(pairs, frequent_entities, ["entity"])
    revealing_pairs = join_summary(pairs, vocabulary, ["term"]).where(
        is_revealing("together", "term_docs")
    )

    # A generalized term's count is the sum of the counts of the terms it covers.
    broader_counts = sum_by(vocabulary, [broader_term], "term_docs", "broader_docs")
    broader_joint_counts = sum_by(
        cooccurrences, ["entity", broader_term], "copies", "broader_together"
    )
    revealing_pairs = join_summary(
        revealing_pairs.select("*", broader_term), broader_counts, ["broader"], "left"
    )
    revealing_pairs = join_summary(
        revealing_pairs, broader_joint_counts, ["entity", "broader"], "left"
    )
    must_redact = coalesce(is_revealing("broader_together", "broader_docs"), lit(True))
    redaction_flags = revealing_pairs.select(
        "entity", "term", must_redact.alias("must_go")
    )

    replacement = when(col("must_go"), _placeholder(lit(REVEALING_TERM))).otherwise(
        broader_term
    )
    return checkpoint(
        join_summary(cooccurrences, redaction_flags, ["entity", "term"])
        .groupBy("key", "term")
        .agg(bool_or("must_go").alias("must_go"))
        .groupBy("key")
        .agg(map_from_entries(collect_list(struct("term", replacement))))
        .toDF("key", "replacements")
    )


def _find_pii_spans(
    text: Column, replacements: Column, policy: RedactionPolicy
) -> Column:
    """Return a text's identifier spans, followed by the spans of the terms in `replacements`."""

    def build_span(span: Column, kind: Column, replacement: Column) -> Column:
        return struct(span["start"], span["end"], kind, replacement)

    def add_term_spans(entity_spans: Column) -> Column:
        placeholder_spans = transform(
            entity_spans,
            lambda span: build_span(span, span["kind"], _placeholder(span["kind"])),
        )
        term_spans = transform(
            T.find_spans(_mask_spans(text, entity_spans), T.TERM_PATTERN),
            lambda span: build_span(
                span,
                lit(REVEALING_TERM),
                try_element_at(replacements, lower(span["value"])),
            ),
        )
        revealing_spans = F.filter(
            term_spans.cast(SPANS_SCHEMA), lambda span: span["replacement"].isNotNull()
        )
        return concat(
            placeholder_spans.cast(SPANS_SCHEMA),
            when(replacements.isNotNull(), revealing_spans).otherwise(array()),
        )

    return T.bind(identifier_spans(text, policy.identifiers), add_term_spans)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with spaces, preserving the text's length."""
    return T.replace_spans(
        text, spans, lambda span: repeat(lit(" "), span["end"] - span["start"])
    )


def _placeholder(kind: Column) -> Column:
    return concat(lit("["), upper(kind), lit("]"))
