"""Toxicity scoring with a chain of linear classifiers.

Read et al., "Classifier chains for multi-label classification" (2011). Categories are predicted in
order, and each model takes the text features and the probabilities of the preceding categories.
Training uses out-of-fold probabilities, so later models learn weights that reflect how reliable
those inputs are on unseen text.

The chain is fitted on a sample of the labeled texts, capped by row and feature count. Feature
extraction and scoring run on the executors, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    flatten,
    greatest,
    lit,
    size,
    transform,
    xxhash64,
)

from cohortwise.llm.frames import checkpoint, use_small_batches
from cohortwise.llm.kernels.logistic import LinearModel, fit_logistic
from cohortwise.llm.text import distinct_terms, to_valid_text
from cohortwise.operators.skew import join_summary

# Word prefix lengths used as extra features, so that inflected forms share features.
STEM_LENGTHS = range(4, 7)


@dataclass(frozen=True)
class ClassifierChain:
    """One fitted model per category, in the order in which they are applied."""

    categories: Sequence[str]
    models: Sequence[LinearModel]

    def predict(self, examples: pa.ListArray) -> np.ndarray:
        """Return probabilities with one row per example and one column per category."""
        probabilities = np.empty((len(examples), 0))
        for model in self.models:
            probabilities = np.column_stack(
                [probabilities, model.predict(examples, probabilities)]
            )
        return probabilities


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_rows: int = 10_000,
    max_entries: int = 12_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Train on the documents for which `labels` has a 0 or 1 in the `categories` columns.

    Texts are sampled by hash, up to `max_rows` texts and `max_entries` total features (four bytes
    each). Texts are deduplicated to prevent leakage across folds, and conflicting labels resolve
    to 1. A null label excludes the text for that category only. A category with no positive
    examples always gets probability 0.
    """
    sample = _training_sample(
        docs, labels, categories, max_rows, max_entries, id_col, text_col
    )
    examples = sample["features"].combine_chunks()
    # Copy the small columns to free the collected Arrow batches they share with the features.
    sample = sample.drop_columns("features").take(np.arange(len(sample)))
    fold_ids = sample["digest"].to_numpy() % folds
    oof_probabilities = np.empty((len(sample), 0))
    models = []
    for i in range(len(categories)):
        targets = sample[f"label_{i}"].fill_null(-1).to_numpy()
        models.append(_fit(examples, oof_probabilities, targets, targets >= 0))
        if i < len(categories) - 1:
            probabilities = _predict_out_of_fold(
                examples, oof_probabilities, targets, fold_ids
            )
            oof_probabilities = np.column_stack([oof_probabilities, probabilities])
    pa.default_memory_pool().release_unused()
    return ClassifierChain(tuple(categories), tuple(models))


def score_documents(
    docs: DataFrame, chain: ClassifierChain, text_col: str = "text"
) -> DataFrame:
    """Add a `p_<category>` probability column for each category, preserving duplicate rows.

    Null or empty text is scored as an example with no features.
    """
    use_small_batches(docs.sparkSession)
    scores = _predict_probabilities(chain, text_col)
    return docs.withColumns(
        {f"p_{name}": scores[i] for i, name in enumerate(chain.categories)}
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that score above `threshold` in any `reject` category, preserving the schema."""
    use_small_batches(docs.sparkSession)
    scores = _predict_probabilities(chain, text_col)
    max_score = array_max(
        array(*(scores[chain.categories.index(name)] for name in reject))
    )
    return docs.where(max_score <= threshold)


def _extract_features(text: Column) -> Column:
    """Hash each distinct term, along with any stems shorter than the term itself."""

    def hash_term(term: Column) -> Column:
        stems = (F.hash(term.substr(1, length)) for length in STEM_LENGTHS)
        n_stems = greatest(F.length(term) - STEM_LENGTHS.start, lit(0))
        return F.slice(array(F.hash(term), *stems), 1, 1 + n_stems)

    return flatten(transform(distinct_terms(text), hash_term))


def _predict_probabilities(chain: ClassifierChain, text_col: str) -> Column:
    @arrow_udf("array<double>")
    def predict(examples: pa.Array) -> pa.Array:
        return pa.array(chain.predict(examples).tolist(), pa.list_(pa.float64()))

    return predict(_extract_features(to_valid_text(text_col)))


def _training_sample(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int,
    max_entries: int,
    id_col: str,
    text_col: str,
) -> pa.Table:
    """Collect (digest, features, label_0, ...) for the labeled texts with the lowest digests."""
    label_cols = [f"label_{i}" for i in range(len(categories))]
    flags = ((col(category).cast("int") > 0).cast("int") for category in categories)
    max_labels = [F.max(name).alias(name) for name in label_cols]
    doc_labels = (
        labels.select(id_col, *flags)
        .toDF("id", *label_cols)
        .groupBy("id")
        .agg(*max_labels)
    )
    text = to_valid_text(text_col)
    texts = docs.select(id_col, xxhash64(text), text).toDF("id", "digest", "text")
    sampled = checkpoint(
        join_summary(
            texts.drop("text"), doc_labels.dropna("all", subset=label_cols), ["id"]
        )
        .groupBy("digest")
        .agg(F.min("id").alias("id"), *max_labels)
        .orderBy("digest")
        .limit(max_rows)
    )
    examples = checkpoint(
        texts.join(broadcast(sampled), ["id", "digest"])
        .select("digest", _extract_features(col("text")).alias("features"), *label_cols)
        .distinct()
    )
    sizes = examples.select("digest", size("features")).toArrow().sort_by("digest")
    excess_digests = sizes["digest"].to_numpy()[
        np.cumsum(sizes[1].to_numpy()) > max_entries
    ]
    if len(excess_digests):
        examples = examples.where(col("digest") < int(excess_digests[0]))
    return examples.orderBy("digest").toArrow()


def _predict_out_of_fold(
    examples: pa.ListArray,
    inputs: np.ndarray,
    targets: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each example's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(targets))
    for fold in np.unique(fold_ids):
        in_fold = fold_ids == fold
        model = _fit(examples, inputs, targets, (targets >= 0) & ~in_fold)
        probabilities[in_fold] = model.predict(
            examples.filter(in_fold), inputs[in_fold]
        )
    return probabilities


def _fit(
    examples: pa.ListArray,
    inputs: np.ndarray,
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> LinearModel:
    train_examples = examples if train_mask.all() else examples.filter(train_mask)
    return fit_logistic(train_examples, inputs[train_mask], targets[train_mask] > 0)
