"""Tests for toxicity classification. The offensive words defined here are synthetic nonsense."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, xxhash64

from cohortwise.llm import toxicity
from cohortwise.llm.kernels.logistic import fit_logistic
from cohortwise.llm.tables import Corpus
from cohortwise.llm.toxicity import drop_toxic, fit_chain, score_documents
from tests.llm import corpora

CATEGORIES = ("insult", "threat", "severe")
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"
INSULTS = corpora.random_words(1, 12)
THREATS = corpora.random_words(2, 12)
NEUTRAL = corpora.random_words(3, 400)


def make_labeled_examples(count):
    """Yield (document, labels) pairs. Severe (insult and threat) is labeled only for the first 50."""
    rng = random.Random(8)
    for doc_id in range(count):
        insult = rng.random() < 0.5
        threat = rng.random() < 0.5
        words = rng.choices(NEUTRAL, k=30) + [rng.choice(INSULTS)] * insult
        words += [rng.choice(THREATS) + rng.choice(NEUTRAL)] * threat
        severe = int(insult and threat) if doc_id < 50 else None
        yield (doc_id, " ".join(words)), (doc_id, int(insult), int(threat), severe)


@pytest.fixture(scope="module")
def training(spark):
    docs, labels = zip(*make_labeled_examples(900))
    docs += ((None, "no id"), (900, None), docs[0])
    labels += ((None, 1, 1, 1), (900, 0, None, 0), (5000, 1, 1, 1), labels[0])
    return corpora.make_df(spark, docs), corpora.make_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def chain(training):
    return fit_chain(*map(corpora.with_clashing_columns, training), CATEGORIES)


def test_sparsely_labeled_category_is_learned_from_earlier_categories(spark, chain):
    docs, labels = zip(*list(make_labeled_examples(1200))[900:])
    rows = sorted(score_documents(corpora.make_df(spark, docs), chain).collect())
    predicted = [
        (row.p_insult > 0.5, row.p_threat > 0.5, row.p_severe > 0.5) for row in rows
    ]
    assert predicted == [
        (insult, threat, insult and threat) for _, insult, threat, _ in labels
    ]
    assert (chain.models[2].input_weights[:2] > 2).all()


def test_downstream_models_receive_only_out_of_fold_predictions(training, monkeypatch):
    class MemorizingModel:
        def __init__(self, features, inputs, labels):
            self.seen = {tuple(row) for row in features.to_pylist()}
            captured_inputs.append(inputs)

        def predict(self, features, inputs):
            return [
                1.0 if tuple(row) in self.seen else 0.25 for row in features.to_pylist()
            ]

    captured_inputs = []
    monkeypatch.setattr(toxicity, "fit_logistic", MemorizingModel)
    fitted_chain = fit_chain(
        *training, CATEGORIES[:2], max_rows=300, max_entries=12_000
    )
    assert captured_inputs[-1].shape[1] == 1 and (captured_inputs[-1] == 0.25).all()
    assert 11_800 < sum(map(len, fitted_chain.models[0].seen)) <= 12_000


def test_drops_rows_only_for_rejected_categories(spark, chain):
    long_text = " ".join(NEUTRAL * 200)
    clean_rows = [
        *enumerate([*corpora.EDGE_CASE_TEXTS, long_text, THREATS[0]]),
        (3, "one"),
        (None, "no id"),
    ]
    toxic_rows = [(50, f"{long_text} ({INSULTS[0].upper()}!)"), (None, INSULTS[1])]
    docs = corpora.with_clashing_columns(
        corpora.make_df(spark, clean_rows + toxic_rows)
    )
    result = drop_toxic(docs, chain, ["insult", "severe"]).collect()
    assert corpora.row_multiset(result, "doc_id", "text") == corpora.row_multiset(
        clean_rows, 0, 1
    )
    assert corpora.preserves_colliding_columns(result)


def test_short_text_is_not_classified_toxic_by_length_alone():
    """Toxic words also occur by chance in long clean texts, so length gets a negative weight."""
    rng = np.random.default_rng(4)
    is_toxic = rng.random(1500) < 0.15
    features = [
        [
            *rng.integers(0, 20_000, rng.integers(150, 2000)),
            *rng.integers(0, 20, 4 * toxic),
        ]
        for toxic in is_toxic
    ]
    model = fit_logistic(pa.array(features), np.empty((len(features), 0)), is_toxic)
    p_empty, p_short, p_offensive = model.predict(
        pa.array([[], [500, 501], [1, 2, 3, 4]]), np.empty((3, 0))
    )
    assert model.input_weights[0] < 0 and max(p_empty, p_short) < 0.5 < p_offensive


def test_scores_are_zero_without_training_labels(spark):
    docs = corpora.documents(spark, INSULTS)
    untrained_chain = fit_chain(
        docs, corpora.make_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert {
        row.p_severe for row in score_documents(docs, untrained_chain).collect()
    } == {0}


def test_held_out_accuracy_on_supplied_labels(spark, data_dir):
    corpus = Corpus(spark, str(data_dir / "sf0.1"))
    labeled_df = corpus.documents.join(corpus.labels, "doc_id").repartition(8)
    is_held_out = xxhash64("text") % 3 == 0
    fitted_chain = fit_chain(
        labeled_df.where(~is_held_out), corpus.labels, ("quality", "toxic")
    )
    scored_df = score_documents(labeled_df.where(is_held_out), fitted_chain)
    confusion_matrix = corpora.row_multiset(
        scored_df.select("toxic", col("p_toxic") > 0.5).collect(), 0, 1
    )
    tp = confusion_matrix[1, True]
    fn = confusion_matrix[1, False]
    fp = confusion_matrix[0, True]
    # The labels are noisy: about 6% of the texts labeled toxic contain no offensive words.
    assert tp >= 0.9 * (tp + fn) > 100 and fp <= 0.02 * tp
