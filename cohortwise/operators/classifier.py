"""Response prediction from baseline expression, trained on earlier studies, tested on later ones."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cohortwise.functions.arrays import densify, dot
from cohortwise.operators.layers import group_means, pool_studies
from cohortwise.operators.ordering import top_genes
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import (
    GENE,
    LABEL,
    LOG,
    NON_RESPONDER,
    RESPONDER,
    SAMPLE,
    STUDY,
)

HOLD_OUT_FROM = datetime(2025, 8, 1, tzinfo=UTC)
N_MARKERS = 40
RIDGE_PENALTY = 0.1


def split_by_load_time(
    log_expression: DataFrame, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return each study's usable samples with their label and a `held_out` flag.

    `log_expression` must have a `loaded_at` column. A study is held out if its first row was loaded
    at or after `hold_out_from`. Samples with conflicting labels are dropped, as are training
    samples whose id also occurs in a held-out study.
    """
    first_load = F.min("loaded_at").alias("first_load")
    first_loads = materialize(
        log_expression.groupBy(STUDY, SAMPLE, LABEL).agg(first_load)
    )
    consistent = (
        first_loads.groupBy(SAMPLE)
        .agg((F.min(LABEL) == F.max(LABEL)).alias("clear"))
        .where("clear")
    )
    samples = materialize(join_summary(first_loads, consistent, [SAMPLE], "left_semi"))
    splits = samples.groupBy(STUDY).agg(
        (F.min("first_load") >= hold_out_from).alias("held_out")
    )
    samples = join_summary(samples, splits, [STUDY]).drop("first_load")
    held_out = samples.where("held_out")
    training = samples.where(~col("held_out"))
    train_only = join_summary(
        training, held_out.select(SAMPLE).distinct(), [SAMPLE], "left_anti"
    )
    return held_out.unionByName(train_only)


def select_markers(train_log_expression: DataFrame, k: int = N_MARKERS) -> DataFrame:
    """Return the top `k` genes by absolute mean difference / standard error, with mean and std."""
    scaling_stats = [avg(LOG).alias("gene_mean"), stddev_pop(LOG).alias("gene_std")]
    genes = group_means(pool_studies(train_log_expression), scaling_stats).where(
        col("gene_std") > 0
    )
    inverse_size_sum = 1 / col(f"{RESPONDER}_rows") + 1 / col(f"{NON_RESPONDER}_rows")
    test_statistic = try_divide(
        "abs_mean_diff", col("gene_std") * sqrt(inverse_size_sum)
    )
    ranked = top_genes(genes.withColumn("evidence", test_statistic), "evidence", k)
    return ranked.select("gene_rank", GENE, "gap", "gene_mean", "gene_std")


def with_features(
    samples: DataFrame,
    log_expression: DataFrame,
    markers: DataFrame,
    k: int = N_MARKERS,
) -> DataFrame:
    """Add `features`, the z-scores of `k` markers, imputing missing ones with the training mean."""
    z_score = (col(LOG) - col("gene_mean")) / col("gene_std")
    sparse_features = (
        log_expression.join(broadcast(markers.where(col("gene_rank") <= k)), GENE)
        .groupBy(STUDY, SAMPLE, col("gene_rank").alias("column_no"))
        .agg(avg(z_score).alias("value"))
        .groupBy(STUDY, SAMPLE)
        .agg(collect_list(struct("column_no", "value")).alias("entries"))
    )
    features = densify(coalesce("entries", array()), lit(k)).alias("features")
    return samples.join(sparse_features, [STUDY, SAMPLE], "left").select(
        *samples.columns, features
    )


def predict_held_out(examples: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on the training samples and score the held-out ones.

    If either label is missing from the training set, no model is fitted and probabilities are 0.5.
    """
    training = examples.where(~col("held_out"))
    log_odds = lit(0.0)
    if _has_both_labels(training):
        estimator = LogisticRegression(
            regParam=RIDGE_PENALTY, standardization=False, tol=1e-4
        )
        features = array_to_vector(col("features")).alias("features")
        model = estimator.fit(training.select(features, _is_responder().alias("label")))
        log_odds = (
            dot(col("features"), lit(model.coefficients.toArray())) + model.intercept
        )
    probability = 1 / (1 + exp(-log_odds))
    predicted = when(probability >= 0.5, RESPONDER).otherwise(NON_RESPONDER)
    return examples.where("held_out").select(
        STUDY,
        SAMPLE,
        LABEL,
        probability.alias("probability"),
        predicted.alias("predicted_label"),
    )


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the exact area under the ROC curve, or None if either label is missing."""
    if not _has_both_labels(predictions):
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return evaluator.evaluate(predictions.withColumn("label", _is_responder()))


def _is_responder() -> Column:
    return (col(LABEL) == RESPONDER).cast("double")


def _has_both_labels(samples: DataFrame) -> bool:
    return bool(samples.agg(F.min(LABEL) != F.max(LABEL)).first()[0])
