"""Differential gene expression between responders and non-responders within a study."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    try_divide,
    when,
    zeroifnull,
)

from cohortwise.functions.numeric import TOLERANCE, log2p1
from cohortwise.functions.samples import is_labeled
from cohortwise.operators.layers import MART_COLUMNS, when_label
from cohortwise.operators.ordering import top_genes
from cohortwise.operators.quantiles import box_stats, flag_outliers
from cohortwise.operators.skew import (
    MAX_COLLECTED_ROWS,
    join_summary,
    apply_by_group_size,
    prefilter,
)
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import (
    BASELINE,
    GENE,
    HEATMAP_GENES,
    LABEL,
    LABELS,
    LOG,
    NON_RESPONDER,
    ON_TREATMENT,
    RESPONDER,
    SAMPLE,
    SAMPLE_KEY,
    STUDY,
)


def top_differential(mart: DataFrame, k: int = HEATMAP_GENES) -> DataFrame:
    """Return the top `k` mart rows per study, ranked by absolute mean difference."""
    return top_genes(mart, "abs_mean_diff", k).select(
        STUDY, "gene_rank", *MART_COLUMNS[1:]
    )


def restrict_to_genes(df: DataFrame, genes: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to the genes listed for each study and add `extra_cols` from `genes`.

    `genes` must be unique by study and gene. Other genes are filtered out before the shuffle.
    """
    join_keys = [STUDY, GENE]
    return join_summary(
        prefilter(df, genes, join_keys),
        genes.select(*join_keys, *extra_cols),
        join_keys,
    )


def distributions(logs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return all log expression values of ranked genes, flagging box plot outliers per label."""
    return flag_outliers(
        _ranked_gene_points(logs, ranked), [STUDY, GENE, LABEL], LOG, "is_outlier"
    )


def ranked_box_stats(logs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Compute box plot statistics per ranked gene and label, for cohorts too large to plot fully."""
    return box_stats(
        _ranked_gene_points(logs, ranked), [STUDY, GENE, "gene_rank", LABEL], col(LOG)
    )


def leave_one_out(logs: DataFrame, max_gathered: int = MAX_COLLECTED_ROWS) -> DataFrame:
    """Compute the range of each gene's leave-one-sample-out gaps and whether the sign is stable.

    Each variant subtracts one sample from the gene totals, so the cost is linear in the samples.
    Typical genes need a single shuffle; rows of skewed genes stay distributed across partitions.
    """
    gene_keys = [STUDY, GENE]
    aggs = {f"{label}_n": count(when_label(label, LOG)) for label in LABELS}
    aggs |= {
        f"{label}_sum": F.sum(zeroifnull(when_label(label, LOG))) for label in LABELS
    }

    def aggregate_by_sample(df: DataFrame) -> DataFrame:
        return df.groupBy(*gene_keys, SAMPLE).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )

    def compute_gap(get_stat: Callable[[str], Column]) -> Column:
        means = {
            label: try_divide(get_stat(f"{label}_sum"), get_stat(f"{label}_n"))
            for label in LABELS
        }
        return means[RESPONDER] - means[NON_RESPONDER]

    def compute_gap_ranges(with_totals: DataFrame) -> DataFrame:
        leave_one_out_gap = compute_gap(lambda name: col(f"all_{name}") - col(name))
        return with_totals.groupBy(*gene_keys).agg(
            F.max(compute_gap(lambda name: col(f"all_{name}"))).alias("gap"),
            count(leave_one_out_gap).alias("n_variants"),
            F.min(leave_one_out_gap).alias("min_gap"),
            F.max(leave_one_out_gap).alias("max_gap"),
        )

    def compute_with_window(df: DataFrame) -> DataFrame:
        totals = {
            f"all_{name}": F.sum(name).over(Window.partitionBy(*gene_keys))
            for name in aggs
        }
        return compute_gap_ranges(
            aggregate_by_sample(df.repartition(*gene_keys)).withColumns(totals)
        )

    def compute_with_join(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*gene_keys).agg(
            *(agg.alias(f"all_{name}") for name, agg in aggs.items())
        )
        return compute_gap_ranges(
            join_summary(aggregate_by_sample(df), totals, gene_keys)
        )

    all_positive = least("gap", "min_gap") > TOLERANCE
    all_negative = greatest("gap", "max_gap") < -TOLERANCE
    return (
        apply_by_group_size(
            logs, gene_keys, compute_with_window, compute_with_join, max_gathered
        )
        .where(col("gap").isNotNull())
        .withColumn(
            "sign_stable", (col("n_variants") > 0) & (all_positive | all_negative)
        )
    )


def paired_change(annotated: DataFrame) -> DataFrame:
    """Per study, gene and label, the mean change of the log from baseline to on-treatment.

    Only patients measured at both timepoints count, each compared with themselves.
    """

    def mean_log(timepoint: str) -> Column:
        return avg(when(col("timepoint") == timepoint, log2p1(col("expression"))))

    return (
        annotated.where(col(GENE).isNotNull() & is_labeled())
        .groupBy(STUDY, GENE, LABEL, "patient_label")
        .agg((mean_log(ON_TREATMENT) - mean_log(BASELINE)).alias("change"))
        .where(col("change").isNotNull())
        .groupBy(STUDY, GENE, LABEL)
        .agg(count("*").alias("n_patients"), avg("change").alias("mean_change"))
    )


def paired_visits(metadata: DataFrame) -> DataFrame:
    """The matrix keys of patients with an on-treatment sample; no others can show a change.

    Records sent several times would repeat all of a visit's rows alike and leave its mean as it is,
    so each visit is listed once.
    """
    patient_keys = [STUDY, "patient_label", LABEL]
    visits = metadata.select(*patient_keys, "timepoint", SAMPLE_KEY).dropna().distinct()
    return visits.join(
        visits.where(col("timepoint") == ON_TREATMENT), patient_keys, "left_semi"
    )


def rank_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify genes as entered, left or stayed between two top-k rankings, for studies in both.

    Both rankings are short, so each study's window partition has only a few dozen rows.
    """

    def prefix_columns(ranked: DataFrame, prefix: str) -> DataFrame:
        renames = {"gene_rank": f"{prefix}_rank", "abs_mean_diff": f"{prefix}_diff"}
        return ranked.select(STUDY, GENE, *renames).withColumnsRenamed(renames)

    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), [STUDY, GENE], "full"
    )
    window = Window.partitionBy(STUDY)
    has_both_lists = (count("old_rank").over(window) > 0) & (
        count("new_rank").over(window) > 0
    )
    movement = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        joined.withColumns({"movement": movement, "comparable": has_both_lists})
        .where("comparable")
        .select(STUDY, GENE, "old_rank", "new_rank", "old_diff", "new_diff", "movement")
    )


def _ranked_gene_points(logs: DataFrame, ranked: DataFrame) -> DataFrame:
    points = restrict_to_genes(logs, ranked, "gene_rank")
    return materialize(points.select(STUDY, GENE, "gene_rank", LABEL, SAMPLE, LOG))
