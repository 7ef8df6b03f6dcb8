"""Cross-study analyses: pooled ranking, consensus, coverage and sample overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    lit,
    nullif,
    stddev_pop,
    try_divide,
    when,
)

from cohortwise.functions.numeric import TOLERANCE, round_score, is_finite
from cohortwise.operators.components import connected_components
from cohortwise.operators.layers import (
    MART_COLUMNS,
    group_means,
    pool_studies,
    when_label,
)
from cohortwise.operators.ordering import gene_order, number_rows, top_genes
from cohortwise.operators.quantiles import exact_quantiles
from cohortwise.operators.skew import join_summary, repartition_by_keys
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import GENE, HEATMAP_GENES, LABEL, LABELS, LOG, SAMPLE, STUDY

MIN_SHARED_GENES = 3


def pooled_ranking(logs: DataFrame) -> DataFrame:
    """Rank all genes by absolute mean difference, pooling the rows of all studies."""
    label_stats = (
        repartition_by_keys(pool_studies(logs), GENE, SAMPLE)
        .groupBy(STUDY, GENE, LABEL)
        .agg(count_distinct(SAMPLE).alias("n_samples"), avg(LOG).alias(LOG))
    )
    sample_counts = {
        f"{label}_samples": F.sum(when_label(label, "n_samples")) for label in LABELS
    }
    means = group_means(
        label_stats, [count.alias(name) for name, count in sample_counts.items()]
    )
    ranked = number_rows(means, [STUDY], gene_order("abs_mean_diff"), "gene_rank")
    return ranked.select(GENE, "gene_rank", *sample_counts, *MART_COLUMNS[2:])


def gene_consensus(logs: DataFrame, k: int = HEATMAP_GENES) -> DataFrame:
    """Count studies where each gene is higher, lower or top `k`, with its mean and median gap."""
    gaps = materialize(group_means(logs).select(STUDY, GENE, "gap", "abs_mean_diff"))
    gap = col("gap")
    gene_stats = gaps.groupBy(GENE).agg(
        F.count("*").alias("n_studies"),
        count_if(round_score(gap) > 0).alias("n_higher"),
        count_if(round_score(gap) < 0).alias("n_lower"),
        avg(gap).alias("mean_gap"),
    )
    medians = exact_quantiles(gaps, [GENE], gap, {"median_gap": 0.5})
    top_counts = (
        top_genes(gaps, "abs_mean_diff", k)
        .groupBy(GENE)
        .agg(F.count("*").alias("n_top"))
    )
    n_top = coalesce("n_top", lit(0)).alias(f"n_top{k}")
    return (
        gene_stats.join(medians, GENE)
        .join(top_counts, GENE, "left")
        .select(
            GENE, "n_studies", "n_higher", "n_lower", n_top, "mean_gap", "median_gap"
        )
    )


def replication_scores(logs: DataFrame) -> DataFrame:
    """Correlate each study's gene gaps with the mean gaps of the other studies.

    The leave-one-out mean subtracts the study's gap from the gene total, avoiding a pairwise join.
    """
    gaps = group_means(logs).select(STUDY, GENE, "gap")
    totals = gaps.groupBy(GENE).agg(
        F.sum("gap").alias("total"), F.count("*").alias("n_studies")
    )
    gap_pairs = join_summary(gaps, totals, [GENE]).select(
        STUDY,
        when(col("n_studies") > 1, col("gap")).alias("own"),
        try_divide(col("total") - col("gap"), col("n_studies") - 1).alias("others"),
    )

    def has_variation(column: str) -> Column:
        return F.max(column) - F.min(column) >= TOLERANCE

    n_shared = F.count("own")
    pearson = try_divide(
        covar_pop("own", "others"), stddev_pop("own") * stddev_pop("others")
    )
    is_defined = (
        (n_shared >= MIN_SHARED_GENES) & has_variation("own") & has_variation("others")
    )
    return gap_pairs.groupBy(STUDY).agg(
        n_shared.alias("shared_genes"), when(is_defined, pearson).alias("correlation")
    )


def coverage(staged: DataFrame) -> DataFrame:
    """Count each gene's studies and its measured, detected (above 0) and missing samples."""
    valid_rows = staged.where(col(STUDY).isNotNull() & is_finite(col("expression")))
    sample_counts = valid_rows.groupBy(STUDY).agg(
        count_distinct(SAMPLE).alias("n_samples")
    )
    per_study = (
        valid_rows.groupBy(STUDY, GENE, SAMPLE)
        .agg(bool_or(col("expression") > 0).alias("is_detected"))
        .groupBy(STUDY, GENE)
        .agg(F.count("*").alias("measured"), count_if("is_detected").alias("detected"))
    )
    per_gene = (
        join_summary(per_study, sample_counts, [STUDY])
        .groupBy(GENE)
        .agg(
            F.count("*").alias("n_studies"),
            F.sum("measured").alias("measured_samples"),
            F.sum("detected").alias("detected_samples"),
            F.sum(col("n_samples") - col("measured")).alias("missing_samples"),
        )
    )
    total_samples = sample_counts.agg(F.sum("n_samples")).scalar()
    return per_gene.withColumn("coverage", col("measured_samples") / total_samples)


def group_linked_studies(cohort: DataFrame) -> DataFrame:
    """Group studies that share samples, directly or transitively.

    Each study gets an edge only to the first study containing the same sample. This yields the same
    connected components as linking every pair, with one edge per study and sample.
    """
    memberships = cohort.select(
        STUDY, nullif(col(SAMPLE), lit("")).alias(SAMPLE)
    ).distinct()
    sample_stats = memberships.groupBy(SAMPLE).agg(
        F.min(STUDY).alias("first_holder"), F.count("*").alias("n_holders")
    )
    edges = materialize(
        join_summary(memberships, sample_stats, [SAMPLE], "left")
        .groupBy(STUDY, "first_holder")
        .agg(count_if(col("n_holders") > 1).alias("shared"))
    )
    components = connected_components(edges.select(STUDY, "first_holder")).toDF(
        STUDY, "group_id"
    )
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return (
        edges.groupBy(STUDY)
        .agg(F.sum("shared").alias("shared_samples"))
        .join(join_summary(components, component_sizes, ["group_id"]), STUDY, "left")
        .select(
            STUDY,
            coalesce("group_id", STUDY).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            "shared_samples",
        )
    )
