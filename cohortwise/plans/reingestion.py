"""Merge new study releases into the cohort store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from cohortwise.operators.counts import size_count_inputs, aggregate_counts
from cohortwise.plans.ingestion import Ingestion
from cohortwise.runtime.scratch import materialize
from cohortwise.sinks.cohort_store import CohortStore
from cohortwise.vocabulary import STUDY


def replace_studies(store: CohortStore, ingestion: Ingestion) -> DataFrame:
    """Overwrite each accepted study, even if its new cohort is empty, and report on every study.

    A rejected release leaves the study's stored rows unchanged. The before and after counts are
    both read from the store.
    """
    counts_before = materialize(
        store.read().groupBy(STUDY).agg(count("*").alias("rows_before"))
    )
    new_cohort = materialize(ingestion.cohort)
    empty_studies = ingestion.accepted.join(
        new_cohort.select(STUDY).distinct(), STUDY, "left_anti"
    )
    store.replace(new_cohort, materialize(empty_studies))

    release_counts = ingestion.accepted.withColumn("releases", lit(1))
    action = (
        when(col("releases") == 0, "kept")
        .when(col("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    return aggregate_counts(
        counts_before, release_counts, size_count_inputs(store.read())
    ).select(
        STUDY,
        action.alias("action"),
        "rows_before",
        col("baseline_rows").alias("rows_after"),
        col("baseline_samples").alias("samples_after"),
        col("baseline_genes").alias("genes_after"),
    )
