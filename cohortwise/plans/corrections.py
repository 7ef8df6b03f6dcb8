"""Update stored outputs after registry corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from cohortwise.functions.samples import is_labeled_baseline
from cohortwise.operators.admission import require_accepted
from cohortwise.operators.metadata import serialize_rules
from cohortwise.operators.skew import join_summary
from cohortwise.plans.ingestion import (
    LONG,
    METADATA,
    Ingestion,
    read_cohort_summary,
    read_output,
    record_rules,
    recorded_rules,
    write_cohort_summary,
)
from cohortwise.plans.submissions import Submissions
from cohortwise.runtime.actions import run_concurrently
from cohortwise.runtime.scratch import materialize
from cohortwise.sinks.reports import write_report
from cohortwise.vocabulary import LABEL, SAMPLE, SAMPLE_KEY, STUDY

_RECORD_KEYS = ["record_id", STUDY]
_COMPARED_COLUMNS = (SAMPLE, LABEL, "timepoint", "cohort_rows")


def apply_corrections(
    submissions: Submissions, output_dir: str, strict: bool = False
) -> DataFrame:
    """Reingest the studies whose rules differ from those recorded in `output_dir`.

    Studies that are not stored yet are also processed. Other studies' files are left untouched, and
    a study rejected under the corrected rules keeps its existing data. Reports for the processed
    studies go to `corrections/reports`; with `strict`, a rejection then raises RejectedStudies.

    Returns the records whose sample id, label, timepoint or cohort row count changed, with the
    old and new values. Rerun the job to complete an interrupted run.
    """
    spark = submissions.registry.sparkSession
    stored_rules = materialize(recorded_rules(spark, output_dir))
    unchanged_rules = stored_rules.join(
        serialize_rules(submissions.registry), [STUDY, "rules"], "left_semi"
    )
    affected_studies = (
        submissions.studies.select(STUDY)
        .distinct()
        .join(unchanged_rules, STUDY, "left_anti")
    )
    ingestion = Ingestion.validate(
        submissions.of_studies(materialize(affected_studies))
    )
    accepted_studies = ingestion.accepted

    old_records, summary, _ = run_concurrently(
        spark,
        lambda: materialize(_read_stored_records(accepted_studies, output_dir, "old")),
        lambda: materialize(read_cohort_summary(spark, output_dir)),
        partial(ingestion.report, f"{output_dir}/corrections"),
    )
    # Clear a study's recorded rules before rewriting it, so the next run retries it if interrupted.
    retained_rules = stored_rules.join(accepted_studies, STUDY, "left_anti")
    record_rules(retained_rules, output_dir)
    ingestion.replace_in(output_dir)

    changes = materialize(
        _diff_records(
            old_records, _read_stored_records(accepted_studies, output_dir, "new")
        )
    )
    counts = summary.join(accepted_studies, STUDY, "left_anti")
    counts = counts.unionByName(ingestion.counts, allowMissingColumns=True)
    run_concurrently(
        spark,
        partial(
            write_report, changes, f"{output_dir}/corrections/reports/changed_records"
        ),
        partial(write_cohort_summary, counts, output_dir),
    )
    record_rules(retained_rules.unionByName(ingestion.rules), output_dir)
    if strict:
        require_accepted(ingestion.outcomes)
    return changes


def _read_stored_records(
    studies: DataFrame, output_dir: str, version: str
) -> DataFrame:
    """Read the given studies' records, with the compared columns in a struct named by `version`."""
    metadata, long_df = (
        read_output(studies.sparkSession, output_dir, name).join(
            studies, STUDY, "left_semi"
        )
        for name in (METADATA, LONG)
    )
    join_keys = [STUDY, SAMPLE_KEY]
    value_counts = long_df.groupBy(*join_keys).agg(
        count("expression").alias("n_values")
    )
    cohort_rows = zeroifnull(when(is_labeled_baseline(), col("n_values")))
    records = join_summary(metadata, value_counts, join_keys, "left").withColumn(
        "cohort_rows", cohort_rows
    )
    return records.select(*_RECORD_KEYS, struct(*_COMPARED_COLUMNS).alias(version))


def _diff_records(old_records: DataFrame, new_records: DataFrame) -> DataFrame:
    defaults = struct(*(lit(value) for value in (None, None, None, 0)))
    old_values = coalesce("old", defaults.cast(old_records.schema["old"].dataType))
    versions = ("old", "new")
    diff_columns = (
        col(version)[name].alias(f"{version}_{name}")
        for name in _COMPARED_COLUMNS
        for version in versions
    )
    joined = new_records.join(old_records, _RECORD_KEYS, "left").withColumn(
        "old", old_values
    )
    return joined.where(col("old") != col("new")).select(*_RECORD_KEYS, *diff_columns)
