"""Multi-study ingestion that can resume after an interruption at any point."""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from cohortwise.operators.admission import is_accepted
from cohortwise.plans.ingestion import (
    COHORT,
    COHORT_SUMMARY,
    COHORT_SUMMARY_SCHEMA,
    LONG,
    METADATA,
    OUTPUTS,
    QC,
    Ingestion,
)
from cohortwise.plans.submissions import Submissions
from cohortwise.runtime.actions import run_concurrently
from cohortwise.runtime.paths import SharedPath
from cohortwise.runtime.scratch import materialize
from cohortwise.runtime.session import use_concurrent_writers
from cohortwise.vocabulary import STUDY

N_WAVES = 8
# Overwriting a study costs several times the initial write, so limit rework after an interruption.
STUDIES_PER_WAVE = 8192


def resume(
    submissions: Submissions, output_dir: str, n_waves: int = N_WAVES
) -> Ingestion:
    """Write the reports and every accepted study that is not yet complete in `output_dir`.

    Completed studies are skipped. Partial output from an interrupted run on the same submissions
    is overwritten.
    """
    ingestion = Ingestion.validate(submissions)
    for name in OUTPUTS:
        SharedPath(ingestion.spark, f"{output_dir}/{name}").make_folder()

    def write_waves() -> None:
        for step in remaining_steps(ingestion, output_dir, n_waves):
            step()

    run_concurrently(
        ingestion.spark, write_waves, partial(ingestion.report, output_dir)
    )
    ingestion.conclude(output_dir, completed_studies(ingestion.spark, output_dir))
    return ingestion


def remaining_steps(
    ingestion: Ingestion, output_dir: str, n_waves: int = N_WAVES
) -> list[Callable[[], None]]:
    """Return the pending write steps in execution order.

    Studies are written in batches (waves), so an interruption loses at most one wave of work.
    `n_waves` is increased if needed to keep wave sizes near STUDIES_PER_WAVE. A wave is added to
    the ledger only after all four of its outputs are committed. Pending sheets are melted once,
    up front, and each wave reads only its own records, columns and cells.
    """
    spark = ingestion.spark
    completed = completed_studies(spark, output_dir)
    pending = materialize(
        ingestion.outcomes.where(is_accepted()).join(completed, STUDY, "left_anti")
    )
    n_waves = max(n_waves, math.ceil(pending.count() / STUDIES_PER_WAVE))
    wave_expr = pmod(xxhash64(STUDY), lit(n_waves))
    submissions = ingestion.submissions.of_studies(pending)
    input_dfs = (
        submissions.parsed,
        submissions.segments,
        Ingestion(submissions, pending).cells,
    )
    with use_concurrent_writers(spark, n_waves):
        write_tasks = (
            partial(materialize, df.withColumn("wave", wave_expr), "wave")
            for df in input_dfs
        )
        partitioned_dfs = run_concurrently(spark, *write_tasks)
    steps = []
    for wave_id in sorted(pending.agg(collect_set(wave_expr)).first()[0]):
        parsed, segments, cells = (
            df.where(df.wave == wave_id).drop("wave") for df in partitioned_dfs
        )
        wave_submissions = replace(submissions, parsed=parsed, segments=segments)
        wave = Ingestion(wave_submissions, pending.where(wave_expr == wave_id), cells)
        steps.append(
            partial(wave.write, output_dir, (METADATA, LONG), keep_other_studies=True)
        )
        steps.append(partial(_mark_wave_complete, wave, output_dir))
    return steps


def completed_studies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ledger of completed studies and their cohort sizes."""
    SharedPath(spark, _ledger_path(output_dir)).make_folder()
    return spark.read.schema(COHORT_SUMMARY_SCHEMA).parquet(_ledger_path(output_dir))


def _mark_wave_complete(wave: Ingestion, output_dir: str) -> None:
    wave.write(output_dir, (COHORT, QC), keep_other_studies=True)
    wave.counts.select(STUDY, *COHORT_SUMMARY).write.mode("append").parquet(
        _ledger_path(output_dir)
    )


def _ledger_path(output_dir: str) -> str:
    return f"{output_dir}/completed_studies"
