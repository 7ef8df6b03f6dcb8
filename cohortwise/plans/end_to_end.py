"""Run the full pipeline, from a directory of study files to the analysis tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from cohortwise.operators.admission import require_accepted
from cohortwise.operators.differential import top_differential
from cohortwise.plans.analysis import export_candidates, export_heatmaps, export_pca
from cohortwise.plans.ingestion import COHORT, ingest_folder
from cohortwise.plans.warehouse import STAGED_VIEW, DataTestFailure, Warehouse
from cohortwise.runtime.actions import persisted, run_concurrently

log = logging.getLogger(__name__)


def run_all(
    registry: DataFrame, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest, model, test and analyze the data, and return each study's top differential genes.

    The stages write `ingested`, `warehouse` and `analysis` under `output_dir`. Each reads only the
    previous stage's output, so it can be rerun independently. Data test failures are reported but
    do not block the analyses, which exclude the failing rows. With `strict`, a rejected study
    raises RejectedStudies after all stages have run on the accepted studies.
    """
    spark = registry.sparkSession
    ingestion = ingest_folder(registry, input_dir, f"{output_dir}/ingested")
    warehouse = Warehouse(spark, f"{output_dir}/warehouse").build(
        f"{output_dir}/ingested/{COHORT}"
    )
    analyses = (export_pca, export_heatmaps, export_candidates)
    # Cache the staged view so the many test and analysis scans do not reopen every study's files.
    with persisted(warehouse.view(STAGED_VIEW)) as staged_df:
        staged_df.count()
        run_concurrently(
            spark,
            partial(_warn_of_failing_tests, warehouse),
            *(
                partial(analysis, warehouse, f"{output_dir}/analysis")
                for analysis in analyses
            ),
        )
    if strict:
        require_accepted(ingestion.outcomes)
    return top_differential(warehouse.mart())


def _warn_of_failing_tests(warehouse: Warehouse) -> None:
    try:
        warehouse.require_passing_tests()
    except DataTestFailure as error:
        log.warning("Data tests failed: %s", error)
