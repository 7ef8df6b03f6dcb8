"""Compare responders with non-responders across gene-expression studies."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise import schemas
from cohortwise.operators.admission import RejectedStudies, require_accepted
from cohortwise.operators.metadata import fill_layout_defaults
from cohortwise.plans import (
    analysis,
    corrections,
    end_to_end,
    ingestion,
    reingestion,
    resumable,
)
from cohortwise.plans.running_stats import RunningStats
from cohortwise.plans.submissions import Submissions
from cohortwise.plans.warehouse import DataTestFailure, MissingLayerError, Warehouse
from cohortwise.queries.catalog import named_queries
from cohortwise.runtime.session import build_session
from cohortwise.sinks.cohort_store import CohortStore
from cohortwise.sources.registry import read_registry
from cohortwise.sources.tables import Tables, read_cohort
from cohortwise.sources.watching import watch_table
from cohortwise.streaming.aggregates import DailyQuality, LiveMart
from cohortwise.streaming.cohort import LiveCohort
from cohortwise.streaming.key_matching import KeyMatches
from cohortwise.streaming.samples import LatestSamples
from cohortwise.streaming.workbooks import WorkbookIntake
from cohortwise.vocabulary import (
    CANDIDATE_GENES,
    HEATMAP_GENES,
    PCA_GENES,
    DEFAULT_LAYOUT,
    Layout,
)

log = logging.getLogger(__name__)

_COMMANDS: list[Callable[..., None]] = []
_ARGPARSE_KWARGS_BY_TYPE = {bool: {"action": "store_true"}, int: {"type": int}}
_HELP = {
    "registry": "study registry: a .yml or .json file, or Parquet",
    "input_dir": "folder of <study>_family.soft[.gz] and <study>_matrix.xlsx files",
    "tables_dir": "folder of input tables, each stored as <name>.parquet",
    "cohort_dir": "long cohort as Parquet",
    "warehouse_dir": "folder of the model layers",
    "models_dir": "folder of the PCA models",
    "output_dir": "folder to write to",
    "inbox_dir": "folder to watch for Parquet files",
    "sheets_inbox_dir": "folder to watch for Parquet files of sheet headers",
    "load_id": "name of this load; a name is merged only once",
    "name": "one of: " + ", ".join(named_queries()),
    "genes": "number of genes per study (default: %(default)s)",
    "sheet": "expression sheet of entries that name none (default: %(default)s)",
    "gene_header": "gene id column of entries that name none (default: %(default)s)",
    "patient_field": "patient attribute of entries that name none (default: %(default)s)",
    "strict": "exit with status 1 if any study is rejected, after the others are written",
    "waves": "number of separately committed waves (default: %(default)s)",
    "every": "keep running at this interval, such as '5 minutes' (default: catch up and stop)",
    "save_to": "write all rows there as Parquet instead of showing the first few",
}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand; its parameters after `spark` become CLI arguments."""
    _COMMANDS.append(function)
    return function


@command
def run(spark, registry, input_dir, output_dir, strict=False):
    """Ingest study files, build and test the models, and write the analyses."""
    _show_or_save(
        end_to_end.run_all(
            read_registry(spark, registry), input_dir, output_dir, strict
        )
    )


@command
def ingest_files(
    spark,
    registry,
    input_dir,
    output_dir,
    sheet=DEFAULT_LAYOUT.sheet_name,
    gene_header=DEFAULT_LAYOUT.gene_column,
    patient_field=DEFAULT_LAYOUT.patient_field,
    strict=False,
):
    """Ingest series files and workbooks."""
    rules = fill_layout_defaults(
        read_registry(spark, registry), Layout(sheet, gene_header, patient_field)
    )
    _check_outcomes(
        ingestion.ingest_folder(rules, input_dir, output_dir).summary(), strict
    )


@command
def ingest_tables(spark, tables_dir, output_dir, strict=False):
    """Ingest extracted records and sheets."""
    _check_outcomes(
        ingestion.ingest(_load_submissions(spark, tables_dir), output_dir).summary(),
        strict,
    )


@command
def ingest_resumably(
    spark, tables_dir, output_dir, waves=resumable.N_WAVES, strict=False
):
    """Ingest extracted records and sheets, skipping completed studies."""
    _check_outcomes(
        resumable.resume(
            _load_submissions(spark, tables_dir), output_dir, waves
        ).outcomes,
        strict,
    )


@command
def apply_corrections(spark, registry, tables_dir, output_dir, strict=False):
    """Re-ingest studies whose rules changed in a corrected registry, and list the changes."""
    tables = Tables(spark, tables_dir)
    rules = read_registry(spark, registry)
    submissions = Submissions.from_rows(
        rules, tables.phenotypes, tables.sheets, tables.matrix_rows
    )
    _show_or_save(corrections.apply_corrections(submissions, output_dir, strict))


@command
def replace_studies(spark, tables_dir, cohort_dir, strict=False):
    """Replace studies with their new releases in a cohort partitioned by study."""
    validated = ingestion.Ingestion.validate(_load_submissions(spark, tables_dir))
    _show_or_save(
        reingestion.replace_studies(CohortStore(spark, cohort_dir), validated)
    )
    if strict:
        require_accepted(validated.outcomes)


@command
def build_models(spark, cohort_dir, warehouse_dir):
    """Publish the views over a cohort and materialize the mart."""
    Warehouse(spark, warehouse_dir).build(cohort_dir)


@command
def test_models(spark, warehouse_dir):
    """Run the data tests; the exit status is 1 if any fails."""
    Warehouse(spark, warehouse_dir).require_passing_tests()


@command
def pca(spark, warehouse_dir, output_dir, genes=PCA_GENES):
    """Write each study's PCA coordinates and explained variance."""
    analysis.export_pca(Warehouse(spark, warehouse_dir), output_dir, genes)


@command
def pooled_pca(spark, warehouse_dir, output_dir, genes=PCA_GENES):
    """Write a single PCA pooled across all studies."""
    analysis.export_pooled_pca(Warehouse(spark, warehouse_dir), output_dir, genes)


@command
def heatmaps(spark, warehouse_dir, output_dir, genes=HEATMAP_GENES):
    """Write each study's heatmap matrix of its most differentially expressed genes."""
    analysis.export_heatmaps(Warehouse(spark, warehouse_dir), output_dir, genes)


@command
def candidates(spark, warehouse_dir, output_dir, genes=CANDIDATE_GENES):
    """Write each study's top candidate genes and their box plot data."""
    analysis.export_candidates(Warehouse(spark, warehouse_dir), output_dir, genes)


@command
def matrices(spark, warehouse_dir, output_dir):
    """Write each study's full sample-by-gene matrix and its gene order."""
    analysis.export_dense_matrices(Warehouse(spark, warehouse_dir), output_dir)


@command
def fit_pca(spark, warehouse_dir, models_dir, genes=PCA_GENES):
    """Fit and save each study's baseline PCA model."""
    analysis.store_pca_models(Warehouse(spark, warehouse_dir), models_dir, genes)


@command
def project(spark, cohort_dir, models_dir, save_to=None):
    """Place on-treatment samples by stored PCA models."""
    _show_or_save(
        analysis.score_timepoint(read_cohort(spark, cohort_dir), models_dir), save_to
    )


@command
def explore(spark, cohort_dir, output_dir):
    """Write counts, sample summaries, variable genes and a PCA of a cohort as stored."""
    analysis.explore(CohortStore(spark, cohort_dir).read(), output_dir)


@command
def classify(spark, cohort_dir, output_dir):
    """Train a response classifier on earlier studies and evaluate it on later ones."""
    _show_or_save(
        analysis.evaluate_classifier(read_cohort(spark, cohort_dir), output_dir)
    )


@command
def merge_load(spark, cohort_dir, load_id, output_dir):
    """Merge one load of cohort rows into the stored gene statistics."""
    if not RunningStats(spark, output_dir).merge(
        read_cohort(spark, cohort_dir), load_id
    ):
        log.info("Load %s was merged before; nothing changed.", load_id)


@command
def watch_workbooks(spark, registry, input_dir, output_dir, every=None):
    """Ingest each study when its workbook arrives; re-ingest it if its series file arrives late."""
    job = WorkbookIntake(spark, output_dir, read_registry(spark, registry))
    job.start(input_dir, every).awaitTermination()


@command
def watch_rows(spark, tables_dir, inbox_dir, output_dir, every=None):
    """Append baseline values to a cohort as matrix rows arrive."""
    job = LiveCohort(spark, output_dir, Tables(spark, tables_dir))
    job.start(
        watch_table(spark, inbox_dir, schemas.MATRIX_ROWS), every
    ).awaitTermination()


@command
def watch_samples(spark, registry, inbox_dir, output_dir, every=None):
    """Maintain each sample's latest metadata as records arrive."""
    job = LatestSamples(spark, output_dir, read_registry(spark, registry))
    job.start(
        watch_table(spark, inbox_dir, schemas.PHENOTYPES), every
    ).awaitTermination()


@command
def watch_keys(spark, registry, inbox_dir, sheets_inbox_dir, output_dir, every=None):
    """Track which records are not yet matched to a matrix column."""
    records = watch_table(spark, inbox_dir, schemas.PHENOTYPES)
    sheets = watch_table(spark, sheets_inbox_dir, schemas.MATRIX_SHEETS)
    job = KeyMatches(spark, output_dir, read_registry(spark, registry))
    job.start(records, sheets, every).awaitTermination()


@command
def watch_mart(spark, inbox_dir, output_dir, every=None):
    """Update the mart of gene expression differences as cohort rows arrive."""
    cohort_stream = watch_table(spark, inbox_dir, schemas.STORED_COHORT)
    LiveMart(spark, output_dir).start(cohort_stream, every).awaitTermination()


@command
def watch_quality(spark, inbox_dir, output_dir, every=None):
    """Count invalid cohort rows per study and day as they arrive."""
    cohort_stream = watch_table(spark, inbox_dir, schemas.STORED_COHORT)
    DailyQuality(spark, output_dir).start(cohort_stream, every).awaitTermination()


@command
def query(spark, name, tables_dir, save_to=None):
    """Run a named query on a folder of input tables."""
    _show_or_save(named_queries()[name](spark, tables_dir), save_to)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.pop("command")(build_session(), **args)
    except (DataTestFailure, MissingLayerError, RejectedStudies) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortwise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        command_name = function.__name__.replace("_", "-")
        description = function.__doc__
        subparser = subparsers.add_parser(
            command_name, help=description, description=description
        )
        subparser.set_defaults(command=function)
        for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                choices = named_queries() if name == "name" else None
                subparser.add_argument(
                    name, metavar=name, choices=choices, help=_HELP[name]
                )
            else:
                flag = "--" + name.replace("_", "-")
                default = parameter.default
                type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type(default), {})
                subparser.add_argument(
                    flag, default=default, help=_HELP[name], **type_kwargs
                )
    return parser


def _load_submissions(spark: SparkSession, tables_dir: str) -> Submissions:
    return Submissions.from_tables(Tables(spark, tables_dir))


def _check_outcomes(outcomes: DataFrame, strict: bool) -> None:
    _show_or_save(outcomes)
    if strict:
        require_accepted(outcomes)


def _show_or_save(df: DataFrame, save_to: str | None = None) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(truncate=False)
