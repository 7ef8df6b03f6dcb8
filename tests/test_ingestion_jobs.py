"""Tests for ingestion job output, including reruns, interruptions and merges."""

import re
import shutil

import pytest
from cohortwise.plans.corrections import apply_corrections
from cohortwise.plans.reingestion import replace_studies
from cohortwise.sinks.cohort_store import CohortStore
from cohortwise.sources.tables import Tables
from tests.awkward import SPECIAL_CHARS_STUDY
from tests.builders import make_df

ACCEPTED_STUDIES = {
    "EDGE",
    "MESSY",
    "EMPTIED",
    "NO_LISTS",
    SPECIAL_CHARS_STUDY,
    "007",
    "",
}
REPORTS = (
    "cohort_summary",
    "rejected_studies",
    "unmatched_samples",
    "samples_without_key",
)


def collect_accessions(df) -> set[str]:
    return {row[0] for row in df.select("dataset_accession").collect()}


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return Tables(spark, small_dir)


def test_replace_rejects_store_not_partitioned_by_study(spark, tables, tmp_path):
    tables.cohort.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not divided by study"):
        CohortStore(spark, str(tmp_path / "flat")).replace(tables.cohort, tables.cohort)
