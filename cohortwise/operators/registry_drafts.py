"""Draft registry entries for unregistered studies, inferred from the registered ones.

Each registered study is a labeled example. It gives the role of each of its fields (sample id,
response, timepoint or none), and thereby the role associated with that field's values. Fields of a
new study are scored on both features, so a known name or known values alone can identify a role.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    first,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from cohortwise.functions.attributes import make_pair
from cohortwise.functions.samples import is_labeled_baseline
from cohortwise.operators.metadata import parse_metadata, effective_rules
from cohortwise.operators.metadata_audits import POSITION_PREFIX, record_fields
from cohortwise.operators.skew import join_summary
from cohortwise.runtime.scratch import materialize
from cohortwise.vocabulary import BASELINE, LABEL, STUDY

MIN_CONFIDENCE = 0.5

_FIELD_KEYS = [STUDY, "field"]
_ROLES = ("sample_id", "response", "timepoint")


def draft_entries(
    records: DataFrame, registry: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return one draft per unregistered study, in the registry's columns, for a curator to approve.

    Each draft includes confidence scores for its response and timepoint fields, and dry-run counts:
    how many of the study's records it would put in the cohort, and how many responses it cannot
    map. A role is left empty if no field reaches `min_confidence`.
    """
    rules = effective_rules(registry)
    value_counts = materialize(_count_field_values(records, rules))
    unregistered = value_counts.where(~col("registered")).drop("role")
    best_fields = materialize(
        _select_best_fields(
            unregistered, value_counts.where("registered"), min_confidence
        )
    )
    studies = records.select(STUDY).distinct().join(rules, STUDY, "left_anti")
    drafts = materialize(
        _build_draft_entries(
            studies,
            join_summary(unregistered, best_fields, _FIELD_KEYS),
            _majority_value_mappings(rules),
        )
    )

    parsed = parse_metadata(records, drafts.withColumn("entry_no", lit(1)))
    dry_run_counts = parsed.groupBy(col(STUDY).alias("accession")).agg(
        count("*").alias("record_count"),
        count_if(is_labeled_baseline()).alias("cohort_records"),
        (count("response_raw") - count(LABEL)).alias("unmapped_records"),
    )
    return drafts.join(dry_run_counts, "accession")


def _normalize_text(text: Column) -> Column:
    """Normalize case and whitespace, which vary by submitter. Drafts keep the original text."""
    return lower(regexp_replace(text, r"(?U)\s+", " "))


def _count_field_values(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count records per study, field and value, and attach each field's registered role."""

    def strip_position_prefix(name: Column) -> Column:
        return regexp_replace(name, POSITION_PREFIX, "")

    roles = rules.select(
        STUDY,
        array(strip_position_prefix(col("sample_id_column"))).alias("sample_id"),
        transform("response_label_fields", strip_position_prefix).alias("response"),
        transform("timepoint_fields", strip_position_prefix).alias("timepoint"),
    )
    value_counts = (
        record_fields(records)
        .where(col("value").isNotNull())
        .groupBy(STUDY, "field_name", "value")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "field": strip_position_prefix(col("field_name")),
                "wording": _normalize_text(col("value")),
            }
        )
    )
    role = coalesce(
        *(when(array_contains(name, col("field")), name) for name in _ROLES)
    )
    return join_summary(value_counts, roles, [STUDY], "left").select(
        *value_counts.columns,
        role.alias("role"),
        col("sample_id").isNotNull().alias("registered"),
    )


def _role_shares(registered: DataFrame, feature_col: str) -> DataFrame:
    """Compute each role's share of the registered occurrences of a field name or value."""
    occurrences = registered.select(STUDY, feature_col, "role").distinct()
    shares = (avg(col("role").eqNullSafe(role).cast("int")) for role in _ROLES)
    return occurrences.groupBy(feature_col).agg(
        array(*shares).alias(f"{feature_col}_shares")
    )


def _select_best_fields(
    unregistered: DataFrame, registered: DataFrame, min_confidence: float
) -> DataFrame:
    """Select the highest-confidence field for each unregistered study and role."""

    def score_role(index: int, role: str) -> Column:
        name_score = F.max(col("field_shares")[index])
        weighted_sum = F.sum(col("wording_shares")[index] * col("n"))
        # Sample id values never recur across studies, so only the field name is informative.
        value_score = lit(None) if role == "sample_id" else weighted_sum / F.sum("n")
        confidence = coalesce((name_score + value_score) / 2, name_score, value_score)
        return struct(
            lit(role).alias("role"), F.round(confidence, 6).alias("confidence")
        )

    for feature_col in ("field", "wording"):
        unregistered = join_summary(
            unregistered, _role_shares(registered, feature_col), [feature_col], "left"
        )
    candidates = array(*(score_role(index, role) for index, role in enumerate(_ROLES)))
    best_field = F.min(struct(-col("confidence"), "field"))["field"]
    return (
        unregistered.groupBy(*_FIELD_KEYS)
        .agg(candidates.alias("candidates"))
        .select(*_FIELD_KEYS, inline("candidates"))
        .where(col("confidence") >= min_confidence)
        .groupBy(STUDY, "role")
        .agg(best_field.alias("field"), F.max("confidence").alias("confidence"))
    )


def _majority_value_mappings(rules: DataFrame) -> DataFrame:
    """Return the most common registry mapping for each normalized response or timepoint value."""
    responses = rules.select(lit("response").alias("role"), inline("response_mapping"))
    baselines = rules.select(
        lit("timepoint"), explode("baseline_values"), lit(BASELINE)
    )
    return (
        responses.union(baselines)
        .where(col("value").isNotNull())
        .groupBy("role", _normalize_text(col("name")).alias("wording"), "value")
        .agg(count("*").alias("votes"))
        .groupBy("role", "wording")
        .agg(F.min(struct(-col("votes"), "value"))["value"].alias("meaning"))
    )


def _build_draft_entries(
    studies: DataFrame, selected_values: DataFrame, value_mappings: DataFrame
) -> DataFrame:
    """Build the drafts. Each list holds only one field's positional variants, or known values."""
    names_by_frequency = sort_array(collect_list(struct(-col("n"), "field_name")))[
        "field_name"
    ]
    field_variants = (
        selected_values.groupBy(STUDY, "role", "confidence", "field_name")
        .agg(F.sum("n").alias("n"))
        .groupBy(STUDY, "role", "confidence")
        .agg(names_by_frequency.alias("names"))
    )
    mapped_values = (
        join_summary(selected_values, value_mappings, ["role", "wording"])
        .groupBy(STUDY, "role")
        .agg(
            sort_array(collect_set(make_pair(col("value"), col("meaning")))).alias(
                "pairs"
            )
        )
    )

    def first_for_role(role: str, column: str) -> Column:
        return first(when(col("role") == role, col(column)), ignorenulls=True)

    def empty_if_null(values: Column) -> Column:
        return coalesce(values, array())

    per_role = field_variants.join(mapped_values, [STUDY, "role"], "left")
    return (
        studies.join(per_role, STUDY, "left")
        .groupBy(col(STUDY).alias("accession"))
        .agg(
            get(first_for_role("sample_id", "names"), 0).alias("sample_id_column"),
            empty_if_null(first_for_role("response", "names")).alias(
                "response_label_fields"
            ),
            empty_if_null(first_for_role("timepoint", "names")).alias(
                "timepoint_fields"
            ),
            empty_if_null(first_for_role("response", "pairs")).alias(
                "response_mapping"
            ),
            empty_if_null(first_for_role("timepoint", "pairs")["name"]).alias(
                "baseline_values"
            ),
            first_for_role("response", "confidence").alias("response_confidence"),
            first_for_role("timepoint", "confidence").alias("timepoint_confidence"),
        )
    )
